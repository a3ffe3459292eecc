"""Products bought by the same buyers, and how buyers come back month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import ratio
from storepulse.operators.ranking import top_n_per_group
from storepulse.sources.tables import Store

# Products of one buyer whose pairs one row lists.
PRODUCTS_PER_ROW = 64


def also_bought_products(transactions: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought; ties to the smaller id.

    Each buyer's distinct products, at most the whole catalog, become one list.
    Long lists are cut into rows of PRODUCTS_PER_ROW first products, dealt anew
    over the tasks, so that a very active buyer's pairs are listed by many.  Pairs
    are counted within tasks before they are shuffled.
    """
    products = F.sort_array(F.collect_set("product_id")).alias("products")
    buyers = (transactions.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("user_id").agg(products).where(F.size("products") > 1))
    firsts = F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(PRODUCTS_PER_ROW))).alias("first")
    rows = buyers.select("user_id", "products", firsts).repartition("user_id", "first")
    # The list is sorted, so each pair is listed once, smaller id first.
    listed = (rows.select("products", F.col("first"), F.posexplode(F.slice("products", F.col("first"), F.lit(PRODUCTS_PER_ROW))))
              .select(F.col("col").alias("a"), F.explode(F.slice(
                  "products", F.col("first") + F.col("pos") + 1, F.size("products"))).alias("b")))
    pairs = listed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                              F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    both = pairs.select(sides.alias("pair"), "shared_buyers").select("pair.*", "shared_buyers")
    ranked = top_n_per_group(both, ["product_id"], [F.desc("shared_buyers"), F.asc("other_product_id")], k, "other_rank")
    return ranked.select("product_id", F.col("other_rank").cast("int"), "other_product_id", "shared_buyers")


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM store_transactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id) AS rn FROM p)
SELECT product_id, CAST(rn AS INTEGER) AS other_rank, other_product_id, shared_buyers FROM r WHERE rn <= 5
"""


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Per month of first purchase, the share of its buyers who buy in each month since.

    Sales are reduced to one row per buyer and month before anything else.
    """
    month = F.trunc("transaction_ts", "month").alias("month")
    months = (transactions.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull())
              .select("user_id", month).distinct())
    # A buyer has a row for each month at most.
    per_buyer = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int").alias("months_since")
    counts = (per_buyer.select("cohort_month", F.explode("months").alias("month")).select("cohort_month", since)
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers")))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("buyers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers",
        ratio(F.col("buyers"), F.col("cohort_size")).alias("retention"))


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS month FROM store_transactions
           WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS buyers, count(*) / any_value(cohort_size)::DOUBLE AS retention
FROM c JOIN s ON c.cohort_month = s.cohort_month GROUP BY 1, 2
"""


def run_also_bought_products(spark: SparkSession, root: str) -> DataFrame:
    return also_bought_products(Store(spark, root).transactions)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(Store(spark, root).transactions)
