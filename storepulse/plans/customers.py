"""Customer views: recency-frequency-monetary scores and repeat buying per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.text import casefold
from storepulse.functions.values import MONEY_TOTAL, money_total, ratio
from storepulse.plans.catalog import current_categories
from storepulse.sources.tables import Store

# Cut points of the 1-5 scores: the quintiles of each measure over buyers.
QUINTILES = [0.2, 0.4, 0.6, 0.8]


def _rank_among(value: Column, cuts: Column) -> Column:
    """How many of the ascending ``cuts`` lie strictly below ``value`` (0..4)."""
    return sum(F.coalesce((F.get(cuts, i) < value).cast("int"), F.lit(0)) for i in range(len(QUINTILES)))


def rfm_scores(transactions: DataFrame) -> DataFrame:
    """Per buyer: days since the last purchase, sale rows and exact revenue, scored 1-5.

    Recency is counted back from the last sale date in the data.  Scores
    compare each buyer with the quintiles of all buyers (5 = most recent,
    most frequent, biggest spender); the quintiles come from one
    bounded-memory ``percentile_approx`` pass, evaluated once as a scalar
    subquery.
    """
    rows = transactions.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull())
    buyers = rows.groupBy("user_id").agg(
        F.max("transaction_ts").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_total(F.sum("revenue")), F.lit(0).cast(MONEY_TOTAL)).alias("monetary"))
    as_of = buyers.select(F.max(F.to_date("last_purchase"))).scalar()
    buyers = buyers.withColumn("recency_days", F.datediff(as_of, F.to_date("last_purchase")))
    cuts = buyers.select(F.struct(
        F.percentile_approx("recency_days", QUINTILES, 10_000).alias("r"),
        F.percentile_approx("frequency", QUINTILES, 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, 10_000).alias("m"))).scalar()
    r = 5 - _rank_among(F.col("recency_days"), cuts.getField("r"))
    f = 1 + _rank_among(F.col("frequency"), cuts.getField("f"))
    m = 1 + _rank_among(F.col("monetary").cast("double"), cuts.getField("m"))
    scored = buyers.select("user_id", "recency_days", "frequency", "monetary",
                           r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    segment = (F.when((F.col("r_score") >= 4) & (F.col("f_score") >= 4), "champion")
               .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), "new")
               .when((F.col("r_score") <= 2) & (F.col("f_score") >= 4), "at_risk")
               .when((F.col("r_score") <= 2) & (F.col("f_score") <= 2), "lapsed")
               .otherwise("regular"))
    return scored.withColumn("segment", segment)


def category_repeat_buyers(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per current catalog category and month: buyers, new buyers, returning buyers.

    A buyer returns to a category in a month when they bought in that
    category in an earlier month.  Sales are first reduced to distinct
    (user, product, month) and then to (user, category, month), so the
    per-(user, category) window holds at most one row per month.
    """
    rows = transactions.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                              & F.col("transaction_ts").isNotNull())
    per_product = rows.select("user_id", "product_id",
                              F.trunc(F.to_date("transaction_ts"), "month").alias("sale_month")).distinct()
    categories = current_categories(catalog).where(F.col("category").isNotNull())
    months = per_product.join(categories, "product_id").select("user_id", "category", "sale_month").distinct()
    first = F.min("sale_month").over(Window.partitionBy("user_id", "category"))
    flagged = months.withColumn("returning", F.col("sale_month") > first)
    return (flagged.groupBy("category", "sale_month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(~F.col("returning")).alias("new_buyers"),
                 F.count_if("returning").alias("returning_buyers")))


def product_affinity_by_category(transactions: DataFrame) -> DataFrame:
    """Per ordered pair of categories with a common buyer: the share of the first's buyers who also bought in the other.

    Categories compare trimmed and in lower case.  Buyers are first counted per
    set of categories they bought in, so pairs are formed once per set and not
    once per buyer.
    """
    rows = transactions.where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    per_user = rows.groupBy("user_id").agg(F.array_sort(F.collect_set(casefold(F.col("category")))).alias("bought"))
    sets = per_user.groupBy("bought").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("bought", "n", F.explode("bought").alias("category"))
             .select("category", "n", F.explode("bought").alias("other_category"))
             .groupBy("category", "other_category").agg(F.sum("n").alias("shared_buyers")))
    same = F.col("category") == F.col("other_category")
    buyers = F.max(F.when(same, F.col("shared_buyers"))).over(Window.partitionBy("category"))
    return (pairs.withColumn("buyers", buyers).where(~same)
            .select("category", "other_category", "buyers", "shared_buyers",
                    ratio(F.col("shared_buyers"), F.col("buyers")).alias("share")))


def run_product_affinity_by_category(spark: SparkSession, root: str) -> DataFrame:
    return product_affinity_by_category(Store(spark, root).transactions)


def run_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(Store(spark, root).transactions)


def run_category_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return category_repeat_buyers(s.transactions, s.catalog)


CATEGORY_REPEAT_BUYERS_SQL = """
WITH c AS (SELECT product_id, category FROM (
             SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
             FROM product_catalog) WHERE rn = 1 AND category IS NOT NULL),
m AS (SELECT DISTINCT t.user_id, c.category, date_trunc('month', t.transaction_ts)::DATE AS sale_month
      FROM store_transactions t JOIN c ON t.product_id = c.product_id
      WHERE t.user_id IS NOT NULL AND t.transaction_ts IS NOT NULL),
f AS (SELECT *, sale_month > min(sale_month) OVER (PARTITION BY user_id, category) AS is_returning FROM m)
SELECT category, sale_month, count(*) AS buyers, count(*) FILTER (WHERE NOT is_returning) AS new_buyers,
       count(*) FILTER (WHERE is_returning) AS returning_buyers
FROM f GROUP BY 1, 2
"""

PRODUCT_AFFINITY_BY_CATEGORY_SQL = """
WITH b AS (SELECT DISTINCT user_id, lower(trim(category)) AS category FROM store_transactions
           WHERE user_id IS NOT NULL AND category IS NOT NULL),
n AS (SELECT category, count(*) AS buyers FROM b GROUP BY 1)
SELECT x.category, y.category AS other_category, any_value(n.buyers) AS buyers, count(*) AS shared_buyers,
       count(*) / any_value(n.buyers)::DOUBLE AS share
FROM b x JOIN b y ON x.user_id = y.user_id AND x.category <> y.category JOIN n ON n.category = x.category
GROUP BY 1, 2
"""
