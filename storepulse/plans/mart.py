"""The daily fact table of products, and the reconciliation of the two records of buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, money_total
from storepulse.operators.latest import earliest_per_key
from storepulse.operators.tables import write_partitioned
from storepulse.plans.catalog import current_categories
from storepulse.session import ensure_checkpoint_dir, run_folder
from storepulse.sources.tables import Store

FACTS = ["event_date", "product_id", "category", "browses", "carts", "purchase_actions", "other_actions", "sales",
         "units", "revenue"]


class TotalsDiffer(ValueError):
    """Raised when counted and quarantined records do not add up to the input's distinct ids."""


def first_actions(activity: DataFrame) -> DataFrame:
    """Each action once, as it first arrived."""
    return earliest_per_key(activity, ["log_id"], ["ingested_at"])


def distinct_sales(transactions: DataFrame) -> DataFrame:
    return transactions.dropDuplicates(["transaction_id"])


# ---------------------------------------------------------------- daily facts

def daily_facts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day and product: actions by type, sales, units and revenue, with the product's current category."""
    def number(condition: str, name: str):
        return F.count_if(F.expr(condition)).alias(name)

    facts = (events.groupBy("event_date", "product_id")
             .agg(number("kind = 'Browse'", "browses"), number("kind = 'AddToCart'", "carts"),
                  number("kind = 'Purchase'", "purchase_actions"), number("source = 'action' and kind is null", "other_actions"),
                  number("source = 'sale'", "sales"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                  money_total(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")))
    return facts.join(current_categories(catalog), "product_id", "left").select(*FACTS)


def product_events(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct actions and sales as one table, each with its source, id, day and product."""
    actions = first_actions(activity).select(
        F.lit("action").alias("source"), F.col("log_id").alias("record_id"), F.to_date("activity_ts").alias("event_date"),
        "product_id", activity_kind(F.col("activity_type")).alias("kind"))
    sales = distinct_sales(transactions).select(
        F.lit("sale").alias("source"), F.col("transaction_id").alias("record_id"),
        F.to_date("transaction_ts").alias("event_date"), "product_id", "quantity", "revenue")
    return actions.unionByName(sales, allowMissingColumns=True)


def daily_product_mart(activity: DataFrame, transactions: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Publish ``out``/facts (partitioned by day) and ``out``/quarantine, and return the facts.

    Actions and sales without a product or a time are quarantined.  Both tables are
    written only if counted and quarantined records add up to the distinct ids of
    the input, which are counted apart; otherwise ``TotalsDiffer`` is raised.
    """
    spark = activity.sparkSession
    ensure_checkpoint_dir(spark)
    events = product_events(activity, transactions)
    placed = F.col("event_date").isNotNull() & F.col("product_id").isNotNull()
    facts = daily_facts(events.where(placed), catalog).checkpoint()
    quarantine = events.where(~placed).checkpoint()
    counted = facts.select(F.sum(F.expr("browses + carts + purchase_actions + other_actions + sales"))).first()[0] or 0
    expected = activity.select("log_id").distinct().count() + transactions.select("transaction_id").distinct().count()
    held_back = quarantine.count()
    if counted + held_back != expected:
        raise TotalsDiffer(f"{counted} counted and {held_back} quarantined records, but {expected} distinct ids")
    quarantine.write.mode("errorifexists").parquet(out + "/quarantine")
    write_partitioned(facts, out + "/facts", "event_date", "errorifexists")
    return spark.read.parquet(out + "/facts").select(*FACTS)


DAILY_PRODUCT_MART_SQL = """
WITH a AS (SELECT CAST(activity_ts AS DATE) AS event_date, product_id, lower(trim(activity_type)) AS kind
           FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) AS rn FROM activity_log)
           WHERE rn = 1 AND activity_ts IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT DISTINCT ON (transaction_id) CAST(transaction_ts AS DATE) AS event_date, product_id, quantity, revenue
      FROM store_transactions),
e AS (SELECT event_date, product_id, 'a' AS source, kind, NULL AS quantity, NULL AS revenue FROM a
      UNION ALL SELECT event_date, product_id, 's', NULL, quantity, revenue FROM s
                WHERE event_date IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT DISTINCT ON (product_id) product_id, category FROM product_catalog ORDER BY product_id, line_no DESC)
SELECT event_date, e.product_id, any_value(c.category) AS category,
       count(*) FILTER (WHERE kind = 'browse') AS browses, count(*) FILTER (WHERE kind = 'addtocart') AS carts,
       count(*) FILTER (WHERE kind = 'purchase') AS purchase_actions,
       count(*) FILTER (WHERE source = 'a' AND coalesce(kind, '') NOT IN ('browse', 'addtocart', 'purchase')) AS other_actions,
       count(*) FILTER (WHERE source = 's') AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM e LEFT JOIN c ON e.product_id = c.product_id GROUP BY 1, 2
"""


# ---------------------------------------------------------------- reconciliation

def purchase_counts(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user, product and day: purchase actions and sales, each action and sale counted once."""
    key = ["user_id", "product_id", "event_date"]
    actions = (first_actions(activity).where(activity_kind(F.col("activity_type")) == "Purchase")
               .select("user_id", "product_id", F.to_date("activity_ts").alias("event_date"), F.lit(True).alias("is_action")))
    sales = (distinct_sales(transactions.where(F.coalesce(F.col("quantity") >= 0, F.lit(True))))
             .select("user_id", "product_id", F.to_date("transaction_ts").alias("event_date"), F.lit(False).alias("is_action")))
    return (actions.unionByName(sales).dropna(subset=key).groupBy(*key)
            .agg(F.count_if("is_action").alias("purchase_actions"), F.count_if(~F.col("is_action")).alias("sales")))


def purchase_reconciliation(activity: DataFrame, transactions: DataFrame, out: str | None = None) -> DataFrame:
    """Per day, how many purchase actions and sales have a counterpart of the same user and product.

    Each action matches at most one sale.  Given ``out``, every user, product and
    day whose two counts differ is written there.
    """
    counts = purchase_counts(activity, transactions)
    if out:
        ensure_checkpoint_dir(activity.sparkSession)
        counts = counts.checkpoint()
        counts.where("purchase_actions != sales").write.mode("errorifexists").parquet(out)
    totals = counts.groupBy("event_date").agg(
        F.sum("purchase_actions").alias("purchase_actions"), F.sum("sales").alias("sales"),
        F.sum(F.least("purchase_actions", "sales")).alias("matched"))
    return totals.select("*", F.expr("purchase_actions - matched").alias("actions_without_sale"),
                         F.expr("sales - matched").alias("sales_without_action"))


PURCHASE_RECONCILIATION_SQL = """
WITH a AS (SELECT user_id, product_id, CAST(activity_ts AS DATE) AS d, count(*) AS n
           FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) AS rn FROM activity_log)
           WHERE rn = 1 AND lower(trim(activity_type)) = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
             AND activity_ts IS NOT NULL GROUP BY ALL),
s AS (SELECT user_id, product_id, CAST(transaction_ts AS DATE) AS d, count(DISTINCT transaction_id) AS n
      FROM store_transactions WHERE coalesce(quantity, 0) >= 0 AND user_id IS NOT NULL AND product_id IS NOT NULL
        AND transaction_ts IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.d, s.d) AS event_date, coalesce(a.n, 0) AS a, coalesce(s.n, 0) AS s
      FROM a FULL JOIN s ON a.user_id = s.user_id AND a.product_id = s.product_id AND a.d = s.d)
SELECT event_date, CAST(sum(a) AS BIGINT) AS purchase_actions, CAST(sum(s) AS BIGINT) AS sales,
       CAST(sum(least(a, s)) AS BIGINT) AS matched, CAST(sum(a - least(a, s)) AS BIGINT) AS actions_without_sale,
       CAST(sum(s - least(a, s)) AS BIGINT) AS sales_without_action
FROM j GROUP BY 1
"""


def run_daily_product_mart(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return daily_product_mart(store.activity, store.transactions, store.catalog, run_folder(spark, "daily_product_mart"))


def run_purchase_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return purchase_reconciliation(store.activity, store.transactions, run_folder(spark, "purchase_reconciliation"))
