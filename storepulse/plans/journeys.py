"""What shoppers did before they bought: last touches before a sale, and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, ntz_as_instant, whole_seconds
from storepulse.operators.asof import last_before
from storepulse.operators.tables import write_partitioned
from storepulse.session import run_folder
from storepulse.sources.tables import Store

SESSION_GAP_MINUTES = 30
# Rows whose users are put in order in one task; bounds its memory.
TASK_ROWS = 500_000


def sale_last_touch(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """For every sale, the buyer's last browse or add-to-cart of that product before it.

    Returns are no sales; a sale without an earlier touch has NULLs.
    """
    sales = (transactions.where(F.coalesce(F.col("quantity") >= 0, F.lit(True)))
             .select("transaction_id", "user_id", "product_id", F.col("transaction_ts").alias("at"))
             .dropna().dropDuplicates(["transaction_id"]))
    touches = (activity.select("user_id", "product_id", F.col("activity_ts").alias("at"), "log_id", "ingested_at",
                               activity_kind(F.col("activity_type")).alias("kind"))
               .where(F.col("kind").isin("Browse", "AddToCart")).dropna(subset=["user_id", "product_id", "at"]))
    found = last_before(sales, touches, ["user_id", "product_id"], "at", ["log_id", "ingested_at"])
    return found.select("transaction_id", F.col("last.log_id").alias("touch_log_id"), F.col("last.kind").alias("touch_type"),
                        whole_seconds(F.col("last.at"), F.col("at")).alias("seconds_before"))


SALE_LAST_TOUCH_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, user_id, product_id, transaction_ts FROM store_transactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_ts IS NOT NULL
             AND coalesce(quantity, 0) >= 0),
t AS (SELECT *, CASE lower(trim(activity_type)) WHEN 'browse' THEN 'Browse' WHEN 'addtocart' THEN 'AddToCart' END AS kind
      FROM activity_log),
m AS (SELECT s.transaction_id, s.transaction_ts, t.log_id, t.kind, t.activity_ts,
             row_number() OVER (PARTITION BY s.transaction_id
                                ORDER BY t.activity_ts DESC NULLS LAST, t.log_id DESC, t.ingested_at DESC) AS rn
      FROM s LEFT JOIN t ON s.user_id = t.user_id AND s.product_id = t.product_id
                        AND t.activity_ts <= s.transaction_ts AND t.kind IS NOT NULL)
SELECT transaction_id, log_id AS touch_log_id, kind AS touch_type,
       CAST(trunc(epoch_us(transaction_ts - activity_ts) / 1000000.0) AS BIGINT) AS seconds_before
FROM m WHERE rn = 1
"""


def sessions(activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, first_ts, last_ts, reached_cart, reached_purchase.

    A row more than ``gap_minutes`` after the user's last one starts a session.
    Rows of a user within one slot of that length always share a session, so they
    are first reduced to one row per slot.  A user's rows that are then put in order
    are as many as the slots of the time covered, however large the user's share is.
    """
    kind = activity_kind(F.col("activity_type"))
    rows = (activity.where(F.col("user_id").isNotNull() & F.col("activity_ts").isNotNull())
            .select("user_id", "activity_ts", F.coalesce(kind == "AddToCart", F.lit(False)).alias("cart"),
                    F.coalesce(kind == "Purchase", F.lit(False)).alias("purchase")))
    slot = F.floor(F.unix_seconds(ntz_as_instant(F.col("activity_ts"))) / (gap_minutes * 60))
    reached = [F.max("cart").alias("cart"), F.max("purchase").alias("purchase")]
    slots = rows.groupBy("user_id", slot.alias("slot")).agg(
        F.min("activity_ts").alias("first_ts"), F.max("activity_ts").alias("last_ts"), *reached)
    order = Window.partitionBy("user_id").orderBy("first_ts")
    starts = F.col("first_ts") - F.lag("last_ts").over(order) > F.make_dt_interval(mins=F.lit(gap_minutes))
    tasks = activity.count() // TASK_ROWS + 1
    numbered = slots.repartition(tasks, "user_id").withColumn("start", F.coalesce(starts.cast("int"), F.lit(1))).withColumn(
        "number", F.sum("start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "number").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *reached)
            .select("user_id", "first_ts", "last_ts", F.col("cart").alias("reached_cart"), F.col("purchase").alias("reached_purchase")))


def session_funnel(found: DataFrame) -> DataFrame:
    """Per day on which sessions started: their number, and how many reached the cart and a purchase."""
    return (found.groupBy(F.to_date("first_ts").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("reached_cart").alias("cart_sessions"),
                 F.count_if("reached_purchase").alias("purchase_sessions")))


SESSION_FUNNEL_SQL = """
WITH r AS (SELECT user_id, activity_ts, lower(trim(activity_type)) AS kind,
                  CASE WHEN activity_ts - lag(activity_ts) OVER (PARTITION BY user_id ORDER BY activity_ts)
                            <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS start
           FROM activity_log WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL),
n AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY activity_ts RANGE UNBOUNDED PRECEDING) AS number FROM r),
s AS (SELECT user_id, number, min(activity_ts) AS first_ts, bool_or(coalesce(kind = 'addtocart', false)) AS cart,
             bool_or(coalesce(kind = 'purchase', false)) AS purchase FROM n GROUP BY 1, 2)
SELECT CAST(first_ts AS DATE) AS session_date, count(*) AS sessions, count(*) FILTER (WHERE cart) AS cart_sessions,
       count(*) FILTER (WHERE purchase) AS purchase_sessions
FROM s GROUP BY 1
"""


def session_funnel_job(activity: DataFrame, out: str) -> DataFrame:
    """Write the table of sessions, partitioned by their first day, to ``out`` and count them from it."""
    found = sessions(activity)
    write_partitioned(found.withColumn("session_date", F.to_date("first_ts")), out, "session_date", "errorifexists")
    return session_funnel(activity.sparkSession.read.parquet(out))


def run_sale_last_touch(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return sale_last_touch(store.activity, store.transactions)


def run_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return session_funnel_job(Store(spark, root).activity, run_folder(spark, "session_funnel"))
