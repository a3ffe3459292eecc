"""Abandoned carts: add-to-cart actions that no sale follows, from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind, ntz_literal
from storepulse.operators.latest import earliest_per_key
from storepulse.operators.tables import BATCH, overwrite_batch
from storepulse.streaming.jobs import run_until_caught_up

CARTS_SCHEMA = "log_id long, user_id long, product_id long, activity_ts timestamp_ntz"
ROWS_SCHEMA = ("is_sale boolean, is_cart boolean, record_id long, user_id long, product_id long, "
               "event_at timestamp_ntz, ingested_at timestamp_ntz")


def _clock(latest: dict[bool, object]) -> object | None:
    """The time that both streams have reached; None while one of them has not begun."""
    return min(latest.values()) if len(latest) == 2 and None not in latest.values() else None


def abandoned_carts(activity: DataFrame, transactions: DataFrame, table: str, checkpoint: str,
                    within: str = "24 hours", lateness: str = "1 hour") -> None:
    """Write to ``table`` each add-to-cart that no sale of that product to that user follows in time.

    A cart is reported once ``within`` and the lateness allowance have passed on
    the arrival clock of both streams; a row dated in the future closes nothing
    early.  Each micro-batch looks for the next sale after every cart, and hands on
    to the following one the carts still open and the rows younger than the
    allowance, by which sales meet carts that arrive after them and re-deliveries
    are known.  Rows that come later than the allowance are left out.  Of copies and
    re-deliveries the first arrival counts.  Rows without a log_id only move time on,
    which closes the last carts when the sources go quiet.

    Each micro-batch writes its own partition of ``table``.  What it hands on lies in
    the checkpoint folder, in two partitions used in turn, so that a batch that runs
    again after a stop finds what it found before.
    """
    held_rows = checkpoint.rstrip("/") + "/open_carts"
    is_cart = F.coalesce(activity_kind(F.col("activity_type")) == "AddToCart", F.lit(False))
    actions = activity.select(F.lit(False).alias("is_sale"), is_cart.alias("is_cart"), F.col("log_id").alias("record_id"),
                              "user_id", "product_id", F.col("activity_ts").alias("event_at"), "ingested_at")
    sales = transactions.select(F.lit(True).alias("is_sale"), F.lit(False).alias("is_cart"),
                                F.col("transaction_id").alias("record_id"), "user_id", "product_id",
                                F.col("transaction_ts").alias("event_at"), "ingested_at")
    event_at, allowance = F.col("event_at"), F.expr(f"INTERVAL {lateness}")
    due = event_at + F.expr(f"INTERVAL {within}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("held", F.lit(False))
        if batch_id:
            before = spark.read.parquet(held_rows).where(F.col(BATCH) == (batch_id - 1) % 2).drop(BATCH)
            rows = rows.unionByName(before.withColumn("held", F.lit(True)))
        times = rows.groupBy("is_sale").agg(F.max("ingested_at").alias("now"),
                                            F.max(F.when(F.col("held"), F.col("ingested_at"))).alias("before")).collect()
        now, then = _clock({r.is_sale: r.now for r in times}), _clock({r.is_sale: r.before for r in times})
        in_time = F.col("held") | (event_at + allowance >= ntz_literal(then)) if then else F.lit(True)
        closed = due + allowance < ntz_literal(now) if now else F.lit(False)
        young = F.greatest("event_at", "ingested_at") + allowance >= ntz_literal(now) if now else F.lit(True)

        known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & event_at.isNotNull()
        first = earliest_per_key(rows.where(~F.col("is_sale") & F.col("record_id").isNotNull()), ["record_id"],
                                 [F.col("held").desc(), "ingested_at"])
        first = first.withColumn("is_cart", F.col("is_cart") & known & in_time).where(F.col("is_cart") | young)
        # Latest first, so that the last sale seen is the next one after a cart, or at the same time.
        later = (Window.partitionBy("user_id", "product_id").orderBy(event_at.desc())
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        next_sale = F.min(F.when(F.col("is_sale"), event_at)).over(later)
        judged = (first.unionByName(rows.where(F.col("is_sale") & known & in_time)).withColumn("next_sale", next_sale)
                  .withColumn("is_cart", F.col("is_cart") & (F.col("next_sale").isNull() | (F.col("next_sale") > due)))
                  .where(F.col("is_cart") | young).persist())
        try:
            overwrite_batch(judged.where(F.col("is_cart") & closed).select(
                F.col("record_id").alias("log_id"), "user_id", "product_id", event_at.alias("activity_ts")), table, batch_id)
            # A reported cart is handed on only to know its re-deliveries.  The rows without an id keep the time.
            still_open = judged.where((F.col("is_cart") & ~closed) | young).withColumn("is_cart", F.col("is_cart") & ~closed)
            clock = spark.createDataFrame([(r.is_sale, False, None, None, None, None, r.now) for r in times],
                                          ROWS_SCHEMA).coalesce(1)
            overwrite_batch(still_open.select(*clock.columns).unionByName(clock), held_rows, batch_id % 2)
        finally:
            judged.unpersist()

    run_until_caught_up(actions.unionByName(sales).writeStream.foreachBatch(write), checkpoint)


# Carts that must be reported ('must') or must not ('never'), and those of which
# either is right ('may'): late ones, and those with late sales only or still open.
ABANDONED_CARTS_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) AS rn FROM activity_log)
           WHERE rn = 1 AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
             AND lower(trim(activity_type)) = 'addtocart'),
s AS (SELECT user_id, product_id, transaction_ts, ingested_at - transaction_ts <= INTERVAL 1 HOUR AS on_time
      FROM store_transactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_ts IS NOT NULL),
j AS (SELECT a.log_id, any_value(a.user_id) AS user_id, any_value(a.product_id) AS product_id,
             any_value(a.activity_ts) AS activity_ts, any_value(a.ingested_at) AS ingested_at,
             count(s.user_id) AS followed, count(*) FILTER (WHERE s.on_time) AS followed_on_time
      FROM a LEFT JOIN s ON a.user_id = s.user_id AND a.product_id = s.product_id
                        AND s.transaction_ts BETWEEN a.activity_ts AND a.activity_ts + INTERVAL 24 HOUR GROUP BY 1)
SELECT log_id, user_id, product_id, activity_ts,
       CASE WHEN ingested_at - activity_ts > INTERVAL 1 HOUR THEN 'may'
            WHEN followed_on_time > 0 THEN 'never'
            WHEN followed > 0 OR activity_ts + INTERVAL 25 HOUR > least((SELECT max(ingested_at) FROM activity_log),
                                                                        (SELECT max(ingested_at) FROM store_transactions))
            THEN 'may' ELSE 'must' END AS reported
FROM j
"""
