"""Streaming jobs over the activity and transaction streams.

Every job takes streaming DataFrames (typically ``readStream`` over the
folder where new Parquet files of the table arrive, oldest first), keeps its
state in a checkpoint folder so it resumes after a restart, and writes to
Parquet tables in a way that is safe to replay:

* windowed counts use a watermark and the append-mode file sink, which is
  exactly-once by itself;
* keyed results are appended per micro-batch and read back as each key's
  latest value, so a replayed batch writes the same values again and a stopped
  one loses nothing written before;
* append-only outputs write one partition per batch id, overwritten if the
  batch runs again.

``run_until_caught_up`` processes what is available and returns, which is
how a scheduled run or a restart after a stop drives these jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storepulse.functions.values import instant_as_ntz, money_total, ntz_as_instant, ratio, ratio_or_zero
from storepulse.operators.latest import latest_per_key
from storepulse.operators.tables import (
    BATCH, append_first_arrivals, overwrite_batch, read_batches)
from storepulse.plans.quality import ACTIVITY_COLUMNS, is_late, log_id_range
from storepulse.plans.timeofday import peak_hours
from storepulse.sources.landing import file_lines, parse_activity


def read_arrivals(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``path``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (state stays in ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# ---------------------------------------------------------------- keyed running totals

SNAPSHOT_EVERY = 20


def _append_deltas(path: str, key: list[str], snapshot_every: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch body for merge-on-read state: append, and now and then snapshot.

    Each micro-batch writes its updated (absolute) values as partition
    ``batch=N`` of ``path``/deltas, so the cost of a batch follows the batch,
    not the table.  Every ``snapshot_every`` batches the current values are
    written as ``path``/snapshots/epoch=N, which bounds what a reader scans.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, path + "/deltas", batch_id)
        if batch_id > 0 and batch_id % snapshot_every == 0:
            current = read_state(batch.sparkSession, path, key, upto=batch_id)
            (current.withColumn("epoch", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(path + "/snapshots"))
    return write


def read_state(spark: SparkSession, path: str, key: list[str], upto: int | None = None) -> DataFrame:
    """Current values of a merge-on-read table: the latest snapshot plus newer deltas.

    Per key the value from the greatest batch wins.  ``upto`` reads the table
    as of that batch.
    """
    deltas = spark.read.parquet(path + "/deltas")
    if upto is not None:
        deltas = deltas.where(F.col(BATCH) <= upto)
    snapshots = read_batches(spark, path + "/snapshots")
    rows = deltas
    if snapshots is not None:
        if upto is not None:
            snapshots = snapshots.where(F.col("epoch") < upto)
        base = snapshots.select(F.max("epoch")).first()[0]
        if base is not None:
            rows = (deltas.where(F.col(BATCH) > base)
                    .unionByName(snapshots.where(F.col("epoch") == base)
                                 .withColumnRenamed("epoch", BATCH)))
    return latest_per_key(rows, key, [BATCH]).drop(BATCH)


def user_interaction_counts(activity: DataFrame, table: str, checkpoint: str,
                            snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Running actions per user, kept current in a merge-on-read ``table``.

    The per-user counts live in the streaming state; each micro-batch appends
    the counts it changed (see ``read_state`` for the current table).
    """
    counts = (activity.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _append_deltas(table, ["user_id"], snapshot_every))
    run_until_caught_up(writer, checkpoint)


def product_revenue_upsert(transactions: DataFrame, table: str, checkpoint: str,
                           snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Per-product sale rows and exact revenue, kept current in a merge-on-read ``table``."""
    totals = (transactions.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
              .groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("sales"), money_total(F.sum("revenue")).alias("total_revenue")))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _append_deltas(table, ["product_id"], snapshot_every))
    run_until_caught_up(writer, checkpoint)


def read_product_revenue(spark: SparkSession, table: str) -> DataFrame:
    t = read_state(spark, table, ["product_id"])
    return t.select("product_id", "sales", "total_revenue",
                    ratio(F.col("total_revenue"), F.col("sales")).alias("avg_revenue"))


def product_conversion(activity: DataFrame, transactions: DataFrame, table: str, checkpoint: str,
                       snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Per-product conversion kept current from both streams; late rows are never dropped.

    Both streams become one tagged stream, so a single keyed state holds each
    product's interactions, sales, revenue and latest-sale category.
    """
    acts = (activity.where(F.col("product_id").isNotNull())
            .select("product_id", F.lit(False).alias("is_sale"), F.lit(None).cast("string").alias("category"),
                    F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("decimal(18,2)").alias("revenue")))
    sales = (transactions.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
             .select("product_id", F.lit(True).alias("is_sale"), "category",
                     F.col("transaction_ts").alias("ts"), "revenue"))
    latest = F.when(F.col("is_sale") & F.col("category").isNotNull(),
                    F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("category")))
    state = (acts.unionByName(sales).groupBy("product_id")
             .agg(F.max_by("category", latest).alias("category"),
                  F.count_if(~F.col("is_sale")).alias("interactions"),
                  F.count_if("is_sale").alias("sales"),
                  F.sum("revenue").alias("total_revenue")))
    writer = state.writeStream.outputMode("update").foreachBatch(
        _append_deltas(table, ["product_id"], snapshot_every))
    run_until_caught_up(writer, checkpoint)


def read_product_conversion(spark: SparkSession, table: str) -> DataFrame:
    t = read_state(spark, table, ["product_id"])
    return t.select("product_id", "category", "interactions", "sales",
                    ratio_or_zero(F.col("sales"), F.col("interactions")).alias("conversion_rate"),
                    money_total(F.coalesce("total_revenue", F.lit(0))).alias("total_revenue"))


# ---------------------------------------------------------------- published snapshots

def category_peak_hour(transactions: DataFrame, table: str, checkpoint: str) -> None:
    """Each category's busiest hour, republished after every micro-batch.

    The hourly counts are a bounded state (categories x 24), kept in complete
    mode; each batch writes the current peaks as partition ``epoch=N``.
    """
    hourly = (transactions.where(F.col("category").isNotNull() & F.col("transaction_ts").isNotNull())
              .groupBy("category", F.hour("transaction_ts").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("purchases")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        peaks = peak_hours(batch).select("category", "peak_hour", "purchases")
        (peaks.withColumn("epoch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(table))

    run_until_caught_up(hourly.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_latest_epoch(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    latest = t.select(F.max("epoch")).scalar()
    return t.where(F.col("epoch") == latest).drop("epoch")


# ---------------------------------------------------------------- event-time windows

def on_arrival_clock(rows: DataFrame, event_ts: str, keep: str, lateness: str) -> DataFrame:
    """``event_at`` and the column ``keep`` of a stream whose windows close by arrival time.

    The arrival times join the stream as rows with a watermark of their own and
    without ``keep``.  Spark moves on with the slower of the two watermarks
    (``spark.sql.streaming.multipleWatermarkPolicy`` must be ``min``, its
    default), so a row dated in the future closes no window before that time
    has come; until then its own window stays open.
    """
    def timed(ts: str, value: Column) -> DataFrame:
        return (rows.select(ntz_as_instant(F.col(ts)).alias("event_at"), value.alias(keep))
                .withWatermark("event_at", lateness))
    clock = timed("ingested_at", F.lit(None).cast(rows.schema[keep].dataType))
    return timed(event_ts, F.col(keep)).unionByName(clock).where(F.col("event_at").isNotNull())


def daily_active_users(activity: DataFrame, out: str, checkpoint: str,
                       lateness: str = "24 hours") -> None:
    """Distinct active users per day, each day written once its lateness allowance passed.

    Two chained aggregations: (day, user) pairs, then users per day.  The
    watermark evicts a day's state once it closes, so state stays bounded to
    the open days.  Rows without a user are kept through the aggregations
    (and left out of the count) because a filter on them would be pushed
    below the watermark: that way a heartbeat row, with only times set, still
    advances event time and closes the last days when the source goes quiet.
    """
    pairs = (on_arrival_clock(activity, "activity_ts", "user_id", lateness)
             .groupBy(F.window("event_at", "1 day").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n")))
    per_day = pairs.groupBy("day").agg(F.count("user_id").alias("active_users"))
    out_rows = (per_day.where(F.col("active_users") > 0)
                .select(F.to_date(instant_as_ntz(F.col("day.start"))).alias("activity_date"), "active_users"))
    run_until_caught_up(out_rows.writeStream.outputMode("append").format("parquet").option("path", out),
                        checkpoint)


def category_hourly_windows(transactions: DataFrame, out: str, checkpoint: str,
                            lateness: str = "2 hours") -> None:
    """Sale rows per category in clock-hour windows, each written once the window closed.

    Rows without a category still advance event time (so do heartbeat rows):
    they are counted out by ``count(category)`` and their group is dropped on
    that aggregate value.  A filter on the category itself would be pushed
    below the watermark.
    """
    counts = (on_arrival_clock(transactions, "transaction_ts", "category", lateness)
              .groupBy(F.window("event_at", "1 hour").alias("w"), "category")
              .agg(F.count("category").alias("purchases")))
    out_rows = (counts.where(F.col("purchases") > 0)
                .select("category", instant_as_ntz(F.col("w.start")).alias("window_start"), "purchases"))
    run_until_caught_up(out_rows.writeStream.outputMode("append").format("parquet").option("path", out),
                        checkpoint)


# ---------------------------------------------------------------- append-only outputs

def activity_dedup(activity: DataFrame, table: str, checkpoint: str) -> None:
    """Write each log_id once, at its first arrival, to the append-only ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_first_arrivals(batch.sparkSession, batch.select(*ACTIVITY_COLUMNS), table,
                              ["log_id"], ["ingested_at"], batch_id, key_range=log_id_range())
    run_until_caught_up(activity.writeStream.foreachBatch(write), checkpoint)


QUARANTINE_COLUMNS = ["source", "record_id", "event_ts", "ingested_at", "delay_seconds"]


def late_row_quarantine(stream: DataFrame, source: str, record_id: str, event_ts: str,
                        quarantine: str, passed: str, checkpoint: str, hours: int = 1) -> None:
    """Route rows more than ``hours`` late to ``quarantine``; pass the rest to ``passed`` unchanged.

    Each micro-batch is read once, split in two, and written as its own
    partition of both tables, so a replayed batch overwrites what it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late = F.coalesce(is_late(F.col(event_ts), F.col("ingested_at"), hours), F.lit(False))
        flagged = batch.where(late).select(
            F.lit(source).alias("source"), F.col(record_id).alias("record_id"),
            F.col(event_ts).alias("event_ts"), "ingested_at",
            F.timestamp_diff("SECOND", F.col(event_ts), F.col("ingested_at")).alias("delay_seconds"))
        (flagged.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "batch").parquet(quarantine))
        overwrite_batch(batch.where(~late), passed, batch_id)
        batch.unpersist()
    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


# Size of the landed files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def landed_activity_files(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of newly landed activity CSV files as (file_name, line_no, line).

    The file source records every file it has taken in its checkpoint, so
    each file is read exactly once across restarts.  Files are read whole and
    split into numbered lines.  A micro-batch takes files of BATCH_BYTES in all,
    however many they are, or ``files_per_batch`` files.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    files = reader.load(landing_root.rstrip("/") + "/landing/activity")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"(landing/.*)$", 1)
    lines = files.select(rel.alias("file_name"), F.posexplode(file_lines(F.col("value"))))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("line"))


INGEST_COLUMNS = ["file_name", "line_no", "log_id", "user_id", "activity_type", "product_id", "activity_ts"]


def incremental_activity_ingest(spark: SparkSession, landing_root: str, table: str, quarantine: str,
                                checkpoint: str, files_per_batch: int | None = None) -> None:
    """Ingest newly landed activity files: clean rows to ``table``, flagged rows to ``quarantine``.

    One partition per micro-batch in both tables; a batch interrupted by a
    stop runs again under the same id and overwrites its partial output, so
    every line lands exactly once.  Before the first file has landed there is
    nothing to do.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_activity(batch).persist()
        overwrite_batch(parsed.where(F.col("issue").isNull()).select(*INGEST_COLUMNS), table, batch_id)
        overwrite_batch(parsed.where(F.col("issue").isNotNull()).select(*INGEST_COLUMNS, "issue", "line"),
                        quarantine, batch_id)
        parsed.unpersist()
    try:
        stream = landed_activity_files(spark, landing_root, files_per_batch)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


# ---------------------------------------------------------------- final tables in SQL
# After a stream has been read to its end, these state the tables the jobs
# above converge to.

USER_INTERACTION_COUNTS_SQL = """
SELECT user_id, count(*) AS interactions FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1
"""

PRODUCT_REVENUE_UPSERT_SQL = """
SELECT product_id, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_revenue
FROM store_transactions WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1
"""

ACTIVITY_DEDUP_SQL = """
SELECT log_id, user_id, activity_type, product_id, activity_ts, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) AS rn FROM activity_log)
WHERE rn = 1
"""

LATE_ROW_QUARANTINE_SQL = """
SELECT 'activity_log' AS source, log_id AS record_id, activity_ts AS event_ts, ingested_at,
       CAST(trunc(epoch_us(ingested_at - activity_ts) / 1000000.0) AS BIGINT) AS delay_seconds
FROM activity_log WHERE activity_ts IS NOT NULL AND ingested_at - activity_ts > INTERVAL 1 HOUR
UNION ALL
SELECT 'store_transactions', transaction_id, transaction_ts, ingested_at,
       CAST(trunc(epoch_us(ingested_at - transaction_ts) / 1000000.0) AS BIGINT)
FROM store_transactions WHERE transaction_ts IS NOT NULL AND ingested_at - transaction_ts > INTERVAL 1 HOUR
"""
