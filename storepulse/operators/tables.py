"""Writing keyed tables so that loads can be replayed safely.

Tables live in a folder of Parquet files partitioned by ``batch``.  A load
writes only its own batch partition (dynamic partition overwrite), so applying
the same batch again replaces exactly what it wrote before, and a failed load
can simply be re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from storepulse.operators.latest import earliest_per_key, latest_per_key

BATCH = "batch"
KEY_RANGE = "key_range"


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def next_batch(spark: SparkSession, path: str) -> int:
    """A batch id greater than all in the table at ``path``; 0 for a new table."""
    existing = read_batches(spark, path)
    last = None if existing is None else existing.agg(F.max(BATCH)).first()[0]
    return 0 if last is None else last + 1


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch=batch_id`` of the table at ``path``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def append_first_arrivals(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str],
                          order: Sequence[Column | str], batch_id: int,
                          key_range: Column | None = None) -> None:
    """Add to the table at ``path`` the keys of ``rows`` not written by an earlier batch.

    Within the batch each key keeps its least row under ``order``.  Keys seen in
    any batch with a smaller id are left out with an anti join that reads only
    the key columns of the table.  Rows must arrive in ``order``: a key's first
    arrival is never in a later batch than a re-delivery of it.

    ``key_range`` (a coarse function of the key, e.g. id div 1,000,000) adds a
    ``key_range`` partition level: a batch then reads earlier keys only from
    the partitions between its own smallest and largest range (scalar
    subqueries evaluated before the files are listed), which keeps the
    per-batch cost flat when ids grow with time.
    """
    first = earliest_per_key(rows, list(key), order)
    parts = [BATCH]
    if key_range is not None:
        first = first.withColumn(KEY_RANGE, key_range).persist()
        parts = [KEY_RANGE, BATCH]
    try:
        new = first
        existing = read_batches(spark, path)
        if existing is not None:
            seen = existing.where(F.col(BATCH) < batch_id)
            if key_range is not None:
                low = first.select(F.min(KEY_RANGE)).scalar()
                high = first.select(F.max(KEY_RANGE)).scalar()
                seen = seen.where(F.col(KEY_RANGE).between(low, high))
            new = first.join(seen.select(*key), list(key), "left_anti")
        (new.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))
    finally:
        if key_range is not None:
            first.unpersist()


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    """A stable bucket number for a key, used to rewrite only touched parts of a table."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def merge_rows(spark: SparkSession, updates: DataFrame, path: str, key: Sequence[str], version: str,
               partition_by: str) -> None:
    """Add to the keyed table at ``path`` the rows of ``updates`` newer than what it holds.

    Nothing written before is replaced or removed, so a merge stopped half-way
    loses no row, and merging the same updates again adds only what is missing.
    ``read_merged`` gives the table: per key, the row of the greatest ``version``.

    Only the partitions (``partition_by``, a function of the key) touched by the
    updates are read, and only their keys and versions.
    """
    keys = list(dict.fromkeys([*key, partition_by]))
    rows = latest_per_key(updates, keys, [version])
    existing = read_batches(spark, path)
    if existing is not None:
        held = touched_partitions(existing, updates, partition_by).groupBy(*keys).agg(F.max(version).alias("_held"))
        rows = (rows.join(held, keys, "left")
                .where(F.col("_held").isNull() | (F.col(version) > F.col("_held"))).drop("_held"))
    write_partitioned(rows, path, partition_by, "append")


def touched_partitions(table: DataFrame, updates: DataFrame, partition_by: str) -> DataFrame:
    """The partitions of ``table`` that ``updates`` has rows for.

    Their values are a scalar subquery (bounded by the number of partitions)
    that the scan evaluates before listing files.
    """
    touched = updates.select(F.collect_set(partition_by)).scalar()
    return table.where(F.array_contains(touched, F.col(partition_by)))


def write_partitioned(df: DataFrame, path: str, partition_by: str, mode: str) -> None:
    """Write ``df`` partitioned by a column, in few files per partition.

    Rebalancing by that column first keeps every task from opening a file in
    every partition, and still splits a partition too large for one task.
    """
    (df.hint("rebalance", partition_by).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def read_merged(table: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Per key, the row of the greatest ``version`` of a table that ``merge_rows`` writes."""
    return latest_per_key(table, key, [version])
