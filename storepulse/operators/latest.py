"""Picking one row per key: the latest line, the first arrival, versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """For each key, the whole row that is greatest under ``order``.

    ``max_by`` over a struct of the row keeps one row per key in one
    aggregation; rows tied in ``order`` must be copies of each other.
    """
    cols = [c for c in df.columns if c not in key]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = F.max_by(F.struct(*cols), ordering).alias("_row")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col("_row." + c).alias(c) for c in cols])


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """For each key, the whole row that is least under ``order``.

    Each task keeps one row per key before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def change_points(df: DataFrame, key: Sequence[str], order: str, compared: Sequence[str]) -> DataFrame:
    """Rows whose ``compared`` values differ (nulls equal) from the previous row of the key.

    Adds ``_version`` (1, 2, ... per key) and ``_next_start`` (the ``order``
    value where the next version starts, NULL for the last).
    """
    w = Window.partitionBy(*key).orderBy(order)
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(order).over(w).isNull()
    starts = df.withColumn("_starts", first | changed).where("_starts").drop("_starts")
    w2 = Window.partitionBy(*key).orderBy(order)
    return (starts
            .withColumn("_version", F.row_number().over(w2))
            .withColumn("_next_start", F.lead(order).over(w2)))
