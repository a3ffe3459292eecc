"""As-of join: for each row, the last earlier row of another table with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, earlier: DataFrame, key: Sequence[str], at: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with the struct ``last``: the last row of ``earlier`` of the same key and not later than ``at``.

    Both tables hold the key and the time ``at``; ties in time go to the greatest
    ``order``.  ``last`` is NULL where nothing precedes.  Keys and times must not
    be NULL.

    Rows are never paired.  Both tables are sorted together within each key and
    day, so that a busy key spreads over tasks, and each day's last row is handed
    on to the days after it.
    """
    own = [c for c in rows.columns if c not in key and c != at]
    found = F.struct(at, *[c for c in earlier.columns if c not in key and c != at])
    tagged = (rows.select(*key, at, F.struct(*own).alias("_row"))
              .unionByName(earlier.select(*key, at, found.alias("_found"), *[F.col(c).alias(f"_{c}") for c in order]),
                           allowMissingColumns=True)
              .withColumn("_day", F.to_date(at)))
    slices = [*key, "_day"]
    # At equal times the earlier table's rows come first.
    so_far = (Window.partitionBy(*slices).orderBy(at, F.col("_row").isNotNull(), *[f"_{c}" for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = tagged.withColumn("_last", F.last("_found", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())

    rank = F.struct(at, *[f"_{c}" for c in order])
    days = tagged.groupBy(*slices).agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), rank)).alias("_found"))
    before = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    handed = days.select(*slices, F.last("_found", ignorenulls=True).over(before).alias("_handed"))
    joined = within.join(handed.where(F.col("_handed").isNotNull()), slices, "left")
    return joined.select(*key, at, "_row.*", F.coalesce("_last", "_handed").alias("last"))
