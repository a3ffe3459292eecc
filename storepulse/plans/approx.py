"""Approximate answers with bounded error and bounded memory per group.

Each estimate comes from a mergeable sketch (HyperLogLog, KLL-style quantile
summaries, frequent-items), so tasks build partial sketches and only the
sketches cross the shuffle, whatever the number of rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import activity_kind
from storepulse.plans.timeofday import category_hourly_purchases, peak_hours
from storepulse.sources.tables import Store

# HyperLogLog precision: 2^14 registers give about 0.8% relative standard
# error; below a few hundred values the sketch stores exact hashes.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch behind approx_top_k.
TOP_K_TRACKED = 10_000
# Fraction of sale rows read by the sampled peak-hour estimate.
PEAK_SAMPLE_FRACTION = 0.9


def distinct_estimate(col: str):
    """Estimated number of distinct values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_users_per_product(activity: DataFrame) -> DataFrame:
    """Estimated distinct users per product, any activity type."""
    rows = activity.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("product_id").agg(distinct_estimate("user_id").alias("users"))


def approx_daily_active_users(activity: DataFrame) -> DataFrame:
    """Estimated distinct active users per date of activity_ts."""
    rows = activity.where(F.col("activity_ts").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy(F.to_date("activity_ts").alias("activity_date"))
            .agg(distinct_estimate("user_id").alias("active_users")))


def approx_revenue_quantiles(transactions: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of sale-row revenue per category, with exact row counts."""
    rows = transactions.where(F.col("category").isNotNull() & F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_category = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return per_category.select(
        "category", "n_rows",
        *[F.get(F.col("_q"), i).cast("decimal(18,2)").alias(name)
          for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_viewed_products(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most browsed products with approximate browse counts.

    A frequent-items sketch (``approx_top_k``) keeps a bounded number of
    counters per task, so memory does not grow with the number of products.
    """
    browses = activity.where(F.col("product_id").isNotNull()
                             & (activity_kind(F.col("activity_type")) == "Browse"))
    top = browses.agg(F.call_function("approx_top_k", F.col("product_id"), F.lit(k),
                                      F.lit(TOP_K_TRACKED)).alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("product_id"), F.col("t.count").cast("long").alias("browses")))


def approx_category_hourly_peak(transactions: DataFrame, fraction: float = PEAK_SAMPLE_FRACTION,
                                seed: int = 17) -> DataFrame:
    """Each category's busiest hour estimated from a Bernoulli sample of sale rows.

    Sampling is per row inside each task, so it needs no shuffle and reads a
    fixed share of the rows whatever their layout.
    """
    sample = transactions.sample(fraction=fraction, seed=seed)
    return peak_hours(category_hourly_purchases(sample)).select("category", "peak_hour")


def run_approx_distinct_users_per_product(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_users_per_product(Store(spark, root).activity)


def run_approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_users(Store(spark, root).activity)


def run_approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_revenue_quantiles(Store(spark, root).transactions)


def run_approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_viewed_products(Store(spark, root).activity)


def run_approx_category_hourly_peak(spark: SparkSession, root: str) -> DataFrame:
    return approx_category_hourly_peak(Store(spark, root).transactions)
