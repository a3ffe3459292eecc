"""When people buy: sale rows by category, hour of day and day of week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.ranking import argmax_per_group
from storepulse.sources.tables import Store


def _timed_sales(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("category").isNotNull() & F.col("transaction_ts").isNotNull())


def category_hourly_purchases(transactions: DataFrame) -> DataFrame:
    """Sale rows per exact category text and hour of the zone-less time.

    Each task pre-aggregates to at most 24 rows per category before the
    shuffle, so a few huge categories do not make a few huge tasks.
    """
    return (_timed_sales(transactions)
            .groupBy("category", F.hour("transaction_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("purchases")))


def peak_hours(hourly: DataFrame) -> DataFrame:
    """The busiest hour per category from hourly counts; ties to the earliest hour."""
    return argmax_per_group(hourly, ["category"], "hour_of_day", "purchases",
                            item_alias="peak_hour")


def category_peak_hour(transactions: DataFrame) -> DataFrame:
    return peak_hours(category_hourly_purchases(transactions)).select(
        "category", "peak_hour", "purchases")


def weekday_hour_purchases(transactions: DataFrame) -> DataFrame:
    """Sale rows per category, ISO day of week (1 = Monday) and hour of day."""
    return (_timed_sales(transactions)
            .groupBy("category",
                     (F.weekday("transaction_ts") + 1).alias("weekday"),
                     F.hour("transaction_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("purchases")))


def run_category_hourly_purchases(spark: SparkSession, root: str) -> DataFrame:
    return category_hourly_purchases(Store(spark, root).transactions)


def run_category_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return category_peak_hour(Store(spark, root).transactions)


def run_weekday_hour_purchases(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_purchases(Store(spark, root).transactions)


CATEGORY_HOURLY_PURCHASES_SQL = """
SELECT category, CAST(hour(transaction_ts) AS INTEGER) AS hour_of_day, count(*) AS purchases
FROM store_transactions WHERE category IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_PEAK_HOUR_SQL = f"""
WITH h AS ({CATEGORY_HOURLY_PURCHASES_SQL})
SELECT category, arg_min(hour_of_day, (-purchases, hour_of_day)) AS peak_hour, max(purchases) AS purchases
FROM h GROUP BY category
"""

WEEKDAY_HOUR_PURCHASES_SQL = """
SELECT category, CAST(isodow(transaction_ts) AS INTEGER) AS weekday,
       CAST(hour(transaction_ts) AS INTEGER) AS hour_of_day, count(*) AS purchases
FROM store_transactions WHERE category IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2, 3
"""
