"""Batch merges into keyed tables: the catalog and revenue per sale date.

Batches may arrive in any order and be applied more than once; every merge
touches only the partitions it has rows for and gives the same table whatever
the order or repetition.  A merge that was stopped is completed by applying its
batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.values import money_total
from storepulse.operators.tables import (
    bucket_of, merge_rows, read_batches, read_merged, touched_partitions, write_partitioned)
from storepulse.plans.catalog import CATALOG_COLUMNS

CATALOG_BUCKETS = 16


def merge_catalog_batch(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Merge catalog lines into the product table at ``path``.

    A product's row is replaced only by a line with a greater line_no, so the
    table converges to each product's last line whatever the batch order.
    """
    rows = lines.select(*CATALOG_COLUMNS).withColumn("bucket", bucket_of(["product_id"], CATALOG_BUCKETS))
    merge_rows(spark, rows, path, ["product_id"], "line_no", "bucket")


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    return read_merged(spark.read.parquet(path), ["product_id"], "line_no").select(*CATALOG_COLUMNS)


def merge_daily_revenue_batch(spark: SparkSession, transactions: DataFrame, path: str) -> None:
    """Merge one batch of sale rows into revenue per (sale_date, product_id) at ``path``.

    ``path``/ledger keeps each transaction_id (partitioned by sale date), so a
    re-applied batch or a repeated sale is counted once;
    ``path``/daily holds the totals, rebuilt only for the dates the batch
    touches, so late sales update earlier dates.
    """
    sales = (transactions
             .where(F.col("transaction_ts").isNotNull() & F.col("product_id").isNotNull()
                    & F.col("revenue").isNotNull())
             .select("transaction_id", F.to_date("transaction_ts").alias("sale_date"), "product_id",
                     "revenue", "ingested_at"))
    ledger = path + "/ledger"
    merge_rows(spark, sales, ledger, ["transaction_id"], "ingested_at", "sale_date")
    held = read_merged(touched_partitions(spark.read.parquet(ledger), sales, "sale_date"),
                       ["transaction_id", "sale_date"], "ingested_at")
    daily = (held.groupBy("sale_date", "product_id")
             .agg(F.count(F.lit(1)).alias("sales"), money_total(F.sum("revenue")).alias("revenue")))
    write_partitioned(daily, path + "/daily", "sale_date", "overwrite")


def read_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    daily = read_batches(spark, path + "/daily")
    if daily is None:
        schema = "sale_date date, product_id bigint, sales bigint, revenue decimal(38,2)"
        return spark.createDataFrame([], schema)
    return daily.select("sale_date", "product_id", "sales", "revenue")


CATALOG_MERGE_SQL = """
SELECT product_id, product_name, category, price, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
      FROM product_catalog)
WHERE rn = 1
"""

DAILY_REVENUE_MERGE_SQL = """
WITH s AS (SELECT DISTINCT ON (transaction_id) transaction_id, CAST(transaction_ts AS DATE) AS sale_date,
                  product_id, revenue
           FROM store_transactions
           WHERE transaction_ts IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL)
SELECT sale_date, product_id, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY 1, 2
"""
