"""The four store tables, read as Parquet.

``root`` is a folder holding ``<table>.parquet`` (a file or a folder of part
files).  Nothing is read until an action runs, so the analyses' column
selections and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

ACTIVITY = "activity_log"
TRANSACTIONS = "store_transactions"
CATALOG = "product_catalog"
LANDING = "landing_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Store:
    """Lazy handles on the store tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def activity(self) -> DataFrame:
        return read_table(self.spark, self.root, ACTIVITY)

    @cached_property
    def transactions(self) -> DataFrame:
        return read_table(self.spark, self.root, TRANSACTIONS)

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.root, CATALOG)

    @cached_property
    def landing(self) -> DataFrame:
        return read_table(self.spark, self.root, LANDING)

# Schemas of the two fact tables, for readers that need them up front (streams).
ACTIVITY_SCHEMA = ("log_id bigint, user_id bigint, activity_type string, product_id bigint, "
                   "activity_ts timestamp_ntz, ingested_at timestamp_ntz")
TRANSACTIONS_SCHEMA = ("transaction_id bigint, user_id bigint, category string, product_id bigint, "
                       "quantity int, revenue decimal(18,2), transaction_ts timestamp_ntz, "
                       "ingested_at timestamp_ntz")
