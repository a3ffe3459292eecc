"""The product catalog: its current state and its history of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.latest import change_points, latest_per_key
from storepulse.session import run_folder
from storepulse.sources.tables import Store

CATALOG_COLUMNS = ["product_id", "product_name", "category", "price", "line_no"]


def catalog_current(catalog: DataFrame) -> DataFrame:
    """One row per product: its line with the greatest line_no (later lines win)."""
    return latest_per_key(catalog.select(*CATALOG_COLUMNS), ["product_id"], ["line_no"])


def current_categories(catalog: DataFrame) -> DataFrame:
    """product_id and the category of its current catalog line."""
    return catalog_current(catalog).select("product_id", "category")


def catalog_history(catalog: DataFrame) -> DataFrame:
    """One row per version of a product's entry.

    A line starts a new version unless name, category and price all equal
    (nulls equal) those of the product's previous line.  Each version records
    the line that started it and the line that started the next one.
    """
    versions = change_points(catalog.select(*CATALOG_COLUMNS), ["product_id"], "line_no",
                             ["product_name", "category", "price"])
    return versions.select(
        "product_id",
        F.col("_version").cast("int").alias("version"),
        "product_name", "category", "price",
        F.col("line_no").alias("valid_from_line"),
        F.col("_next_start").alias("valid_to_line"),
        F.col("_next_start").isNull().alias("is_current"),
    )


def run_catalog_current(spark: SparkSession, root: str) -> DataFrame:
    return catalog_current(Store(spark, root).catalog)


def write_catalog_history(catalog: DataFrame, path: str) -> DataFrame:
    """Write the version history table, ordered by product and version, and read it back."""
    history = catalog_history(catalog)
    (history.repartitionByRange("product_id").sortWithinPartitions("product_id", "version")
     .write.mode("errorifexists").parquet(path))
    return catalog.sparkSession.read.parquet(path)


def run_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    return write_catalog_history(Store(spark, root).catalog, run_folder(spark, "catalog_history"))


CATALOG_CURRENT_SQL = """
SELECT product_id, product_name, category, price, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
      FROM product_catalog)
WHERE rn = 1
"""

CATALOG_HISTORY_SQL = """
WITH marked AS (
  SELECT *, lag(line_no) OVER w IS NULL
            OR lag(product_name) OVER w IS DISTINCT FROM product_name
            OR lag(category) OVER w IS DISTINCT FROM category
            OR lag(price) OVER w IS DISTINCT FROM price AS starts
  FROM product_catalog
  WINDOW w AS (PARTITION BY product_id ORDER BY line_no)
), v AS (SELECT * FROM marked WHERE starts)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS INTEGER) AS version,
       product_name, category, price,
       line_no AS valid_from_line,
       lead(line_no) OVER (PARTITION BY product_id ORDER BY line_no) AS valid_to_line,
       lead(line_no) OVER (PARTITION BY product_id ORDER BY line_no) IS NULL AS is_current
FROM v
"""
