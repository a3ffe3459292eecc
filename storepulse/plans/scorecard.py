"""One report of all categories from ordinary CSV files of activity, sales and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import field
from storepulse.functions.values import is_number, money_total, parse_exact, parse_time, ratio_or_zero
from storepulse.operators.latest import latest_per_key
from storepulse.operators.ranking import argmax_per_group
from storepulse.session import ensure_checkpoint_dir
from storepulse.sources.landing import (
    ACTIVITY_HEADER, TRANSACTIONS_HEADER, is_header, parse_catalog, quoted_fields, read_plain_files)


def category_scorecard(lines: DataFrame) -> DataFrame:
    """Per current catalog category: interactions, sales, conversion, revenue, busiest hour and best product.

    ``lines`` are raw lines as ``read_plain_files`` gives them.  Every file is read
    once: activity becomes a count per product, sales a few numbers per product and
    hour, and all figures follow from these.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    fields = F.col("fields")
    catalog = latest_per_key(parse_catalog(lines), ["product_id"], ["file_name", "line_no"])
    products = catalog.where(F.col("category") != "").select("product_id", "category").checkpoint()

    actions = (quoted_fields(lines, "activity").where(~is_header(fields, ACTIVITY_HEADER))
               .groupBy(field(fields, 4).alias("product_id")).agg(F.count(F.lit(1)).alias("interactions")))
    sold = quoted_fields(lines, "transactions").where(~is_header(fields, TRANSACTIONS_HEADER)).select(
        field(fields, 4).alias("product_id"), F.hour(parse_time(field(fields, 7))).alias("hour"),
        is_number(field(fields, 6)).alias("is_sale"), parse_exact(field(fields, 6)).alias("revenue"))
    hourly = (sold.groupBy("product_id", "hour")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_sale").alias("sales"), F.sum("revenue").alias("revenue"))
              .join(products, "product_id").checkpoint())

    per_product = (hourly.groupBy("category", "product_id")
                   .agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")).where("sales > 0"))
    interactions = (actions.join(products, "product_id").groupBy("category")
                    .agg(F.sum("interactions").alias("interactions")))
    totals = per_product.groupBy("category").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("total_revenue"),
        F.min_by("product_id", F.struct(-F.col("revenue"), F.col("product_id"))).alias("top_product_id"))
    hours = argmax_per_group(hourly.where("hour is not null").groupBy("category", "hour").agg(F.sum("rows").alias("rows")),
                             ["category"], "hour", "rows", "peak_hour").drop("rows")
    joined = products.select("category").distinct()
    for part in (interactions, totals, hours):
        joined = joined.join(part, "category", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "category", F.coalesce("interactions", zero).alias("interactions"), F.coalesce("sales", zero).alias("sales"),
        ratio_or_zero(F.col("sales"), F.col("interactions")).alias("conversion_rate"),
        money_total(F.coalesce("total_revenue", F.lit(0))).alias("total_revenue"), "peak_hour", "top_product_id")


def category_scorecard_job(spark: SparkSession, activity: str, transactions: str, catalog: str, out: str) -> DataFrame:
    """The scorecard of three CSV paths (files, folders or patterns), written to ``out`` as one CSV with a header."""
    lines = read_plain_files(spark, {"activity": activity, "transactions": transactions, "catalog": catalog})
    result = category_scorecard(lines).checkpoint()
    (result.repartition(1).sortWithinPartitions("category").write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    return result


CATEGORY_SCORECARD_SQL = """
WITH c AS (SELECT DISTINCT ON (product_id) product_id, trim(category) AS category FROM product_catalog
           ORDER BY product_id, line_no DESC),
p AS (SELECT * FROM c WHERE category <> ''),
i AS (SELECT category, count(*) AS interactions FROM activity_log JOIN p USING (product_id) GROUP BY 1),
t AS (SELECT p.category, product_id, revenue, hour(transaction_ts) AS h FROM store_transactions s JOIN p USING (product_id)),
r AS (SELECT category, product_id, count(*) AS sales, sum(revenue) AS revenue FROM t WHERE revenue IS NOT NULL GROUP BY 1, 2),
s AS (SELECT category, sum(sales) AS sales, sum(revenue) AS revenue,
             first(CAST(product_id AS VARCHAR) ORDER BY revenue DESC, CAST(product_id AS VARCHAR)) AS top FROM r GROUP BY 1),
h AS (SELECT category, first(h ORDER BY n DESC, h) AS h FROM (SELECT category, h, count(*) AS n FROM t WHERE h IS NOT NULL GROUP BY 1, 2)
      GROUP BY 1)
SELECT k.category, coalesce(interactions, 0) AS interactions, CAST(coalesce(sales, 0) AS BIGINT) AS sales,
       CASE WHEN coalesce(interactions, 0) = 0 THEN 0.0 ELSE coalesce(sales, 0)::DOUBLE / interactions END AS conversion_rate,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS total_revenue, CAST(h AS INTEGER) AS peak_hour, top AS top_product_id
FROM (SELECT DISTINCT category FROM p) k LEFT JOIN i USING (category) LEFT JOIN s USING (category) LEFT JOIN h USING (category)
"""
