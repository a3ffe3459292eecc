"""The building blocks of the jobs, each runnable on its own over the store tables.

Scans, filters, joins, aggregations, rankings, set operations and column
functions are the steps the analyses are made of.  Each ``run_<step>`` shows
one step over the whole tables, so it can be inspected and timed in
isolation; the analyses themselves call the underlying functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import field, split_plain, strip_cr
from storepulse.functions.values import money_total, parse_money, parse_time
from storepulse.operators.ranking import one_per_value
from storepulse.plans import landed
from storepulse.plans.catalog import catalog_current
from storepulse.plans.conversion import product_sales, sale_rows
from storepulse.plans.engagement import user_interactions
from storepulse.session import run_folder
from storepulse.sinks.reports import (
    keyed_json_line, read_keyed_json, tab_line, write_keyed_json, write_merged_csv, write_text_report)
from storepulse.sources.landing import (
    ACTIVITY_FIELDS, ACTIVITY_HEADER, TRANSACTIONS_HEADER, has_width, is_header, parse_activity, parse_transactions,
    quoted_fields)
from storepulse.sources.tables import Store


# ---------------------------------------------------------------- scans and sinks

def run_scan_activity_csv(spark: SparkSession, root: str) -> DataFrame:
    """Landed activity lines as typed rows with their issue."""
    return parse_activity(Store(spark, root).landing).drop("line")


def run_scan_transactions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Landed transaction lines as typed rows, quote-aware."""
    return parse_transactions(Store(spark, root).landing).drop("line")


def run_scan_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Landed catalog files as one current row per product."""
    return landed.catalog_ingest(Store(spark, root).landing)


def run_scan_ranked_parts(spark: SparkSession, root: str) -> DataFrame:
    """The revenue job's keyed JSON part files, written and read back as rows."""
    out = run_folder(spark, "scan_ranked_parts")
    landed.category_top_products_job(Store(spark, root).landing, out)
    rows, _ = read_keyed_json(spark, out + "/parts")
    return rows


def run_sink_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-product conversion report, written as tab-separated text and read back."""
    out = run_folder(spark, "sink_text_report")
    from storepulse.plans.conversion import product_conversion
    s = Store(spark, root)
    conv = product_conversion(s.activity, s.transactions)
    text = tab_line(F.col("product_id"), F.col("category"), F.col("conversion_rate"), F.col("total_revenue"))
    write_text_report(conv.select(F.col("product_id").cast("string").alias("key"), text.alias("value")),
                      out, ["key"])
    return spark.read.text(out)


def run_sink_keyed_json(spark: SparkSession, root: str) -> DataFrame:
    """Top products per catalog category as keyed JSON part files, read back raw with file names."""
    from storepulse.plans.revenue import category_top_products
    s = Store(spark, root)
    out = run_folder(spark, "sink_keyed_json")
    write_keyed_json(category_top_products(s.transactions, s.catalog), out, "category",
                     ["product_name", "total_revenue", "price"], [F.desc("total_revenue"), F.asc("product_id")])
    return spark.read.text(out).select(F.col("_metadata.file_name").alias("file_name"), "value")


def run_sink_merged_csv(spark: SparkSession, root: str) -> DataFrame:
    """Top products per catalog category as one merged CSV, read back with its header."""
    from storepulse.plans.revenue import category_top_products
    s = Store(spark, root)
    out = run_folder(spark, "sink_merged_csv")
    write_merged_csv(category_top_products(s.transactions, s.catalog), out)
    return (spark.read.option("header", True).option("escape", '"')
            .schema("Category string, ProductName string, TotalRevenue decimal(38,2), Price decimal(18,2)")
            .csv(out))


# ---------------------------------------------------------------- projections and filters

def _activity_lines(spark: SparkSession, root: str) -> DataFrame:
    return quoted_fields(Store(spark, root).landing, "activity")


def run_project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Activity line fields picked by position into named text columns."""
    lines = _activity_lines(spark, root)
    return lines.select("file_name", "line_no",
                        *[field(F.col("fields"), i + 1).alias(c) for i, c in enumerate(ACTIVITY_FIELDS)])


def run_filter_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed activity and transaction lines without their header lines, wherever they occur."""
    landing = Store(spark, root).landing
    acts = quoted_fields(landing, "activity").where(~is_header(F.col("fields"), ACTIVITY_HEADER))
    txns = quoted_fields(landing, "transactions").where(~is_header(F.col("fields"), TRANSACTIONS_HEADER))
    return acts.unionByName(txns).select("file_name", "line_no", "line")


def run_filter_field_count(spark: SparkSession, root: str, least: int = 7, most: int | None = 7) -> DataFrame:
    """Transaction lines of ``least`` to ``most`` fields, by default the time-of-day job's width."""
    lines = quoted_fields(Store(spark, root).landing, "transactions")
    return (lines.where(~is_header(F.col("fields"), TRANSACTIONS_HEADER) & has_width(F.col("fields"), least, most))
            .select("file_name", "line_no", "fields"))


def run_filter_parsable(spark: SparkSession, root: str) -> DataFrame:
    """Typed transaction rows whose revenue and time both parse."""
    rows = parse_transactions(Store(spark, root).landing)
    return rows.where(F.col("revenue").isNotNull() & F.col("transaction_ts").isNotNull()).drop("issue", "line")


# ---------------------------------------------------------------- joins, unions, aggregations

def union_tagged(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Activity and sale rows as one table tagged 'action' or 'sale'."""
    acts = (activity.where(F.col("product_id").isNotNull())
            .select(F.lit("action").alias("source"), "product_id", "activity_type"))
    sales = (sale_rows(transactions)
             .select(F.lit("sale").alias("source"), "product_id", "category", "quantity", "revenue"))
    return acts.unionByName(sales, allowMissingColumns=True)


def tagged_counts(tagged: DataFrame) -> DataFrame:
    """Interactions and sales per product in one pass over the tagged union."""
    return tagged.groupBy("product_id").agg(F.count_if(F.col("source") == "action").alias("interactions"),
                                            F.count_if(F.col("source") == "sale").alias("sales"))


def run_union_tagged(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return union_tagged(s.activity, s.transactions)


def run_agg_tagged_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return tagged_counts(union_tagged(s.activity, s.transactions))


def run_join_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product joined (inner) to its current catalog line."""
    s = Store(spark, root)
    totals = sale_rows(s.transactions).groupBy("product_id").agg(
        money_total(F.sum("revenue")).alias("total_revenue"))
    return totals.join(catalog_current(s.catalog), "product_id")


def run_agg_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return user_interactions(Store(spark, root).activity)


def run_agg_revenue_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue per product."""
    return (sale_rows(Store(spark, root).transactions).groupBy("product_id")
            .agg(money_total(F.sum("revenue")).alias("total_revenue")))


def run_agg_last_category(spark: SparkSession, root: str) -> DataFrame:
    """The category of each product's latest sale."""
    return product_sales(Store(spark, root).transactions).select("product_id", "category")


def run_rank_one_per_score(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct per-user activity count with its smallest user."""
    return one_per_value(user_interactions(Store(spark, root).activity), "interactions", "user_id")


def run_sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Product conversion ordered by product id as text, as the reports are."""
    from storepulse.plans.conversion import product_conversion
    s = Store(spark, root)
    return product_conversion(s.activity, s.transactions).orderBy(F.col("product_id").cast("string"))


# ---------------------------------------------------------------- column functions

def run_fn_split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line split on every comma, trailing empty fields dropped."""
    landing = Store(spark, root).landing
    return landing.select("file_name", "line_no", split_plain(strip_cr(F.col("line"))).alias("fields"))


def run_fn_parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Field 6 of every transaction line and its value as money (NULL when unreadable)."""
    lines = quoted_fields(Store(spark, root).landing, "transactions")
    text = field(F.col("fields"), 6)
    return lines.select("file_name", "line_no", text.alias("text"), parse_money(text).alias("revenue"))


def run_fn_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Field 7 of every transaction line, its zone-less time and hour of day."""
    lines = quoted_fields(Store(spark, root).landing, "transactions")
    ts = parse_time(field(F.col("fields"), 7))
    return lines.select("file_name", "line_no", ts.alias("transaction_ts"), F.hour(ts).alias("hour_of_day"))


def run_fn_report_line(spark: SparkSession, root: str) -> DataFrame:
    """The three report layouts (engagement, conversion, time of day) as text lines."""
    from storepulse.plans.conversion import product_conversion
    from storepulse.plans.timeofday import category_peak_hour
    s = Store(spark, root)
    users = user_interactions(s.activity).select(
        F.lit("engagement").alias("report"), tab_line(F.col("user_id"), F.col("interactions")).alias("line"))
    conv = product_conversion(s.activity, s.transactions).select(
        F.lit("conversion").alias("report"),
        tab_line(F.col("product_id"), F.concat(F.coalesce("category", F.lit("")), F.lit(", ConversionRate: "),
                                               F.col("conversion_rate").cast("string"),
                                               F.lit(", CumulativeRevenue: "),
                                               F.col("total_revenue").cast("string"))).alias("line"))
    peak = category_peak_hour(s.transactions).select(
        F.lit("time_of_day").alias("report"),
        tab_line(F.col("category"), F.format_string("Most Popular Hour: %d with %d purchases",
                                                    "peak_hour", "purchases")).alias("line"))
    return users.unionByName(conv).unionByName(peak)


def run_fn_json_record(spark: SparkSession, root: str) -> DataFrame:
    """Top products encoded as keyed JSON lines and decoded back, side by side."""
    from storepulse.plans.revenue import category_top_products
    s = Store(spark, root)
    top = category_top_products(s.transactions, s.catalog)
    encoded = top.select(keyed_json_line(F.col("category"), [F.col("product_name"), F.col("total_revenue"),
                                                              F.col("price")]).alias("value"))
    key_text = F.regexp_extract("value", r"^([^\t]*)\t", 1)
    items = F.from_json(F.regexp_extract("value", r"\t(.*)$", 1), "array<string>")
    return encoded.select(
        "value",
        F.get_json_object(F.concat(F.lit("["), key_text, F.lit("]")), "$[0]").alias("category"),
        F.get(items, 0).alias("product_name"),
        F.get(items, 1).try_cast("decimal(38,2)").alias("total_revenue"),
        F.get(items, 2).try_cast("decimal(18,2)").alias("price"))


AGG_USER_COUNTS_SQL = """
SELECT user_id, count(*) AS interactions FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1
"""

AGG_REVENUE_SUM_SQL = """
SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue FROM store_transactions
WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1
"""

AGG_TAGGED_COUNTS_SQL = """
WITH t AS (SELECT 'action' AS source, product_id FROM activity_log WHERE product_id IS NOT NULL
           UNION ALL
           SELECT 'sale', product_id FROM store_transactions
           WHERE product_id IS NOT NULL AND revenue IS NOT NULL)
SELECT product_id, count(*) FILTER (WHERE source = 'action') AS interactions,
       count(*) FILTER (WHERE source = 'sale') AS sales
FROM t GROUP BY 1
"""

RANK_ONE_PER_SCORE_SQL = """
WITH c AS (SELECT user_id, count(*) AS interactions FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1)
SELECT interactions, min(user_id) AS user_id FROM c GROUP BY 1
"""

JOIN_CATALOG_SQL = """
WITH t AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue FROM store_transactions
           WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
                     FROM product_catalog) WHERE rn = 1)
SELECT t.product_id, t.total_revenue, c.product_name, c.category, c.price, c.line_no
FROM t JOIN c ON t.product_id = c.product_id
"""
