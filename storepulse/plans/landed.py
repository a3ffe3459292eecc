"""Ingest of landed CSV files and the end-to-end batch jobs built on them.

The jobs read the raw landed lines (``landing_lines``: file_name, line_no,
line), apply each job's positional layout and width rules, and write the
job's report.  Every ``*_job`` function returns its result (a DataFrame, or a
``JobResult`` that adds the count of skipped lines for the jobs that count
them) and, given an output folder, writes its reports there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import field, split_plain, strip_cr
from storepulse.functions.values import is_number, money_total, parse_exact, parse_time, ratio_or_zero
from storepulse.operators.latest import latest_per_key
from storepulse.operators.ranking import one_per_value, top_k, top_n_per_group
from storepulse.plans.timeofday import peak_hours
from storepulse.session import ensure_checkpoint_dir, run_folder
from storepulse.sinks.reports import (
    ranked_order, read_keyed_json, tab_line, write_keyed_json, write_merged_csv, write_text_report)
from storepulse.sources.landing import (
    ACTIVITY_HEADER, TRANSACTIONS_HEADER, has_width, is_header, of_kind, parse_activity, parse_catalog,
    parse_transactions, quoted_fields, read_numbered_lines)
from storepulse.sources.tables import Store

ACTIVITY_OUT = ["file_name", "line_no", "log_id", "user_id", "activity_type", "product_id",
                "activity_ts"]
TRANSACTIONS_OUT = ["file_name", "line_no", "transaction_id", "user_id", "category", "product_id",
                    "quantity", "revenue", "transaction_ts"]


# ---------------------------------------------------------------- ingest

def activity_ingest(landing: DataFrame) -> DataFrame:
    """Every non-header activity line as a typed row with its issue (or NULL)."""
    return parse_activity(landing).select(*ACTIVITY_OUT, "issue")


def transactions_ingest(landing: DataFrame) -> DataFrame:
    """Every non-header transaction line as a typed row with its issue (or NULL)."""
    return parse_transactions(landing).select(*TRANSACTIONS_OUT, "issue")


class IngestIssues(ValueError):
    """Raised by a strict ingest when some landed lines were flagged."""


def write_ingest(parsed: DataFrame, clean_path: str, quarantine_path: str,
                 columns: list[str], strict: bool = False) -> DataFrame:
    """Write clean rows to the typed table and flagged rows, with raw line, to quarantine.

    The parsed lines are checkpointed once so both writes read the same rows
    without parsing twice.  With ``strict`` nothing is written when any line
    is flagged; the issue counts are raised instead.  Returns the parsed
    lines as checkpointed.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    parsed = parsed.checkpoint()
    if strict:
        issues = (parsed.where(F.col("issue").isNotNull()).groupBy("issue")
                  .agg(F.count(F.lit(1)).alias("n")).collect())
        if issues:
            raise IngestIssues(", ".join(f"{r['issue']}: {r['n']}" for r in sorted(issues)))
    parsed.where(F.col("issue").isNull()).select(*columns).write.mode("errorifexists").parquet(clean_path)
    (parsed.where(F.col("issue").isNotNull()).select(*columns, "issue", "line")
     .write.mode("errorifexists").parquet(quarantine_path))
    return parsed


def history_load(spark: SparkSession, activity: str, transactions: str, out: str) -> DataFrame:
    """Load one large CSV file per kind into the typed tables ``out``/activity and ``out``/transactions.

    Each table is written once, parted into quality=clean and quality=bad; bad rows
    keep their reason and text.  Returns all bad lines with their kind and their
    number in the file.  However a file is split for reading, the result is the same.
    """
    found = []
    for kind, path, parse, columns in (("activity", activity, parse_activity, ACTIVITY_OUT),
                                       ("transactions", transactions, parse_transactions, TRANSACTIONS_OUT)):
        lines = read_numbered_lines(spark, path).select(F.lit(f"landing/{kind}/").alias("file_name"), "line_no", "line")
        bad = F.col("issue").isNotNull()
        rows = parse(lines).select(*columns[1:], "issue", F.when(bad, strip_cr(F.col("line"))).alias("line"),
                                   F.when(bad, "bad").otherwise("clean").alias("quality"))
        rows.write.mode("errorifexists").partitionBy("quality").parquet(f"{out}/{kind}")
        held = spark.read.schema(rows.schema).parquet(f"{out}/{kind}")
        found.append(held.where("quality = 'bad'").select(F.lit(kind).alias("kind"), "line_no", "issue", "line"))
    return found[0].unionByName(found[1])


def catalog_ingest(landing: DataFrame) -> DataFrame:
    """One current row per product from landed catalog files; the last line wins.

    Lines are ordered by (file_name, line_no); empty product ids are skipped.
    """
    lines = parse_catalog(landing).where(F.col("product_id") != "")
    current = latest_per_key(lines, ["product_id"], ["file_name", "line_no"])
    return current.select("product_id", "product_name", "category", "price")


def ingest_issue_counts(landing: DataFrame) -> DataFrame:
    """Flagged landed lines per file kind and reason (headers never count)."""
    issues = (parse_activity(landing).select(F.lit("activity").alias("kind"), "issue")
              .unionByName(parse_transactions(landing).select(F.lit("transactions").alias("kind"), "issue")))
    return (issues.where(F.col("issue").isNotNull())
            .groupBy("kind", "issue").agg(F.count(F.lit(1)).alias("n_lines")))


# ---------------------------------------------------------------- engagement jobs

def landed_user_lines(landing: DataFrame) -> DataFrame:
    """Per user text, the number of activity lines naming it.

    The engagement jobs' layout: split on every comma, header lines and lines
    with fewer than two fields skipped, user = trimmed field 2 compared as text.
    """
    fields = split_plain(strip_cr(F.col("line")))
    lines = of_kind(landing, "activity").select(fields.alias("fields"))
    users = (lines.where(~is_header(F.col("fields"), ACTIVITY_HEADER) & (F.size("fields") >= 2))
             .select(F.trim(field(F.col("fields"), 2)).alias("user_id"))
             .where(F.col("user_id") != ""))
    return users.groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions"))


def engaged_users_job(landing: DataFrame, out: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` users with the most landed activity lines; ties to the smaller text."""
    result = top_k(landed_user_lines(landing), [F.desc("interactions"), F.asc("user_id")], k)
    if out:
        result = _materialize(result)
        write_text_report(result.select("interactions", "user_id",
                                        tab_line(F.col("user_id"), F.col("interactions"))),
                          out, [F.desc("interactions"), F.asc("user_id")], bounded=True)
    return result


def engagement_levels_job(landing: DataFrame, out: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct per-user line counts, each with its smallest user."""
    levels = one_per_value(landed_user_lines(landing), "interactions", "user_id")
    result = top_k(levels, [F.desc("interactions")], k).select("user_id", "interactions")
    if out:
        result = _materialize(result)
        write_text_report(result.select("interactions", tab_line(F.col("user_id"), F.col("interactions"))),
                          out, [F.desc("interactions")], bounded=True)
    return result


# ---------------------------------------------------------------- conversion jobs

@dataclass
class JobResult:
    """A job's result and, when it wrote reports, a one-row count of skipped lines."""
    result: DataFrame
    skipped: DataFrame | None = None


def landed_sales_by_product(landing: DataFrame) -> DataFrame:
    """Transaction lines with at least 6 fields, reduced per (product, category, readable).

    ``readable`` tells whether field 6 is a finite number; keeping the
    unreadable lines as their own groups lets one small aggregate feed both the
    result and the count of skipped lines.
    """
    txn = quoted_fields(landing, "transactions")
    fs = F.col("fields")
    lines = (txn.where(~is_header(fs, TRANSACTIONS_HEADER) & (F.size(fs) >= 6))
             .select(field(fs, 4).alias("product_id"), field(fs, 3).alias("category"),
                     is_number(field(fs, 6)).alias("readable"), parse_exact(field(fs, 6)).alias("revenue"),
                     parse_time(field(fs, 7)).alias("ts")))
    return (lines.groupBy("product_id", "category", "readable")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"), F.max("ts").alias("latest")))


def landed_interactions(landing: DataFrame) -> DataFrame:
    """Activity lines per product id text."""
    acts = quoted_fields(landing, "activity")
    acts = acts.where(~is_header(F.col("fields"), ACTIVITY_HEADER) & (F.size("fields") >= 4))
    return (acts.select(field(F.col("fields"), 4).alias("product_id"))
            .where(F.col("product_id") != "")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("interactions")))


def landed_product_conversion(landing: DataFrame, sales_by_product: DataFrame | None = None) -> DataFrame:
    """Per product id text: interactions, sales, rate, revenue, latest sale's category."""
    per_category = sales_by_product if sales_by_product is not None else landed_sales_by_product(landing)
    return conversion_of(landed_interactions(landing), per_category)


def conversion_of(interactions: DataFrame, per_category: DataFrame) -> DataFrame:
    """The conversion report from interactions per product and sales in groups within (product, category)."""
    per_category = per_category.where(F.col("readable") & (F.col("product_id") != ""))
    latest_key = F.when(F.col("category").isNotNull() & (F.col("category") != ""),
                        F.struct(F.col("latest").isNotNull(), F.col("latest"), F.col("category")))
    sales = (per_category.groupBy("product_id")
             .agg(F.max_by("category", latest_key).alias("category"),
                  F.sum("n").alias("sales"), money_total(F.sum("revenue")).alias("total_revenue")))
    joined = interactions.join(sales, "product_id", "full")
    return joined.select(
        "product_id", "category",
        F.coalesce("interactions", F.lit(0)).alias("interactions"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        ratio_or_zero(F.col("sales"), F.col("interactions")).alias("conversion_rate"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(38,2)")).alias("total_revenue"))


def product_conversion_job(landing: DataFrame, out: str | None = None,
                           revenue_label: str = "CumulativeRevenue") -> JobResult:
    """The conversion job over landed files, with a per-product text report.

    Report lines read ``product<TAB>category, ConversionRate: r, <label>: revenue``
    ordered by product id as text, in ``out``/report; the number of
    transaction lines skipped for unreadable revenue goes to ``out``/skipped.
    """
    if not out:
        return JobResult(landed_product_conversion(landing))
    by_product = _materialize(landed_sales_by_product(landing))
    skipped = _skipped(by_product.where(~F.col("readable")), "unreadable_revenue")
    result = _materialize(landed_product_conversion(landing, by_product))
    text = F.concat(F.coalesce("category", F.lit("")), F.lit(", ConversionRate: "),
                    F.col("conversion_rate").cast("string"), F.lit(f", {revenue_label}: "),
                    F.col("total_revenue").cast("string"))
    write_text_report(result.select("product_id", tab_line(F.col("product_id"), text)),
                      out + "/report", ["product_id"])
    skipped.write.mode("errorifexists").json(out + "/skipped")
    return JobResult(result, skipped)


def category_conversion_job(landing: DataFrame, out: str | None = None) -> DataFrame:
    """Per category of the landed conversion job: a ratio of summed sales and interactions."""
    products = landed_product_conversion(landing)
    totals = products.groupBy("category").agg(F.sum("interactions").alias("interactions"),
                                              F.sum("sales").alias("sales"))
    result = totals.withColumn("conversion_rate", ratio_or_zero(F.col("sales"), F.col("interactions")))
    if out:
        result = _materialize(result)
        write_text_report(result.select("category", tab_line(*[F.col(c) for c in result.columns])),
                          out, ["category"], bounded=True)
    return result


# ---------------------------------------------------------------- time-of-day jobs

def landed_hourly_purchases(landing: DataFrame) -> DataFrame:
    """Transaction lines per category text and hour of day.

    A line counts when it has exactly 7 fields, trailing empty ones apart, a
    non-empty category and a real yyyy-MM-dd HH:mm:ss time in field 7.
    """
    lines = quoted_fields(landing, "transactions")
    fs = F.col("fields")
    ts = parse_time(field(fs, 7))
    timed = (lines.where(~is_header(fs, TRANSACTIONS_HEADER) & has_width(fs, 7, 7))
             .select(field(fs, 3).alias("category"), ts.alias("ts"))
             .where((F.col("category") != "") & F.col("ts").isNotNull()))
    return (timed.groupBy("category", F.hour("ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("purchases")))


def category_peak_hour_job(landing: DataFrame, out: str | None = None) -> DataFrame:
    """Busiest hour per category from landed files; ties to the earliest hour.

    Report lines read ``category<TAB>Most Popular Hour: H with N purchases``.
    """
    result = peak_hours(landed_hourly_purchases(landing)).select("category", "peak_hour", "purchases")
    if out:
        result = _materialize(result)
        text = F.format_string("Most Popular Hour: %d with %d purchases", "peak_hour", "purchases")
        write_text_report(result.select("category", tab_line(F.col("category"), text)), out, ["category"],
                          bounded=True)
    return result


def category_hourly_purchases_job(landing: DataFrame, out: str | None = None) -> DataFrame:
    """Every hour's purchase count per category from landed files."""
    result = landed_hourly_purchases(landing)
    if out:
        result = _materialize(result)
        write_text_report(result.select("category", "hour_of_day",
                                        tab_line(F.col("category"), F.col("hour_of_day"), F.col("purchases"))),
                          out, ["category", "hour_of_day"], bounded=True)
    return result


# ---------------------------------------------------------------- revenue jobs

def landed_revenue_by_product(landing: DataFrame) -> DataFrame:
    """Non-header transaction lines reduced per (product, ok).

    ``ok`` lines have at least 6 fields and a finite number in field 6; the
    others are the unparsable lines, kept as their own groups for counting.
    """
    lines = quoted_fields(landing, "transactions", drop_trailing=False)
    fs = F.col("fields")
    rows = (lines.where(~is_header(fs, TRANSACTIONS_HEADER))
            .select(field(fs, 4).alias("product_id"), parse_exact(field(fs, 6)).alias("revenue"),
                    (has_width(fs, 6) & is_number(field(fs, 6))).alias("readable")))
    ok = F.col("readable")
    return (rows.groupBy(F.when(ok, F.col("product_id")).alias("product_id"), ok.alias("ok"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")))


def landed_top_products(landing: DataFrame, n: int = 3, revenue_by_product: DataFrame | None = None) -> DataFrame:
    """Top ``n`` products by revenue per landed-catalog category."""
    catalog = latest_per_key(parse_catalog(landing), ["product_id"], ["file_name", "line_no"])
    catalog = catalog.where(F.col("category").isNotNull() & (F.col("category") != ""))
    per_product = revenue_by_product if revenue_by_product is not None else landed_revenue_by_product(landing)
    totals = per_product.where("ok").select("product_id", money_total(F.col("revenue")).alias("total_revenue"))
    ranked = top_n_per_group(totals.join(catalog, "product_id"), ["category"],
                             [F.desc("total_revenue"), F.asc("product_id")], n, rank_col="revenue_rank")
    return ranked.select("category", "product_id", "product_name", "total_revenue", "price",
                         F.col("revenue_rank").cast("int"))


def category_top_products_job(landing: DataFrame, out: str | None = None, n: int = 3) -> JobResult:
    """The revenue job: totals per product joined to the landed catalog, top ``n`` per category.

    Given ``out`` it writes ``out``/parts (keyed JSON, one category per file),
    ``out``/merged (one CSV) and ``out``/skipped (the unparsable line count).
    """
    if not out:
        return JobResult(landed_top_products(landing, n))
    by_product = _materialize(landed_revenue_by_product(landing))
    skipped = _skipped(by_product.where(~F.col("ok")), "unparsable_lines")
    result = _materialize(landed_top_products(landing, n, by_product))
    write_keyed_json(result, out + "/parts", "category", ["product_name", "total_revenue", "price"],
                     [F.desc("total_revenue"), F.asc("product_id")])
    write_merged_csv(result, out + "/merged")
    skipped.write.mode("errorifexists").json(out + "/skipped")
    return JobResult(result, skipped)


def top_products_csv_export(spark: SparkSession, parts: str, out: str | None = None
                            ) -> tuple[DataFrame, DataFrame]:
    """Read keyed JSON part files back and export them as one ordered CSV.

    Returns (rows in ranked order, malformed lines with their file names);
    with ``out`` the CSV goes to ``out``/merged and the malformed lines to
    ``out``/malformed.
    """
    rows, malformed = read_keyed_json(spark, parts)
    rows = rows.orderBy(*ranked_order())
    if out:
        malformed.write.mode("errorifexists").json(out + "/malformed")
        write_merged_csv(rows, out + "/merged")
    return rows, malformed


# ---------------------------------------------------------------- helpers

def _skipped(groups: DataFrame, name: str) -> DataFrame:
    """One row, one column ``name``: the lines counted in ``groups`` (column n)."""
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(name))


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a small job result once, so the report and the caller share it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_activity_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "activity_ingest")
    parsed = write_ingest(parse_activity(Store(spark, root).landing), out + "/activity", out + "/quarantine",
                          ACTIVITY_OUT)
    return parsed.select(*ACTIVITY_OUT, "issue")


def run_transactions_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "transactions_ingest")
    parsed = write_ingest(parse_transactions(Store(spark, root).landing), out + "/transactions",
                          out + "/quarantine", TRANSACTIONS_OUT)
    return parsed.select(*TRANSACTIONS_OUT, "issue")


def write_keyed_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write a table with one row per ``key``, range-partitioned and sorted by it, and read it back."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    return write_keyed_table(catalog_ingest(Store(spark, root).landing), run_folder(spark, "catalog_ingest"),
                             "product_id")


def run_ingest_issue_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest_issue_counts(Store(spark, root).landing)


def run_engaged_users_job(spark: SparkSession, root: str) -> DataFrame:
    return engaged_users_job(Store(spark, root).landing, run_folder(spark, "engaged_users_job"))


def run_engagement_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_levels_job(Store(spark, root).landing, run_folder(spark, "engagement_levels_job"))


def run_product_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return product_conversion_job(Store(spark, root).landing,
                                  run_folder(spark, "product_conversion_job")).result


def run_category_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return category_conversion_job(Store(spark, root).landing, run_folder(spark, "category_conversion_job"))


def run_category_peak_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return category_peak_hour_job(Store(spark, root).landing, run_folder(spark, "category_peak_hour_job"))


def run_category_hourly_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return category_hourly_purchases_job(Store(spark, root).landing,
                                         run_folder(spark, "category_hourly_purchases_job"))


def run_category_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return category_top_products_job(Store(spark, root).landing,
                                     run_folder(spark, "category_top_products_job")).result
