"""The nightly job: take in newly landed files once, and keep every report current.

A run keeps its files in a folder of its own under the state folder: what it
read, summed up in small tables, and the reports as of then.  The list of files
taken in is written last, and only runs that have it count.  A run that stopped
half-way is thus never read, and the next one takes in its files again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.text import field, split_plain, split_quoted, strip_cr
from storepulse.functions.values import is_number, money_total, parse_exact, parse_time
from storepulse.operators.latest import latest_per_key
from storepulse.operators.ranking import top_k, top_n_per_group
from storepulse.operators.tables import read_batches
from storepulse.plans.landed import conversion_of
from storepulse.plans.timeofday import peak_hours
from storepulse.session import run_folder
from storepulse.sources.landing import (
    ACTIVITY_HEADER, TRANSACTIONS_HEADER, has_width, is_header, landed_name, of_kind, parse_catalog, quoted_fields,
    read_numbered_lines)
from storepulse.sources.tables import Store

REPORT_SCHEMA = ("night date, category string, revenue_rank int, product_id string, product_name string, "
                 "total_revenue decimal(38,2), price decimal(18,2)")
REPORT = ["night", "category", "revenue_rank", "product_id", "product_name", "total_revenue", "price"]


# ---------------------------------------------------------------- what one run reads

def landed_nights(landing: DataFrame) -> DataFrame:
    """Each landed file with its night, the real date dt=YYYY-MM-DD in its name; files without one are left out."""
    date = F.regexp_extract("file_name", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])", 1)
    return landing.select("file_name").distinct().withColumn("night", date.try_cast("date")).where("night IS NOT NULL")


def new_landed_lines(spark: SparkSession, root: str, state: str) -> DataFrame:
    """The lines of the CSV files under ``root``/landing that no finished run took in; the others are listed, not read."""
    # A binary file is opened only if its content is asked for.
    files = (spark.read.format("binaryFile").load(root.rstrip("/") + "/landing", recursiveFileLookup=True, pathGlobFilter="*.csv")
             .select("path", landed_name(F.col("path"))))
    taken = read_batches(spark, state + "/*/taken")
    if taken is not None:
        files = files.join(taken, "file_name", "left_anti")
    paths = [r.path for r in files.collect()]
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    return read_numbered_lines(spark, paths).select(landed_name(F.col("path")), "line_no", "line")


def activity_counts(lines: DataFrame) -> DataFrame:
    """Activity lines per user (kind 'user') and per product (kind 'product') in one pass.

    Users are read as the engagement report does, splitting at every comma;
    products as the conversion report does, minding quotes.
    """
    text = strip_cr(F.col("line"))
    split = F.explode(F.array(F.struct(split_plain(text).alias("plain"), split_quoted(text).alias("quoted"))))
    fields = of_kind(lines, "activity").select(split.alias("f"))
    plain, quoted = F.col("f.plain"), F.col("f.quoted")
    user = F.when(~is_header(plain, ACTIVITY_HEADER) & has_width(plain, 2), F.trim(field(plain, 2)))
    product = F.when(~is_header(quoted, ACTIVITY_HEADER) & has_width(quoted, 4), field(quoted, 4))
    keys = F.array(F.struct(F.lit("user").alias("kind"), user.alias("key")),
                   F.struct(F.lit("product").alias("kind"), product.alias("key")))
    return fields.select(F.inline(keys)).where("key != ''").groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))


def sale_groups(lines: DataFrame) -> DataFrame:
    """Transaction lines in groups fine enough for every report: by night, product, category and hour.

    ``readable`` lines have a finite number in field 6; ``hour_of_day`` is given
    only for lines that the time-of-day report counts, those of exactly 7 fields.
    """
    sales = quoted_fields(lines, "transactions")
    fs = F.col("fields")
    ts = parse_time(field(fs, 7))
    return (sales.where(~is_header(fs, TRANSACTIONS_HEADER))
            .select("night", field(fs, 4).alias("product_id"), field(fs, 3).alias("category"),
                    is_number(field(fs, 6)).alias("readable"), parse_exact(field(fs, 6)).alias("revenue"), ts.alias("ts"),
                    F.when(has_width(fs, 7, 7), F.hour(ts)).alias("hour_of_day"))
            .groupBy("night", "product_id", "category", "readable", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"), F.max("ts").alias("latest")))


def catalog_entries(lines: DataFrame) -> DataFrame:
    """The last catalog line of each product in each night."""
    nights = lines.select("file_name", "night").distinct()
    return latest_per_key(parse_catalog(lines).join(nights, "file_name"), ["night", "product_id"], ["file_name", "line_no"])


# ---------------------------------------------------------------- reports

def top_products_by_night(sales: DataFrame, catalog: DataFrame, nights: list[dt.date], n: int = 3) -> DataFrame:
    """For each of ``nights``, the top ``n`` products by revenue per category, as known that night.

    A product's revenue and catalog entry hold from a night on which one of them
    changed until the next such night, so running totals per product replace a
    look at all earlier lines for every night.
    """
    entry = F.struct("file_name", "line_no", "product_name", "category", "price")
    sold = sales.where("readable").select("product_id", "night", "n", "revenue")
    changes = (sold.unionByName(catalog.select("product_id", "night", entry.alias("entry")), allowMissingColumns=True)
               .groupBy("product_id", "night")
               .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"), F.max("entry").alias("entry")))
    by_night = Window.partitionBy("product_id").orderBy("night")
    so_far = by_night.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select("product_id", F.col("night").alias("since"), F.lead("night").over(by_night).alias("until"),
                          F.sum("n").over(so_far).alias("n"), money_total(F.sum("revenue").over(so_far)).alias("total_revenue"),
                          F.max("entry").over(so_far).alias("entry"))
    reported = F.filter(F.array(*map(F.lit, nights)),
                        lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    shown = (held.where("n > 0 AND entry.category != ''")
             .select(F.explode(reported).alias("night"), "product_id", "total_revenue", "entry.product_name",
                     "entry.category", "entry.price"))
    ranked = top_n_per_group(shown, ["night", "category"], [F.desc("total_revenue"), F.asc("product_id")], n, "revenue_rank")
    return ranked.select(*REPORT)


def nightly_reports_job(landing: DataFrame, state: str) -> DataFrame:
    """Take in the landed files not taken in before, and bring all reports under ``state`` up to date.

    Returns the top-products report of every night so far.  A file that lands
    late changes the reports of its own night and of all later ones.  The newest
    run's folder also holds engaged_users, product_conversion and
    category_peak_hour as of its last night.  Runs must follow each other.
    """
    spark = landing.sparkSession
    taken = read_batches(spark, state + "/*/taken")
    runs = [] if taken is None else sorted(r.run for r in taken.select("run").distinct().collect())
    files = landed_nights(landing)
    if taken is not None:
        files = files.join(taken, "file_name", "left_anti")
    run = f"{len(runs):06d}-{uuid.uuid4().hex}"
    folder = f"{state}/{run}"
    files.withColumn("run", F.lit(run)).write.parquet(folder + "/found")
    files = spark.read.parquet(folder + "/found")
    new = sorted(r.night for r in files.select("night").distinct().collect())
    if not new:
        return read_top_products(spark, f"{state}/{runs[-1]}") if runs else spark.createDataFrame([], REPORT_SCHEMA)

    lines = landing.join(files.select("file_name", "night"), "file_name")
    parts = {"activity": activity_counts(lines), "sales": sale_groups(lines), "catalog": catalog_entries(lines)}
    for name, part in parts.items():
        part.write.parquet(f"{folder}/{name}")
        parts[name] = spark.read.parquet(*[f"{state}/{r}/{name}" for r in [*runs, run]])

    later = [] if taken is None else [r.night for r in taken.where(F.col("night") >= new[0]).select("night").distinct().collect()]
    top = top_products_by_night(parts["sales"], parts["catalog"], sorted({*new, *later}))
    if runs:
        top = top.unionByName(read_top_products(spark, f"{state}/{runs[-1]}").where(F.col("night") < new[0]))
    top.write.parquet(folder + "/top_products")
    write_current_reports(parts["activity"], parts["sales"], folder)
    files.coalesce(1).write.parquet(folder + "/taken")
    return read_top_products(spark, folder)


def write_current_reports(activity: DataFrame, sales: DataFrame, folder: str) -> None:
    """The reports of engagement, conversion and busiest hours over all that was taken in."""
    counts = activity.groupBy("kind", "key").agg(F.sum("n").alias("interactions"))
    users = counts.where("kind = 'user'").select(F.col("key").alias("user_id"), "interactions")
    top_k(users, [F.desc("interactions"), F.asc("user_id")], 10).write.parquet(folder + "/engaged_users")
    products = counts.where("kind = 'product'").select(F.col("key").alias("product_id"), "interactions")
    conversion_of(products, sales).write.parquet(folder + "/product_conversion")
    hours = (sales.where("category != '' AND hour_of_day IS NOT NULL").groupBy("category", "hour_of_day")
             .agg(F.sum("n").alias("purchases")))
    peak_hours(hours).select("category", "peak_hour", "purchases").write.parquet(folder + "/category_peak_hour")


def read_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(folder + "/top_products")


def current_run(spark: SparkSession, state: str) -> str:
    """The folder of the newest finished run, with the current reports."""
    return f"{state}/{spark.read.parquet(state + '/*/taken').agg(F.max('run')).first()[0]}"


def run_nightly_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return nightly_reports_job(Store(spark, root).landing, run_folder(spark, "nightly_reports_job"))
