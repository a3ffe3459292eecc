"""Landed CSV files: their raw lines and the typed rows parsed from them.

Files land under ``landing/{activity,transactions,catalog}/dt=YYYY-MM-DD/``.
The columns are fixed by position (headers never bind columns and no type is
inferred); every rule below is a column expression over the line text, so
parsing is a map-only stage that scales with the number of lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.text import field, nonempty, split_plain, split_quoted, strip_cr
from storepulse.functions.values import is_number, parse_exact, parse_int, parse_money, parse_time

ACTIVITY_HEADER = "LogID"
TRANSACTIONS_HEADER = "TransactionID"

ACTIVITY_FIELDS = ["log_id", "user_id", "activity_type", "product_id"]
TRANSACTION_FIELDS = ["transaction_id", "user_id", "category", "product_id"]


def read_numbered_lines(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """(path, line_no, line) of text files of any size, numbered from 1 in each file.

    Only a line feed ends a line.  Files are read in splits, so that many tasks
    share a large one.  A first pass counts the lines of every split; a line's
    number is its place in its split after all lines of the file's earlier splits.
    """
    # Within a partition ids rise by one, and a split's lines stand together.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = (spark.read.text(path, lineSep="\n", **options)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                     F.col("value").alias("line")).withColumn("place", place))
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["path", "split"]).select("path", (F.col("place") + F.col("shift") + 1).alias("line_no"), "line")


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the CSV files under ``root``/landing as (file_name, line_no, line).

    file_name is relative to ``root``.
    """
    lines = read_numbered_lines(spark, root.rstrip("/") + "/landing", recursiveFileLookup=True, pathGlobFilter="*.csv")
    return lines.select(landed_name(F.col("path")), "line_no", "line")


def landed_name(path: Column) -> Column:
    """The file_name of a landed file: its path from landing/ on."""
    return F.regexp_extract(path, r"(landing/(activity|transactions|catalog)/.*)$", 1).alias("file_name")


def read_plain_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Lines of ordinary CSV files, one path (file, folder or pattern) per kind, as landed lines.

    Kinds are 'activity', 'transactions' and 'catalog'.  Only the catalog's lines
    are ordered and so numbered; the others are read in a single pass.
    """
    parts = []
    for kind, path in paths.items():
        name = F.lit(f"landing/{kind}/")
        if kind == "catalog":
            parts.append(read_numbered_lines(spark, path).select(
                F.concat(name, F.regexp_extract("path", "[^/]*$", 0)).alias("file_name"), "line_no", "line"))
        else:
            parts.append(spark.read.text(path, lineSep="\n").select(
                F.concat(name, F.col("_metadata.file_name")).alias("file_name"), F.lit(None).cast("long").alias("line_no"),
                F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, parts)


def file_lines(text: Column) -> Column:
    """A whole file's text as its array of lines (none for an empty file).

    A final newline ends the last line rather than starting an empty one.
    """
    body = F.regexp_replace(text, r"\n$", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def of_kind(landing: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind of file: 'activity', 'transactions' or 'catalog'."""
    return landing.where(F.col("file_name").startswith(f"landing/{kind}/"))


def is_header(fields: Column, token: str) -> Column:
    """True when the first field is the header token (NULL-safe)."""
    return F.coalesce(field(fields, 1) == token, F.lit(False))


def has_width(fields: Column, least: int, most: int | None = None) -> Column:
    """True when a line has at least ``least`` and, if given, at most ``most`` fields."""
    wide = F.size(fields) >= least
    return wide if most is None else wide & (F.size(fields) <= most)


def quoted_fields(landing: DataFrame, kind: str, drop_trailing: bool = True) -> DataFrame:
    """Lines of ``kind`` with ``fields``: quote-aware, trimmed, CR removed.

    The split passes through a one-row explode, below which later filters on
    ``fields`` are not pushed; otherwise each line would be split once for the
    filter and again for the columns.
    """
    fields = split_quoted(strip_cr(F.col("line")), drop_trailing=drop_trailing)
    return of_kind(landing, kind).select("*", F.explode(F.array(fields)).alias("fields"))


def plain_fields(landing: DataFrame, kind: str) -> DataFrame:
    """Lines of ``kind`` split on every comma (quotes not special)."""
    return of_kind(landing, kind).withColumn("fields", split_plain(strip_cr(F.col("line"))))


def parse_activity(landing: DataFrame) -> DataFrame:
    """Typed activity rows, one per non-header line, each with its first issue.

    issue is 'field_count' unless the line has exactly 5 fields, else
    'bad_timestamp' when field 5 is not a real yyyy-MM-dd HH:mm:ss time.
    """
    lines = quoted_fields(landing, "activity").where(~is_header(F.col("fields"), ACTIVITY_HEADER))
    fs = F.col("fields")
    ts = parse_time(field(fs, 5))
    issue = (F.when(F.size(fs) != 5, F.lit("field_count"))
             .when(ts.isNull(), F.lit("bad_timestamp")))
    return lines.select(
        "file_name", "line_no",
        *[nonempty(field(fs, i + 1)).alias(c) for i, c in enumerate(ACTIVITY_FIELDS)],
        ts.alias("activity_ts"), issue.alias("issue"), "line")


def parse_transactions(landing: DataFrame, dialect: str = "quoted") -> DataFrame:
    """Typed sale rows, one per non-header line, each with its first issue.

    issue is 'field_count' unless exactly 7 fields, else 'bad_revenue' when
    field 6 is not a finite number, else 'bad_timestamp'.  A number that a money
    column cannot hold, by its size or its places, is no issue but leaves revenue
    NULL.  With
    ``dialect='plain'`` lines are split on every comma, quotes not special,
    the plain reading used by the conversion and time-of-day reports.
    """
    if dialect not in ("quoted", "plain"):
        raise ValueError(f"unknown CSV dialect {dialect!r}")
    lines = quoted_fields(landing, "transactions") if dialect == "quoted" else plain_fields(landing, "transactions")
    lines = lines.where(~is_header(F.col("fields"), TRANSACTIONS_HEADER))
    fs = F.col("fields")
    revenue = parse_money(field(fs, 6))
    revenue = F.when(revenue == parse_exact(field(fs, 6)), revenue)
    ts = parse_time(field(fs, 7))
    issue = (F.when(F.size(fs) != 7, F.lit("field_count"))
             .when(~is_number(field(fs, 6)), F.lit("bad_revenue"))
             .when(ts.isNull(), F.lit("bad_timestamp")))
    return lines.select(
        "file_name", "line_no",
        *[nonempty(field(fs, i + 1)).alias(c) for i, c in enumerate(TRANSACTION_FIELDS)],
        parse_int(field(fs, 5)).alias("quantity"), revenue.alias("revenue"),
        ts.alias("transaction_ts"), issue.alias("issue"), "line")


def parse_catalog(landing: DataFrame) -> DataFrame:
    """Catalog lines (each file's line 1 is its header) with at least 4 fields.

    Gives product_id, product_name, category and price (NULL when not a
    number), plus file_name and line_no for ordering re-listings.
    """
    lines = (quoted_fields(landing, "catalog", drop_trailing=False)
             .where((F.col("line_no") != 1) & (F.size("fields") >= 4)))
    fs = F.col("fields")
    return lines.select("file_name", "line_no",
                        field(fs, 1).alias("product_id"), field(fs, 2).alias("product_name"),
                        field(fs, 3).alias("category"), parse_money(field(fs, 4)).alias("price"))
