"""Report files: tab-separated text, keyed JSON part files and one merged CSV.

Writers never overwrite an existing path; each run writes a fresh folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of the merged top-products CSV, in the order of its columns.
MERGED_CSV_HEADER = ["Category", "ProductName", "TotalRevenue", "Price"]

# A keyed JSON line: key, tab, [name, revenue, price].  Money has at most two
# decimal places, so that reading it as a decimal changes no value.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MONEY = r"-?\d+(?:\.\d{1,2}0*)?(?:[eE]\+?\d+)?"
KEYED_LINE = rf"^({_STRING})\t(\[\s*(?:{_STRING}|null)\s*,\s*{_MONEY}\s*,\s*(?:{_MONEY}|null)\s*\])\s*$"


def text_of(col: Column) -> Column:
    """A value as report text: NULL prints as an empty string."""
    return F.coalesce(col.cast("string"), F.lit(""))


def tab_line(*cols: Column) -> Column:
    """Columns joined by tabs."""
    return F.concat_ws("\t", *[text_of(c) for c in cols])


def write_text_report(lines: DataFrame, path: str, order: Sequence[Column | str],
                      bounded: bool = False) -> None:
    """Write the last (string) column of ``lines`` as text, sorted by ``order``.

    By default the global sort range-partitions the lines, so part files follow
    each other in order and no single task holds the whole report.  A
    ``bounded`` report (top-k, one line per category) is sorted in a single
    partition instead, which skips the sampling pass of a range partitioning.
    """
    value = lines.columns[-1]
    ordered = (lines.repartition(1).sortWithinPartitions(*order) if bounded
               else lines.orderBy(*order))
    ordered.select(F.col(value).alias("value")).write.mode("errorifexists").text(path)


def json_text(col: Column) -> Column:
    """A single value as JSON text (strings quoted and escaped, numbers bare)."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def keyed_json_line(key: Column, values: Sequence[Column]) -> Column:
    """``JSON key<TAB>JSON array`` with the values as a mixed-type array."""
    array = F.to_json(F.array(*[v.cast("variant") for v in values]))
    return F.concat(json_text(key), F.lit("\t"), array)


def write_keyed_json(df: DataFrame, path: str, key: str, values: Sequence[str],
                     order: Sequence[Column | str]) -> None:
    """Write ``key<TAB>[values]`` lines with all lines of one key in one part file.

    Hash partitioning on the key sends each key to exactly one task, and the
    lines are sorted within each file by ``order``.
    """
    (df.repartition(F.col(key)).sortWithinPartitions(*order)
     .select(keyed_json_line(F.col(key), [F.col(v) for v in values]).alias("value"))
     .write.mode("errorifexists").text(path))


def read_keyed_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``part-*`` files of keyed JSON lines back into rows.

    Returns (rows, malformed): rows has category, product_name, total_revenue
    and price decoded from each well-formed line; malformed lists the other
    lines with the file they came from.
    """
    raw = (spark.read.option("pathGlobFilter", "part-*").text(path)
           .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))
    key_text = F.regexp_extract("line", KEYED_LINE, 1)
    key = F.get_json_object(F.concat(F.lit("["), key_text, F.lit("]")), "$[0]")
    parsed = raw.select("file_name", "line", key.alias("category"),
                        F.from_json(F.regexp_extract("line", KEYED_LINE, 2), "array<string>").alias("_items"))
    good = F.col("category").isNotNull() & F.coalesce(F.size("_items") == 3, F.lit(False))
    rev_text, price_text = F.get(F.col("_items"), 1), F.get(F.col("_items"), 2)
    typed = parsed.select(
        "file_name", "line", "category",
        F.get(F.col("_items"), 0).alias("product_name"),
        rev_text.try_cast("decimal(38,2)").alias("total_revenue"),
        price_text.try_cast("decimal(18,2)").alias("price"),
        (good & rev_text.try_cast("decimal(38,2)").isNotNull()
         & (price_text.isNull() | price_text.try_cast("decimal(18,2)").isNotNull())).alias("_ok"))
    rows = typed.where("_ok").select("category", "product_name", "total_revenue", "price")
    malformed = typed.where(~F.col("_ok")).select("file_name", "line")
    return rows, malformed


def ranked_order() -> list[Column]:
    """Category, then total revenue descending, then product name."""
    return [F.asc("category"), F.desc("total_revenue"), F.asc("product_name")]


def write_merged_csv(df: DataFrame, path: str) -> None:
    """One CSV file headed Category,ProductName,TotalRevenue,Price, in ranked order.

    Fields holding commas or quotes are quoted, quotes doubled; spaces are kept.
    The input is a top-n per category, so one file is small by construction.
    """
    out = df.select(*[F.col(c).alias(h) for c, h in zip(
        ["category", "product_name", "total_revenue", "price"], MERGED_CSV_HEADER)])
    (out.repartition(1).sortWithinPartitions(F.asc("Category"), F.desc("TotalRevenue"), F.asc("ProductName"))
     .write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
