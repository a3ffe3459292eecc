"""Erasing users from the landed files, the activity log and the sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import field
from storepulse.session import ensure_checkpoint_dir, run_folder
from storepulse.sources.landing import quoted_fields
from storepulse.sources.tables import ACTIVITY, TRANSACTIONS, Store


class UsersRemain(ValueError):
    """Raised when a file or table written anew still holds a user who was to be erased."""


def user_number(text: Column) -> Column:
    """The user that a landed field names: 0012345 is 12345; NULL unless it has only digits."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def lines_with_user(landing: DataFrame) -> DataFrame:
    """The activity and transaction lines, each with the user of its second field, however broken the rest is."""
    kinds = [quoted_fields(landing, kind) for kind in ("activity", "transactions")]
    return kinds[0].unionByName(kinds[1]).select("file_name", "line_no", "line",
                                                 user_number(field(F.col("fields"), 2)).alias("user_id"))


def write_landed_lines(lines: DataFrame, path: str) -> None:
    """Write landed lines as text, in their order, into one folder per file: ``path``/file_name=<name>.

    Tasks take ranges of the lines, so a large file becomes several parts that follow each other.
    """
    # A name that cannot be NULL is written as it stands; otherwise Spark would sort again, by the name alone.
    named = lines.select(F.coalesce("file_name", F.lit("")).alias("file_name"), "line_no", F.col("line").alias("value"))
    (named.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no").drop("line_no")
     .write.mode("errorifexists").partitionBy("file_name").text(path, lineSep="\n"))


def read_erased_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of the files that ``write_landed_lines`` wrote."""
    lines = spark.read.text(path, lineSep="\n")
    if "file_name" not in lines.columns:  # no file was written
        lines = lines.withColumn("file_name", F.lit(None).cast("string"))
    return lines.select("file_name", F.col("value").alias("line"))


def user_erasure_job(landing: DataFrame, activity: DataFrame, transactions: DataFrame, users: DataFrame,
                     out: str) -> DataFrame:
    """Write everything that names one of ``users`` (column user_id) anew without them, and account for it.

    ``out``/activity_log and ``out``/store_transactions are the whole tables
    without the users' rows; ``out``/files holds the landed files that named one
    of them, without those lines.  Other files are not written, nor is a file of
    which no line is left.  Returns, for each file or table that loses something,
    the numbers of lines or rows ``erased`` and ``kept``.  What was written is read
    again; ``UsersRemain`` is raised if it still names one of the users.
    """
    spark = landing.sparkSession
    ensure_checkpoint_dir(spark)
    users = users.select("user_id").where("user_id IS NOT NULL").distinct().checkpoint()

    marked = lines_with_user(landing).join(users.withColumn("erase", F.lit(True)), "user_id", "left")
    per_file = marked.groupBy(F.col("file_name").alias("source")).agg(
        F.count("erase").alias("erased"), F.count_if(F.col("erase").isNull()).alias("kept")).where("erased > 0").checkpoint()
    affected = per_file.select(F.col("source").alias("file_name"))
    write_landed_lines(marked.where("erase IS NULL").join(affected, "file_name", "left_semi"), out + "/files")
    left = read_erased_files(spark, out + "/files").withColumn("line_no", F.lit(None).cast("bigint"))
    check_erased(lines_with_user(left), users, "files")

    counts = []
    for name, table in ((ACTIVITY, activity), (TRANSACTIONS, transactions)):
        table.join(users, "user_id", "left_anti").select(*table.columns).write.mode("errorifexists").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        check_erased(written, users, name)
        kept = written.count()
        counts.append((name, table.count() - kept, kept))
    tables = spark.createDataFrame(counts, per_file.schema)
    return per_file.unionByName(tables.where("erased > 0"))


def check_erased(written: DataFrame, users: DataFrame, name: str) -> None:
    if not written.join(users, "user_id", "left_semi").isEmpty():
        raise UsersRemain(f"{name} still names users who were to be erased")


def users_with_returns(transactions: DataFrame) -> DataFrame:
    """The users who ever returned something."""
    return transactions.where("quantity < 0").select("user_id")


# A field of a line put after a comma: plain text and quoted stretches.
USER_ERASURE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM store_transactions WHERE quantity < 0 AND user_id IS NOT NULL),
f AS (SELECT file_name, trim(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',((?:[^",]+|"[^"]*"|")*)', 1)[2]) AS t
      FROM landing_lines WHERE file_name LIKE 'landing/activity/%' OR file_name LIKE 'landing/transactions/%'),
n AS (SELECT file_name AS source, trim(regexp_replace(t, '^"(.*)"$', '\\1')) AS t FROM f),
x AS (SELECT source, CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS user_id FROM n
      UNION ALL SELECT 'activity_log', user_id FROM activity_log
      UNION ALL SELECT 'store_transactions', user_id FROM store_transactions)
SELECT source, count(u.user_id) AS erased, count(*) - count(u.user_id) AS kept
FROM x LEFT JOIN u ON x.user_id = u.user_id GROUP BY 1 HAVING count(u.user_id) > 0
"""


def run_user_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return user_erasure_job(store.landing, store.activity, store.transactions, users_with_returns(store.transactions),
                            run_folder(spark, "user_erasure_job"))
