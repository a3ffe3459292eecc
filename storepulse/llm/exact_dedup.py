"""Exact deduplication with frequent texts split off before the shuffle.

A frequent-items sketch (Misra-Gries counters) names the digests that may be
frequent.  Their exact counts and winners are computed with map-side partial
aggregation, are few by construction, and are broadcast, so copies of a
frequent text never travel.  All other digests are grouped by an ordinary
shuffle, where no group can be large.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import broadcast_if_small, read_documents, saved, text_or_empty

# Digests taken from the sketch, and counters it holds per task.
FREQUENT_DIGESTS = 1_000
SKETCH_COUNTERS = 16_384


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` is the fast way where every character is ASCII."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; a null text equals
    the empty text.  The row with the largest id stays; a null id is the
    smallest, and of rows that repeat id and text exactly one stays.  Returns
    doc_id, keep_id, group_size, kept, text_sha256; an empty table gives no rows.
    """
    rows = saved(docs.select(F.col(id_col).alias("doc_id"),
                             F.sha2(ascii_lower(text_or_empty(text_col)), 256).alias("text_sha256"))
                 .withColumn("row", F.monotonically_increasing_id()))
    frequent = rows.agg(F.call_function("approx_top_k", F.col("text_sha256"), F.lit(FREQUENT_DIGESTS),
                                        F.lit(SKETCH_COUNTERS)).alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("text_sha256"))
    best = F.max(F.struct("doc_id", "row"))
    winners = saved(rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
                    .agg(best.alias("best"), F.count("*").alias("group_size"))
                    .filter("group_size > 1"))
    common = rows.join(F.broadcast(winners), "text_sha256")
    alike = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(winners), "text_sha256", "left_anti")
              .withColumn("best", best.over(alike))
              .withColumn("group_size", F.count("*").over(alike)))
    return common.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    groups = saved(duplicate_groups(docs, id_col, text_col).filter("not kept"))
    repeats = groups.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    losers = groups.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        F.col("doc_id").alias("lost_id"), F.col("text_sha256").alias("lost_sha256")).distinct()
    losers = broadcast_if_small(losers, groups.count())
    digest = F.sha2(ascii_lower(text_or_empty(text_col)), 256)
    kept = docs.join(losers, docs[id_col].eqNullSafe(losers.lost_id) & (digest == losers.lost_sha256),
                     "left_anti")
    if repeats.isEmpty():
        return kept
    # Rows repeating both id and text: one of each stays, combined map-side.
    twins = repeats.select(F.col("doc_id").alias("twin_id"), F.col("text_sha256").alias("twin_sha256")).distinct()
    is_twin = kept[id_col].eqNullSafe(twins.twin_id) & (digest == twins.twin_sha256)
    first = [F.first(F.struct(*docs.columns)).alias("row")]
    one_each = (kept.join(twins, is_twin, "left_semi")
                .groupBy(F.col(id_col).alias("twin_id"), digest.alias("twin_sha256")).agg(*first).select("row.*"))
    return kept.join(twins, is_twin, "left_anti").unionByName(one_each)


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return duplicate_groups(read_documents(spark, root))
