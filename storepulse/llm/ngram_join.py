"""Similarity join of documents on their sets of word n-grams.

MinHash banding proposes candidates: band and row counts follow from the
similarity and the wanted recall, and documents meet in a shuffle on band
hashes.  Documents with equal n-gram sets are one class from the start, so
copies are never compared.  Classes that meet in any band are then compared on
their full sets, block by block, inside tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import broadcast_if_small, read_documents, saved, text_blocks, text_or_empty
from storepulse.llm.components import connected_components
from storepulse.llm.exact_dedup import drop_duplicates
from storepulse.llm.spans import mixed, word_ngrams

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 64
# Classes compared with each other in one task, and n-grams held as matrix columns at once.
BLOCK_CLASSES = 1024
BLOCK_GRAMS = 8192


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows per band whose band count still reaches ``recall`` at ``similarity``."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this similarity and recall")
    return best


def gram_sets(buf: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    grams, bounds = word_ngrams(buf, offsets, words)
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def set_key(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """(sets, bands) hashes of MinHash rows; all sets must hold something."""
    flat = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    rng = np.random.default_rng(11)
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        h = np.full(len(sets), band + 1, np.uint64)
        for _ in range(rows):
            factor, shift = rng.integers(1, 2**63, 2, dtype=np.uint64)
            h = mixed(h + np.minimum.reduceat((flat ^ shift) * (factor | np.uint64(1)), first))
        out[:, band] = h
    return out


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_or_empty(text_col)).alias("text_key"),
                       F.lower(text_or_empty(text_col)).alias("text"))


def compare(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the classes of one block, or between two blocks: per class its linked rows and a root."""
    frame = frame.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = [np.frombuffer(g, np.uint64) for g in frame.grams]
    sizes = np.array([len(s) for s in sets], np.float64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = count > 1
    renumbered = np.cumsum(shared) - 1
    row, column = row[shared[column]], renumbered[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), BLOCK_GRAMS):
        a, b = np.searchsorted(column, [low, low + BLOCK_GRAMS])
        held = np.zeros((len(sets), BLOCK_GRAMS), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    left, right = int(frame.left.iloc[0]), int(frame.right.iloc[0])
    if left != right:  # pairs within one block are another task's
        block = frame.block.to_numpy()
        linked &= block[:, None] != block
    root = np.arange(len(sets))
    while True:  # the smallest root among a class and its links, until nothing changes
        near = np.minimum(root, np.where(linked, root, len(sets)).min(1))
        near = near[near]
        if (near == root).all():
            break
        root = near
    nodes = frame.node.to_numpy()
    return pd.DataFrame({"node": nodes, "root": nodes[root], "links": linked @ frame["copies"].to_numpy()})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its class of linked documents and its number of links.

    Two rows are linked when the Jaccard similarity of their sets of ``words``
    consecutive words (lower-cased; letters and digits, or single characters of
    scripts without spaces) is at least ``similarity``; rows joined by a chain of links share a class.  Returns
    doc_id, class_id (the smallest doc_id of the class), n_links (rows linked
    with this one, copies included), and hashes of this row's text (text_key) and of
    that of the class's first row (class_key).  Shorter texts have one
    n-gram of all their words; texts without words, null ones too, have equal
    (empty) sets and form one class.  An empty table gives no rows.
    """
    bands, rows = choose_bands(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offsets in text_blocks(batches, "text"):
            sets = gram_sets(buf, offsets, words)
            full = [i for i, s in enumerate(sets) if len(s)]
            signs: list = [[]] * len(sets)
            if full:
                for i, h in zip(full, band_hashes([sets[i] for i in full], bands, rows).view(np.int64)):
                    signs[i] = h
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([set_key(s) for s in sets], pa.binary()),
                 pa.array(signs, pa.list_(pa.int64()))], ["doc_id", "text_key", "set_key", "bands"])

    keyed = _keyed(docs, id_col, text_col)
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    signed = saved(keyed.mapInArrow(sign, f"doc_id {id_type}, text_key long, set_key binary, bands array<long>"))
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    classes = saved(signed.groupBy("set_key").agg(first, F.count("*").alias("copies"), F.first("bands").alias("bands"))
                    .select("set_key", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"),
                            "copies", "bands", F.monotonically_increasing_id().alias("node")))

    meets = classes.select("node", F.explode("bands").alias("band"))
    leaders = meets.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    groups = saved(connected_components(
        meets.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))))
    members = saved(groups.join(classes.drop("bands"), "node"))

    # Full n-gram sets of one document of each class that met another.
    wanted = members.select("first_id", "first_key", "set_key", "node", "root", "copies")
    wanted = broadcast_if_small(wanted, members.count())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buf, offsets in text_blocks(batches, "text"):
            sets = gram_sets(buf, offsets, words)
            same = [set_key(s) == k for s, k in zip(sets, batch.column("set_key").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("root"), batch.column("copies"),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "root", "copies", "grams"]).filter(pa.array(same, pa.bool_()))

    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
    texts = keyed.join(wanted, is_first).select(
        "node", "root", "copies", "set_key", "text")
    held = texts.mapInArrow(fetch, "node long, root long, copies long, grams binary")
    # A group of more classes than a block is dealt over pairs of blocks.
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_CLASSES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (held.join(blocks, "root").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    # Dealt by pairs of blocks, or the join above would leave a large group in one task.
    links = saved(dealt.repartition("root", "left", "right").groupBy("root", "left", "right").applyInPandas(
        lambda frame: compare(frame, similarity), "node long, root long, links long"))

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (classes.join(roots, "node", "left").join(counts, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    firsts = found.groupBy("root").agg(F.min(F.struct("first_id", "first_key")).alias("first"))
    found = found.join(firsts, "root").select(
        "set_key", F.col("first.first_id").alias("class_id"), F.col("first.first_key").alias("class_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key", "set_key").join(found, "set_key").select(
        "doc_id", "class_id", "n_links", "text_key", "class_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class, with all its columns: that of the smallest id, ties to the smaller hash of the text.

    A null id is the smallest.  Of rows that repeat both id and text one stays.
    """
    found = saved(near_duplicates(docs, id_col=id_col, text_col=text_col).withColumn(
        "stays", F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))))
    lost = found.filter("not stays").select(F.col("doc_id").alias("lost_id"), F.col("text_key").alias("lost_key"))
    lost = broadcast_if_small(lost, lost.count())
    kept = docs.join(lost, docs[id_col].eqNullSafe(lost.lost_id)
                     & (F.xxhash64(text_or_empty(text_col)) == lost.lost_key), "left_anti")
    twice = found.filter("stays").groupBy("doc_id", "text_key").count().filter("count > 1")
    return kept if twice.isEmpty() else drop_duplicates(kept, id_col, text_col)


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_duplicates(read_documents(spark, root)).drop("text_key", "class_key")
