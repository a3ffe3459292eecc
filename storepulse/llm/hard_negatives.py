"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors are compared with all rows in blocks, and a block passes on only rows
that can take part.  Their scores are packed into keys that sort by anchor,
falling score and id.  A shuffle sorts them within partitions, so one pass over
each partition opens a window at every positive and emits the negatives that
fall into it; no anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.common import saved

POSITIVES = 5
NEGATIVES = 10
# A negative's score is at least and at most so many hundredths of the positive's.
WINDOW = (30, 90)
# Vector components become whole numbers at this scale.
SCALE = 256
# Components of the rows and of the anchors in a block.
ROW_VALUES = 1 << 20
ANCHOR_VALUES = 1 << 18
# Anchors scored at once inside a task.
TILE = 64

_KEY = struct.Struct(">QQBQ")
_HALF = 1 << 63
POSITIVE, NEGATIVE = 0, 1
OUTPUT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def pack(anchor: int, score: int, kind: int, vec_id: int) -> bytes:
    """A key whose bytes sort by anchor, highest score, positives before negatives, smallest id."""
    return _KEY.pack(anchor, _HALF - 1 - score, kind, vec_id + _HALF)


def unpack(key: bytes) -> tuple[int, int, int, int]:
    anchor, score, kind, vec_id = _KEY.unpack(key)
    return anchor, _HALF - 1 - score, kind, vec_id - _HALF


def best(score: np.ndarray, vec_id: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties to the smaller id."""
    near = np.arange(len(score))
    if len(score) > n:
        near = np.flatnonzero(score >= np.partition(score, len(score) - n)[len(score) - n])
    return near[np.lexsort([vec_id[near], -score[near]])[:n]]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // len(vectors))


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point where no sum can pass its whole-number range."""
    limit = anchors.shape[1] * float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0))
    if limit < 2 ** 53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def in_tiles(anchors: pa.Table, rows: pa.Table, pick: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
             ) -> pa.Table:
    """(anchor, score, vec_id) of the rows that ``pick`` names for each anchor.

    It is given the anchor's place, its scores, which rows share its label, and the
    rows' ids; the anchor's own row is never offered.
    """
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
    if len(anchors) and len(rows):
        a, b = matrix(anchors["vector"]), matrix(rows["vector"])
        own, row = anchors["row"].to_numpy(), rows["row"].to_numpy()
        own_label, label, vec_id = anchors["label"].to_numpy(), rows["label"].to_numpy(), rows["vec_id"].to_numpy()
        for first in range(0, len(a), TILE):
            for i, score in enumerate(scores(a[first:first + TILE], b), first):
                others = np.flatnonzero(row != own[i])
                at = others[pick(i, score[others], label[others] == own_label[i], vec_id[others])]
                out.append((np.full(len(at), own[i]), score[at], vec_id[at]))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*out)], ["anchor", "score", "vec_id"])


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best negatives of the positive's window.

    ``vectors`` holds vec_id, label (whole numbers) and vector; components x
    become floor(scale * x), and a score is the inner product with the anchor.
    An anchor's positives are its ``positives`` best other rows of its label.  A
    positive's negatives are the ``negatives`` best rows of other labels whose score
    is between the two hundredths ``window`` of its own.  Equal scores rank by
    smaller id.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part, and vectors of different lengths never meet.  Rows that
    repeat an id are rows of their own.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score; an empty table gives no rows.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .filter("vec_id is not null and label is not null and vector is not null").filter(finite)
            .withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("long"))))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    size = F.size("vector")
    held = rows.agg(F.sum(size).alias("rows"), F.sum(F.when(F.col("is_anchor"), size)).alias("anchors")).first()
    row_blocks, anchor_blocks = (-(-(n or 1) // most) for n, most in ((held.rows, ROW_VALUES), (held.anchors, ANCHOR_VALUES)))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row in one of its own side's blocks, beside every block of the other side."""
        return (frame.withColumn("width", size).withColumn(own, F.pmod(F.xxhash64("row"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .groupBy("width", "anchor_block", "row_block"))

    candidates = dealt(rows.drop("is_anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks)
    # Columns of their own, as the rows meet themselves.
    anchors = rows.filter("is_anchor").select(*[F.col(c).alias(c) for c in ("row", "vec_id", "label", "vector")])

    def nearest(a: pa.Table, b: pa.Table) -> pa.Table:
        def pick(_: int, score: np.ndarray, alike: np.ndarray, vec_id: np.ndarray) -> np.ndarray:
            same = np.flatnonzero(alike)
            return same[best(score[same], vec_id[same], positives)]
        return in_tiles(a, b, pick)

    def fitting(a: pa.Table, b: pa.Table) -> pa.Table:
        opened = a["positive_scores"].to_pylist() if len(a) else []

        def pick(i: int, score: np.ndarray, alike: np.ndarray, vec_id: np.ndarray) -> np.ndarray:
            found = [np.zeros(0, np.int64)]
            for positive in set(opened[i]):
                low, high = -(-window[0] * positive // 100), window[1] * positive // 100
                inside = np.flatnonzero(~alike & (score >= low) & (score <= high))
                found.append(inside[best(score[inside], vec_id[inside], negatives)])
            return np.unique(np.concatenate(found))
        return in_tiles(a, b, pick)

    scored = "anchor long, score long, vec_id long"
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id"))
    chosen = saved(dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(candidates)
                   .applyInArrow(nearest, scored).withColumn("place", rank).filter(F.col("place") <= positives))
    windows = chosen.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("positive_scores"))
    opened = anchors.join(windows, "row")
    offered = (dealt(opened, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(candidates)
               .applyInArrow(fitting, scored))

    def emit(entries: Iterator[tuple[bytes, int | None]]) -> Iterator[tuple[int, ...]]:
        anchor, open_windows = None, []
        for key, anchor_id in entries:
            row, score, kind, vec_id = unpack(key)
            if row != anchor:
                anchor, open_windows = row, []
            if kind == POSITIVE:
                open_windows.append([anchor_id, vec_id, score, 0])
                continue
            for entry in open_windows:
                own_id, positive_id, positive, found = entry
                if found < negatives and window[0] * positive <= 100 * score <= window[1] * positive:
                    entry[3] += 1
                    yield own_id, positive_id, found + 1, vec_id, positive, score

    named = chosen.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    keys = named.select("anchor", "score", "vec_id", "anchor_id").rdd.map(
        lambda r: (pack(r.anchor, r.score, POSITIVE, r.vec_id), r.anchor_id)).union(
        offered.rdd.map(lambda r: (pack(r.anchor, r.score, NEGATIVE, r.vec_id), None)))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_keys = keys.repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(key[:8]))
    return vectors.sparkSession.createDataFrame(sorted_keys.mapPartitions(emit), OUTPUT)
