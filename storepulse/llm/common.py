"""Helpers shared by the corpus operators: reading, checkpoints, sized broadcasts, text buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir
from storepulse.sources.tables import read_table

DOCUMENTS = "documents"
# Rows up to which one side of a join is sent to every executor.
BROADCAST_ROWS = 200_000
# Bytes of text handled at once inside a task.
BLOCK_BYTES = 1 << 19


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def first_rows(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows in ``order``; only they reach the driver, not every task's own ``n``."""
    return saved(df.orderBy(*order).limit(n))


def among_first(pick: Column, n: int, total: Column | int) -> Column:
    """Whether a 64-bit hash can be among the ``n`` least of about ``total`` different ones.

    Twice ``n`` and a few more are expected to pass at any size of table.  Without
    this filter every task sends its own ``n`` rows to the one task that picks.
    """
    return (pick.cast("double") / 2.0 ** 64 + 0.5) * total <= 2.0 * n + 100


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint only where the counted ``rows`` are within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def id_fold(id_col: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one UTF-8 byte array and n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    if not len(flat):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = flat.buffers()
    ends = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def text_blocks(batches: Iterable[pa.RecordBatch], text_col: str,
                size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole rows holding about ``size`` text bytes, each with its buffer and offsets.

    A longer text is a slice of its own, so memory follows the longest text and
    not the number of rows in an Arrow batch.
    """
    at = None
    for batch in batches:
        at = batch.schema.get_field_index(text_col) if at is None else at
        buf, offsets = text_buffer(batch.column(at))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), buf[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
