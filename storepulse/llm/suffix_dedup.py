"""Removal of repeated passages with sorted suffixes in a logarithmic index family.

A passage repeats when some string of MATCH_BYTES bytes also starts in a
document with a smaller id.  Documents are dealt into batches.  Every batch sorts
its suffixes, cut at the match length, and they are merge-scanned against the
levels of an index family in which levels of equal size merge, so that each
suffix moves a logarithmic number of times.

Two such scans keep the shuffles small.  In the first a batch sends only the
least-hashed short gram of each window of suffixes, which any equal suffix
shares; the second sends the text of those windows whose gram other documents
have.  Equal texts of one batch are sent once, so that a passage in a third of all
documents costs one entry a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import BLOCK_BYTES, read_documents, text_buffer, text_or_empty
from storepulse.llm.spans import mixed, prefix_hashes

MATCH_BYTES = 50
GRAM_BYTES = 20
# Text bytes of one batch of documents, and for each share of the index.
BATCH_BYTES = 8 << 20
SHARE_BYTES = 12 << 20
# Suffixes sent as one text, one bit of a mask each.
MOST_SUFFIXES = 32


class IndexFamily:
    """Sorted keys with a value each, in levels of geometrically growing size.

    ``meet`` combines the values of a key found in two places.
    """

    def __init__(self, meet: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        self.meet, self.levels = meet, []

    def merged(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys; the values of equal ones are combined."""
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        while len(keys) and (same := keys[1:] == keys[:-1]).any():
            # Pairs of equal neighbours, the first of each run at a time.
            pair = np.flatnonzero(same & ~np.concatenate([[False], same[:-1]]))
            values[pair] = self.meet(values[pair], values[pair + 1])
            keep = np.ones(len(keys), bool)
            keep[pair + 1] = False
            keys, values = keys[keep], values[keep]
        return keys, values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert a batch's sorted keys; levels merge until each is over twice as large as the next."""
        keys, values = self.merged(keys, values)
        for held, known in self.levels:
            at, found = self.scan(held, keys)
            both = self.meet(known[at[found]], values[found])
            known[at[found]] = values[found] = both
        self.levels.append((keys, values))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self.join_last()

    def settle(self) -> None:
        """Merge all levels into one, for reading."""
        while len(self.levels) > 1:
            self.join_last()

    def join_last(self) -> None:
        (a, x), (b, y) = self.levels.pop(), self.levels.pop()
        self.levels.append(self.merged(np.concatenate([a, b]), np.concatenate([x, y])))

    @staticmethod
    def scan(held: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(held):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
        return at, held[at] == keys

    def values(self, keys: np.ndarray) -> np.ndarray:
        """The combined values of ``keys``, all of which were added."""
        out, first = None, np.ones(len(keys), bool)
        for held, known in self.levels:
            at, found = self.scan(held, keys)
            out = np.zeros(len(keys), known.dtype) if out is None else out
            new, old = found & first, found & ~first
            out[new] = known[at[new]]
            out[old] = self.meet(out[old], known[at[old]])
            first &= ~found
        return out


@dataclass
class Batch:
    """The texts of one batch, by id, and their windows: runs of suffixes that share their least gram."""

    buf: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    order: np.ndarray  # rows of the Arrow table, by id
    start: np.ndarray
    count: np.ndarray  # suffixes in the window, at most MOST_SUFFIXES
    gram: np.ndarray
    text: np.ndarray  # hash of all bytes that the window's suffixes cover
    owner: np.ndarray  # id of the window's document


def windows_of(buf: np.ndarray, offsets: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """start, count, gram and text hash of every window of a block of texts."""
    span = match - GRAM_BYTES + 1
    if len(buf) < match:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums, down = prefix_hashes(buf)
    least = mixed((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * down[:len(buf) - GRAM_BYTES + 1])
    reach, n = 1, len(buf) - match + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[span - reach:span - reach + n])
    # Suffixes shorter than a match, at the ends of texts, do not count.
    change = np.zeros(len(buf) + 1, np.int64)
    long = np.diff(offsets) >= match
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - match + 1, -1)
    valid = np.cumsum(change)[:n] > 0
    first = valid.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    first[offsets[:-1][long]] = True
    start = np.flatnonzero(first)
    through = np.concatenate([[0], np.cumsum(valid)])
    count = np.diff(through[np.append(start, n)])
    parts = -(-count // MOST_SUFFIXES)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, left = np.repeat(start, parts) + nth * MOST_SUFFIXES, np.repeat(count, parts) - nth * MOST_SUFFIXES
    count = np.minimum(left, MOST_SUFFIXES)
    end = start + count + match - 1
    return start, count, mixed(least[start]), mixed((sums[end] - sums[start]) * down[start] + count.astype(np.uint64))


def read_batch(table: pa.Table, match: int) -> Batch:
    """Texts ordered by id and then content, so that every reading of a batch agrees."""
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("text_key", "ascending")])
    table = table.take(order)
    buf, offsets = text_buffer(table.column("text"))
    ids = table.column("doc_id").to_numpy()
    parts, first = [], 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        start, *rest = windows_of(buf[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], match)
        parts.append((start + offsets[first], *rest))
        first = last
    start, count, gram, text = (np.concatenate(p) for p in zip(*parts))
    owner = ids[np.searchsorted(offsets, start, side="right") - 1]
    return Batch(buf, offsets, ids, order.to_numpy(), start, count, gram, text, owner)


def by_share(batch: int, share: np.ndarray, columns: dict[str, list[bytes]]) -> pa.Table:
    return pa.table({"batch": pa.array(np.full(len(share), batch, np.int32)), "share": pa.array(share.astype(np.int32)),
                     **{name: pa.array(blobs, pa.binary()) for name, blobs in columns.items()}})


def send_grams(table: pa.Table, shares: int, match: int) -> pa.Table:
    """For each share of the index, the batch's distinct grams and whether several of its documents have them."""
    batch = read_batch(table, match)
    order = np.argsort(batch.gram, kind="stable")  # stable: ids stay ascending within a gram
    gram, owner = batch.gram[order], batch.owner[order]
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, int)
    last = np.append(first[1:], len(gram)) - 1
    several = (owner[first] != owner[last]) if len(gram) else np.zeros(0, bool)
    gram = gram[first]
    share = gram % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    share, short, several = share[order], (gram[order] >> np.uint64(32)).astype(np.uint32), several[order]
    present, at = np.unique(share, return_index=True)
    ends = np.append(at[1:], len(share))
    return by_share(table["batch"][0].as_py(), present, {
        "keys": [short[a:b].tobytes() for a, b in zip(at, ends)],
        "several": [several[a:b].tobytes() for a, b in zip(at, ends)]})


def find_shared_grams(table: pa.Table) -> pa.Table:
    """For each batch, those of its grams that at least two documents have."""
    table = table.sort_by("batch")
    family = IndexFamily(lambda a, b: np.ones(len(a), bool))
    runs = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    for keys, several in zip(runs, table["several"].to_pylist()):
        family.add(keys, np.frombuffer(several, bool).copy())
    family.settle()
    return table.select(["batch", "share"]).append_column(
        "keys", pa.array([keys[family.values(keys)].tobytes() for keys in runs], pa.binary()))


def send_texts(table: pa.Table, shared: pa.Table, shares: int, match: int) -> pa.Table:
    """The distinct texts of windows whose gram is shared, each with the smallest id that has it."""
    batch = read_batch(table, match)
    share, short = batch.gram % np.uint64(shares), batch.gram >> np.uint64(32)
    code = (share << np.uint64(32)) | short
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(s << 32)
        for s, k in zip(shared["share"].to_pylist(), shared["keys"].to_pylist()))]))
    pick = np.flatnonzero(IndexFamily.scan(known, code)[1])
    _, first = np.unique(batch.text[pick], return_index=True)
    pick = pick[first]
    pick = pick[np.argsort(share[pick], kind="stable")]
    present, at = np.unique(share[pick], return_index=True)
    blobs: dict[str, list[bytes]] = {"owners": [], "counts": [], "texts": []}
    for a, b in zip(at, np.append(at[1:], len(pick))):
        own = pick[a:b]
        size = batch.count[own] + match - 1
        where = np.arange(size.sum()) + np.repeat(batch.start[own] - (np.cumsum(size) - size), size)
        blobs["owners"].append(batch.owner[own].tobytes())
        blobs["counts"].append(batch.count[own].astype(np.uint8).tobytes())
        blobs["texts"].append(batch.buf[where].tobytes())
    return by_share(table["batch"][0].as_py(), present, blobs)


def find_earlier(table: pa.Table, match: int) -> pa.Table:
    """For each batch, its texts with suffixes that a smaller id has, and a bit for each such suffix."""
    table = table.sort_by("batch")
    family, runs = IndexFamily(np.minimum), []
    for owners, counts, texts in zip(*(table[c].to_pylist() for c in ("owners", "counts", "texts"))):
        owners, count = np.frombuffer(owners, np.int64), np.frombuffer(counts, np.uint8).astype(np.int64)
        sums, down = prefix_hashes(np.frombuffer(texts, np.uint8))
        size = count + match - 1
        start = np.cumsum(size) - size
        text = mixed((sums[start + size] - sums[start]) * down[start] + count.astype(np.uint64))
        window = np.repeat(np.arange(len(count), dtype=np.int32), count)
        nth = (np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint8)
        at = start[window] + nth
        suffix = mixed((sums[at + match] - sums[at]) * down[at])
        order = np.argsort(suffix)
        suffix, window, nth = suffix[order], window[order], nth[order]
        family.add(suffix, owners[window])
        runs.append((suffix, owners, window, nth, text))
    family.settle()
    hashes, masks = [], []
    for suffix, owners, window, nth, text in runs:
        earlier = family.values(suffix) < owners[window]
        mask = np.bincount(window[earlier], np.exp2(nth[earlier].astype(np.float64)), len(owners)).astype(np.uint32)
        hashes.append(text[mask > 0].tobytes())
        masks.append(mask[mask > 0].tobytes())
    return table.select(["batch", "share"]).append_column("keys", pa.array(hashes, pa.binary())).append_column(
        "masks", pa.array(masks, pa.binary()))


def remove(table: pa.Table, earlier: pa.Table, match: int) -> pa.Table:
    """Each text without its repeated bytes."""
    batch = read_batch(table, match)
    # A window whose whole text a smaller id of this batch has is repeated throughout.
    texts, first, which = np.unique(batch.text, return_index=True, return_inverse=True)
    mask = np.zeros(len(texts), np.uint32)
    for hashes, masks in zip(earlier["keys"].to_pylist(), earlier["masks"].to_pylist()):
        at, found = IndexFamily.scan(texts, np.frombuffer(hashes, np.uint64))
        mask[at[found]] = np.frombuffer(masks, np.uint32)[found]
    own = np.where(batch.owner > batch.owner[first][which], np.uint32(0xFFFFFFFF), mask[which]) if len(which) else mask
    change = np.zeros(len(batch.buf) + 1, np.int32)
    for bit in range(MOST_SUFFIXES):
        start = batch.start[(own >> np.uint32(bit) & np.uint32(1) > 0) & (batch.count > bit)] + bit
        np.add.at(change, start, 1)
        np.add.at(change, start + match, -1)
    gone = np.cumsum(change[:-1]) > 0
    through = np.concatenate([[0], np.cumsum(gone)])
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    opens[batch.offsets[:-1][np.diff(batch.offsets) > 0]] |= gone[batch.offsets[:-1][np.diff(batch.offsets) > 0]]
    spans = np.concatenate([[0], np.cumsum(opens)])
    bounds = batch.offsets
    kept = [batch.buf[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table({"doc_id": table["doc_id"].take(pa.array(batch.order)), "n_bytes": np.diff(bounds),
                     "n_removed": np.diff(through[bounds]), "n_spans": np.diff(spans[bounds]), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, match: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without the bytes that a document with a smaller id has in strings of ``match`` bytes.

    Strings are judged on the input, never cross documents, and may overlap.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the remaining bytes; a cut can fall inside a character).  A null text is
    empty.  A null id is smaller than all others; rows of one id remove nothing
    from each other.
    """
    if match < GRAM_BYTES:
        raise ValueError(f"match must be at least {GRAM_BYTES}")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc_id"),
                       text_or_empty(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, shares = 1 + size // BATCH_BYTES, 1 + size // SHARE_BYTES
    rows = rows.withColumn("text_key", F.xxhash64("doc_id", "text"))
    # One shuffle of the texts, which the three readings of each batch share.
    rows = rows.select(F.pmod("text_key", F.lit(batches)).cast("int").alias("batch"), "doc_id", "text_key", "text")
    batch = "batch int, share int, "
    grams = rows.groupBy("batch").applyInArrow(lambda t: send_grams(t, shares, match), batch + "keys binary, several binary")
    shared = grams.groupBy("share").applyInArrow(find_shared_grams, batch + "keys binary")
    texts = rows.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(
        lambda t, s: send_texts(t, s, shares, match), batch + "owners binary, counts binary, texts binary")
    earlier = texts.groupBy("share").applyInArrow(lambda t: find_earlier(t, match), batch + "keys binary, masks binary")
    out = rows.groupBy("batch").cogroup(earlier.groupBy("batch")).applyInArrow(
        lambda t, e: remove(t, e, match), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
