"""Packing of tokenised documents into sequences of a fixed length: best-two-fit.

Each bin is filled greedily with the longest piece that fits.  When none fits,
its smallest piece is exchanged for two unpacked pieces that fill the larger
gap more tightly.  Lengths are bounded, so unpacked pieces are kept as stacks by
length and a bit set of the lengths at hand.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.bpe import byte_characters, read_vocabulary
from storepulse.llm.chunks import ChunkEncoder
from storepulse.llm.common import read_documents, saved, text_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_TEXT_ID = 0
# Pieces packed together in one task; each such group leaves at most one loose bin.
GROUP_PIECES = 40_000
# The split pattern of byte-level tokenizers.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece; no piece is longer than ``capacity``."""
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in np.argsort(-np.asarray(lengths), kind="stable")[::-1].tolist():
        stacks[lengths[i]].append(i)
    # Bit n of ``sizes``, and bit capacity - n of ``mirror``: a piece of length n is unpacked.
    sizes = sum(1 << n for n, s in enumerate(stacks) if s)
    mirror = sum(1 << (capacity - n) for n, s in enumerate(stacks) if s)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal sizes, mirror
        piece = stacks[n].pop()
        if not stacks[n]:
            sizes ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return piece

    def put_back(n: int, piece: int) -> None:
        nonlocal sizes, mirror
        stacks[n].append(piece)
        sizes |= 1 << n
        mirror |= 1 << (capacity - n)

    def two_for(room: int, more_than: int) -> tuple[int, int] | None:
        """The two unpacked lengths of the largest sum up to ``room`` and above ``more_than``."""
        for total in range(room, more_than, -1):
            # Bit n stays set where lengths n and total - n are both at hand.
            both = sizes & (mirror >> (capacity - total))
            while both:
                n = both.bit_length() - 1
                if n * 2 != total or len(stacks[n]) > 1:
                    return n, total - n
                both ^= 1 << n
        return None

    number = 0
    while sizes:
        held: list[tuple[int, int]] = []
        gap = capacity
        while fitting := sizes & ((2 << gap) - 1):
            n = fitting.bit_length() - 1
            held.append((n, take(n)))
            gap -= n
        if gap and sizes and (pair := two_for(gap + held[-1][0], held[-1][0])):
            smallest = held.pop()
            held += [(n, take(n)) for n in pair]
            put_back(*smallest)
        at = 0
        for n, piece in held:
            bins[piece], offsets[piece] = number, at
            at += n
        number += 1
    return bins, offsets


def cut_pieces(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that may be shorter."""
    first = tokens % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, tokens, capacity)]


def byte_level_encoder(vocabulary: str) -> ChunkEncoder:
    """Encoder for the JSON text of a byte-level BPE tokenizer file whose ids follow its merges."""
    import tiktoken

    spec = json.loads(vocabulary)
    to_byte = byte_characters()
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in specials}
    encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=specials)
    return ChunkEncoder(lambda texts: [encoding.encode(t, allowed_special="all") for t in texts], list(specials))


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = False, lang_col: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, if wanted, token_ids and lang of every document's ids, closed by END_OF_TEXT_ID."""
    vocabulary = read_vocabulary(tokenizer_file)

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary)
        for batch, buf, offsets in text_blocks(batches, "text"):
            ids, bounds = encoder.encode_block(buf, offsets)
            row, parts, tokens = [], [], []
            for i in range(batch.num_rows):
                own = np.append(ids[bounds[i]:bounds[i + 1]], END_OF_TEXT_ID).astype("<u4")
                for k, (start, length) in enumerate(cut_pieces(len(own), capacity)):
                    row.append(i)
                    parts.append((k, start, length, zlib.crc32(own[start:start + length].tobytes())))
                    if with_ids:
                        tokens.append(own[start:start + length].astype(np.int32))
            k, start, length, crc = np.array(parts, np.int64).reshape(-1, 4).T
            columns = {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(k.astype(np.int32)),
                       "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc)}
            if with_ids:
                columns["token_ids"] = pa.array(tokens, pa.list_(pa.int32()))
            if lang_col:
                columns["lang"] = batch.column("lang").take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       *[F.col(c).alias("lang") for c in [lang_col] if c])
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut_up, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
                           + ", token_ids array<int>" * with_ids + ", lang string" * bool(lang_col))


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = False, lang_col: str | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are cut; full pieces fill sequences
    of their own, and all others are packed in groups of about GROUP_PIECES.  A
    null text is empty: its one token is END_OF_TEXT_ID.  Repeated rows are
    packed each.  Returns doc_id, piece, start, length, ids_crc32, sequence_id,
    offset; ``with_ids`` adds token_ids, the tokens to train on.  With ``lang_col``
    each sequence holds documents of one language, which is returned as lang.
    """
    whole = saved(tokenised_pieces(docs, tokenizer_file, capacity, id_col, text_col, with_ids, lang_col)
                  .withColumn("row", F.monotonically_increasing_id()))
    pieces = whole.drop("token_ids")
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.filter(F.col("length") < capacity)
    if lang_col:
        # Each language has groups of its own, numbered after those of the languages before it.
        own = F.greatest(F.lit(1), F.round(F.count(F.lit(1)) / GROUP_PIECES)).cast("long")
        sizes = short.groupBy(F.col("lang").alias("_lang")).agg(own.alias("groups"))
        before = F.sum("groups").over(Window.orderBy("_lang")) - F.col("groups")
        short = short.join(sizes.withColumn("first", before), F.col("lang").eqNullSafe(F.col("_lang")))
        group = F.col("first") + F.pmod(F.xxhash64("row"), F.col("groups"))
    else:
        group = F.pmod(F.xxhash64("row"), F.lit(max(1, round(short.count() / GROUP_PIECES))))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        bins, offsets = best_two_fit(frame.length.to_numpy(), capacity)
        return frame.assign(sequence_id=(frame.group.to_numpy(np.int64) << 40) + bins, offset=offsets).drop(columns="group")

    placed = (short.select(*pieces.columns, group.alias("group")).groupBy("group")
              .applyInPandas(place, full.schema))
    found = full.unionByName(placed)
    if with_ids:
        found = found.join(whole.select(F.col("row").alias("row"), F.col("token_ids").alias("token_ids")), "row")
    return found.drop("row")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of SEQUENCE_TOKENS tokens."""
    return pack(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
