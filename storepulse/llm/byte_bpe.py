"""Byte-level BPE by a file of token ranks, with whole matrices of words merged at once.

Distinct words are sorted into matrices by length, one byte a column and padded
at the end.  In each round every row merges its leftmost pair of lowest rank, and
the matrix loses a column; rows without such a pair leave it.  Ranks of pairs come
from a hash table held in arrays.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.bpe import SPACES
from storepulse.llm.chunks import ChunkEncoder
from storepulse.llm.common import read_documents, text_blocks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Cuts a text into the words that are encoded one by one.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer words would take a round for nearly every byte; they are merged from a heap.
MATRIX_BYTES = 256
# Cells of one matrix.
MATRIX_CELLS = 1 << 20
NO_RANK = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def library_characters(kind: str, every: str) -> set[str]:
    """Those of all characters that the tiktoken library counts to a character class."""
    import tiktoken

    single = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return set(bytes(single.encode_ordinary(every)).decode())


def ranges(characters: set[str]) -> str:
    """Characters as the inside of a character class."""
    points = set(map(ord, characters))
    first = sorted(p for p in points if p - 1 not in points)
    last = sorted(p for p in points if p + 1 not in points)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last))


@lru_cache(maxsize=1)
def word_pattern() -> str:
    """WORDS with letters and numbers of the Unicode version that the tiktoken library knows."""
    pattern = (WORDS.replace(r"[^\s", f"[^{SPACES}").replace(r"\S", f"[^{SPACES}]").replace(r"\s", f"[{SPACES}]"))
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind in (r"\p{L}", r"\p{N}"):
        own, known = set(regex.findall(kind, every)), library_characters(kind, every)
        exact = kind
        if own - known:
            exact = f"[{exact}--[{ranges(own - known)}]]"
        if known - own:
            exact = f"[{exact}||[{ranges(known - own)}]]"
        pattern = pattern.replace(kind, exact)
    return pattern


class PairRanks:
    """Rank of the token that two neighbouring tokens make, by open addressing with linear steps."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, int(2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        slot, left = self.slots(pairs), np.arange(len(pairs))
        while len(left):
            # Of several pairs for one free slot the last written stays; the others go a step on.
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[left[free]]
            placed = self.keys[slot] == pairs[left]
            self.ranks[slot[placed]] = ranks[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks for arrays of neighbours; NO_RANK where they never merge or one is padding (-1)."""
        pairs = ((left.astype(np.int64) << 32) | right).ravel()
        padded = ((left < 0) | (right < 0)).ravel()
        out = np.full(len(pairs), NO_RANK, np.int32)
        open_ = np.flatnonzero(~padded)
        slot = self.slots(pairs[open_])
        while len(open_):
            held = self.keys[slot]
            hit = held == pairs[open_]
            out[open_[hit]] = self.ranks[slot[hit]]
            on = ~hit & (held != -1)
            open_, slot = open_[on], (slot[on] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for ranks of byte strings (a text of base64 tokens and their ranks) and a word pattern."""

    def __init__(self, ranks_text: str, words: str):
        lines = (line.split() for line in ranks_text.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.words = regex.compile(words, regex.V1)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs, made = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    made.append(rank)
        self.pairs = PairRanks(np.array(pairs, np.int64), np.array(made, np.int32))
        self.by_pair = dict(zip(pairs, made))
        size = max(self.ranks.values()) + 1
        texts = [b""] * size
        for token, rank in self.ranks.items():
            texts[rank] = token
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def merge_matrix(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of words of like length."""
        size = np.array([len(w) for w in words])
        tokens = np.full((len(words), size.max() + 1), -1, np.int32)
        tokens[np.arange(tokens.shape[1]) < size[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(tokens.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self.pairs.of(tokens[:, :-1], tokens[:, 1:])
        row, out = np.arange(len(words)), [[]] * len(words)
        while len(row):
            at = ranks.argmin(1)
            every = np.arange(len(row))
            made = ranks[every, at]
            done = made == NO_RANK
            if done.any():
                for i, own in zip(row[done].tolist(), tokens[done]):
                    out[i] = own[own >= 0].tolist()
                row, tokens, ranks, at, made = row[~done], tokens[~done], ranks[~done], at[~done], made[~done]
                every = every[:len(row)]
            if not len(row):
                break
            # A token's rank is its id.  The column after the merged pair's first goes.
            tokens[every, at] = made
            keep = np.ones(tokens.shape, bool)
            keep[every, at + 1] = False
            tokens = tokens[keep].reshape(len(row), -1)
            ranks = ranks[keep].reshape(len(row), -1)
            last = tokens.shape[1] - 1
            ranks[every, at] = np.where(at < last, self.pairs.of(made, tokens[every, np.minimum(at + 1, last)]), NO_RANK)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.pairs.of(tokens[inner, at[inner] - 1], made[inner])
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """Tokens of one word of any length, in n log n steps."""
        tokens = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                rank = self.by_pair.get(tokens[i] << 32 | tokens[after[i]])
                if rank is not None:
                    heapq.heappush(queue, (rank, i, tokens[i], tokens[after[i]]))

        for i in range(len(tokens) - 1):
            offer(i)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != left or j >= len(tokens) or tokens[j] != right:
                continue
            tokens[i], tokens[j] = rank, -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word; a word that is a token itself is never merged."""
        out = [[self.ranks[w]] if w in self.ranks else [] for w in words]
        open_ = sorted((i for i, own in enumerate(out) if not own), key=lambda i: len(words[i]))
        first = 0
        while first < len(open_):
            size = len(words[open_[first]])
            if size > MATRIX_BYTES:
                out[open_[first]] = self.merge_long(words[open_[first]])
                first += 1
                continue
            # Words up to a quarter longer than the shortest share its matrix.
            widest, last = min(size + size // 4 + 1, MATRIX_BYTES), first
            while last < len(open_) and len(words[open_[last]]) <= widest and (last - first) * widest < MATRIX_CELLS:
                last += 1
            for i, own in zip(open_[first:last], self.merge_matrix([words[i] for i in open_[first:last]])):
                out[i] = own
            first = last
        return out

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        parts = [[w.encode() for w in self.words.findall(text)] for text in texts]
        distinct = list({w for own in parts for w in own})
        ids = dict(zip(distinct, self.encode_words(distinct)))
        return [[t for w in own for t in ids[w]] for own in parts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes of a run of tokens, and the places where tokens start, with the end."""
        size = self.bounds[ids + 1] - self.bounds[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.bytes[np.arange(ends[-1]) + np.repeat(self.bounds[ids] - ends[:-1], size)], ends


@lru_cache(maxsize=1)
def _loaded(ranks_text: str, words: str) -> ByteBpe:
    """The tables of a rank file, built once in each Python worker."""
    return ByteBpe(ranks_text, words)


def read_ranks(path: str) -> str:
    with open(path, encoding="ascii") as file:
        return file.read()


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and token_ids (array of int) of every row; a null or empty text has no tokens."""
    ranks_text, words = read_ranks(ranks_file), word_pattern()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(_loaded(ranks_text, words).encode_texts)
        for batch, buf, offsets in text_blocks(batches, "text"):
            ids, bounds = encoder.encode_block(buf, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, token_ids and the bytes they stand for; null or empty token_ids give no bytes."""
    ranks_text, words = read_ranks(ranks_file), word_pattern()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks_text, words)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = part.column("token_ids")
                count = np.array([len(x) if x.is_valid else 0 for x in ids], np.int64)
                data, ends = bpe.decode(ids.flatten().to_numpy())
                at = ends[np.concatenate([[0], np.cumsum(count)])].astype(np.int64)
                decoded = pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(at), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoded.cast(pa.binary())],
                                                 ["doc_id", "token_ids", "decoded"])

    rows = tokens.select("doc_id", "token_ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "token_ids array<int>, decoded binary")


def run_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded: its token count and digests of ids and decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return decode(encode(read_documents(spark, root), path), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
