"""Byte-pair encoding and decoding with a public tokenizer file: speculate and verify.

For every distinct word, greedy longest match proposes tokens.  A sequence is
the true encoding exactly when no two neighbours would have merged across their
boundary, so whole-array checks test every adjacent pair at once.  Only words
with a failing pair go through exact merging.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.chunks import ChunkEncoder
from storepulse.llm.common import read_documents, text_blocks

# Stands for a word's end in token keys; the keys' other characters are single bytes.
END = "\u0100"
# Unicode's White_Space characters.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = re.compile(f"[{SPACES}]+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpe:
    """Merges of a tokenizer file (its JSON text) that ends words with a suffix and drops white space."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("only tokenizers with a word-end suffix and no decoder are supported")
        suffix = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(splitter["pattern"]["Regex"].replace(r"\s", SPACES))
        self.special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")
        to_byte = byte_characters()

        def key(token: str) -> str:
            ends = token.endswith(suffix)
            return "".join(chr(to_byte[c]) for c in token[:len(token) - len(suffix) * ends]) + END * ends

        self.ids = {key(t): i for t, i in model["vocab"].items()}
        self.longest = max(map(len, self.ids))
        size = max([*model["vocab"].values(), *self.specials.values()]) + 1
        self.texts = np.full(size, "", object)
        for token, i in [*model["vocab"].items(), *self.specials.items()]:
            self.texts[i] = token
        # The merge that makes each token: its rank (-1 for single bytes) and its two parts.
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        vocab = model["vocab"]
        for rank, (a, b) in enumerate(model["merges"]):
            made = vocab[a + b]
            self.merges[vocab[a], vocab[b]] = rank, made
            self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        pairs = np.array([[a * size + b, rank] for (a, b), (rank, _) in self.merges.items()], np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T
        self.size = size

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; the end mark never stands alone."""
        out, at, n = [], 0, len(word)
        while at < n:
            for stop in range(min(n, at + self.longest), at, -1):
                if stop != n - 1 and (token := self.ids.get(word[at:stop])) is not None:
                    out.append(token)
                    at = stop
                    break
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a, b stay apart when they stand next to each other.

        Walks back in time: the later-made of the two tokens at the boundary is
        undone, and the pair then facing each other must have no merge that
        would have come first.  Of equal merges the left one comes first.
        """
        good = np.ones(len(a), bool)
        open_, a, b = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(open_):
            code = a * self.size + b
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            merged = (self.pairs[at] == code) & (2 * self.pair_ranks[at] < limit)
            good[open_[merged]] = False
            undo_a = self.rank[a] > self.rank[b]
            last = np.maximum(self.rank[a], self.rank[b])
            on = ~merged & (last >= 0)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            open_, a, b, limit = open_[on], a[on], b[on], (2 * last + ~undo_a)[on]
        return good

    def merge(self, word: str) -> list[int]:
        """Exact merging, lowest rank first and leftmost first, in n log n steps."""
        marks = [*word[:-2], word[-2:]]
        tokens = [self.ids[m] for m in marks]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(tokens) and (found := self.merges.get((tokens[i], tokens[j]))):
                heapq.heappush(queue, (found[0], i, tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            offer(i)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, given as characters 0-255 and END."""
        proposed = [self.propose(w) for w in words]
        flat = np.fromiter((t for p in proposed for t in p), np.int64)
        word = np.repeat(np.arange(len(words)), [len(p) for p in proposed])
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        good = self.compatible(pairs // self.size, pairs % self.size)[which]
        for i in np.unique(word[inner[~good]]).tolist():
            proposed[i] = self.merge(words[i])
        return proposed

    def normalise(self, text: str) -> str:
        """NFC, single spaces, lower case character by character."""
        text = _SPACE_RUN.sub(" ", text if text.isascii() else unicodedata.normalize("NFC", text))
        return text.replace("Σ", "σ").lower()

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; a special token's own text is that token."""
        parts: list[list[str | int]] = []
        for text in texts:
            own: list[str | int] = []
            at = 0
            for special in self.special.finditer(text):
                own += self.words.findall(self.normalise(text[at:special.start()])) + [self.specials[special[0]]]
                at = special.end()
            parts.append(own + self.words.findall(self.normalise(text[at:])))
        distinct = list({w for own in parts for w in own if isinstance(w, str)})
        ids = dict(zip(distinct, self.encode_words([w.encode().decode("latin-1") + END for w in distinct])))
        return [[t for w in own for t in (ids[w] if isinstance(w, str) else (w,))] for own in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own texts joined by single spaces, special tokens included."""
        return " ".join(self.texts[ids])


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and token_ids (array of int) of every row; a null or empty text has no tokens."""
    vocabulary = read_vocabulary(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(vocabulary)
        encoder = ChunkEncoder(bpe.encode_texts, list(bpe.specials), keep_spaces=False)
        for batch, buf, offsets in text_blocks(batches, "text"):
            ids, bounds = encoder.encode_block(buf, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, token_ids and their decoded text; null or empty token_ids decode to the empty text."""
    vocabulary = read_vocabulary(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(vocabulary)
        for batch in batches:
            ids = batch.column("token_ids")
            for first in range(0, batch.num_rows, 256):
                part = ids.slice(first, 256)
                texts = [bpe.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in part]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, 256), part,
                                                  pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    rows = tokens.select("doc_id", "token_ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "token_ids array<int>, decoded string")


def run_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded: its token count and digests of ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(read_documents(spark, root), path), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
