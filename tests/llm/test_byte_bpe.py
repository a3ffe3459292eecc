"""Byte-level BPE against the tiktoken library, on invented texts."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from storepulse.llm import byte_bpe

PARTS = ["a", "b", "e", "s", "t", " ", "  ", "\n", "\t", "'s", "'ll", " the", "\u00e9", "\u00df", "\u4e2d", "\ud55c\uad6d", "\u3000",
         "\xa0", "1", "23", "!", "...", "\U0001f600", "\u0301", "\u0558", "\U00011de1", "\r\n", "\x1c"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def own(path):
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(path), byte_bpe.word_pattern())


@pytest.fixture(scope="module")
def library(own):
    return tiktoken.Encoding("file", pat_str=byte_bpe.WORDS, mergeable_ranks=own.ranks, special_tokens={})


def test_ids_equal_the_library(own, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 3000 + "x", "\u4e2d\u6587" * 400, "".join(rng.choices("abcdefgh", k=20000))]
    assert own.encode_texts(texts) == [library.encode_ordinary(t) for t in texts]


def test_long_words_merge_as_in_a_matrix(own):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 200))).encode() for _ in range(200)]
    assert own.merge_matrix(words) == [own.merge_long(w) for w in words]


def test_round_trip_of_odd_rows(spark, path, library):
    rows = [(1, "It's \u00fc ber\n\n  done "), (2, None), (2, ""), (None, "x"), (5, "\u4e2d " * 20000), (5, "\u4e2d " * 20000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, token_ids string").repartition(2)
    got = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    key = lambda r: (r[0] or 0, len(r[1]))
    assert sorted(((r.doc_id, r.token_ids, bytes(r.decoded)) for r in got), key=key) == sorted(want, key=key)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), path), path).count() == 0
