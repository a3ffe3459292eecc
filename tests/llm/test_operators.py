"""Corpus operators against brute force, the tokenizers library and held-out labels, with odd rows."""

from __future__ import annotations

import os
import re
import textwrap
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm import (bpe, exact_dedup, language, licenses, neighbours, ngram_join, packing, pii, quality,
                            suffix_dedup)
from storepulse.llm.chunks import ChunkEncoder
from storepulse.llm.common import among_first
from storepulse.llm.spans import word_spans

LONG = "the quick brown fox jumps over the lazy dog while seven wizards mix potions near a quiet river bank tonight "
ROWS = [  # invented texts: copies, near copies, nulls, empties, one very long text
    (1, LONG + "one", "en", "x"), (2, LONG.upper() + "ONE", "en", "x"), (3, LONG + "two", None, "x"),
    (4, None, None, None), (5, "", "en", "x"), (5, "", "en", "x"), (None, "lone words here", "en", "x"),
    (7, "aé " * 9000, "fr", "x"), (8, "!!! 12", "en", None), (9, LONG + "two", "en", "x"),
]
SCHEMA = "doc_id long, text string, lang string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs):
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == 6
    got = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert {(1, 2, 2), (3, 9, 2), (4, 5, 3), (None, None, 1), (7, 7, 1)} <= got
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 6


def test_ngram_join_matches_brute_force(docs):
    sets = []
    for _, text, *_ in ROWS:
        words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [sum(i != j and (a == b or len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    got = sorted((r.doc_id or 0, r.n_links) for r in ngram_join.near_duplicates(docs).collect())
    assert got == sorted((row[0] or 0, n) for row, n in zip(ROWS, links))
    assert ngram_join.drop_near_duplicates(docs).columns == docs.columns


def test_words_of_scripts_without_spaces():
    texts = ["d\u00e9j\u00e0\u3000vu\uff0c\u201cx1\u201d", "\u4eca\u5929abc\u3002\u5929", "\u0e17\u0e35\u0e48\u0e19\u0e35\u0e48", "", "a\U0001f600b"]
    raw = [t.encode() for t in texts]
    start, end, doc = word_spans(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0] + [len(r) for r in raw]))
    got = [(int(d), b"".join(raw)[a:b].decode()) for a, b, d in zip(start, end, doc)]
    assert got == [(0, "d\u00e9j\u00e0"), (0, "vu"), (0, "x1"), (1, "\u4eca"), (1, "\u5929"), (1, "abc"), (1, "\u5929"),
                   (2, "\u0e17\u0e35\u0e48"), (2, "\u0e19\u0e35\u0e48"), (4, "a"), (4, "\U0001f600"), (4, "b")]


def test_near_copies_without_spaces(spark):
    # Invented strings of Han characters; the second differs from the first by one character.
    text = "".join(chr(0x4E00 + 37 * i) for i in range(90))
    rows = [(1, text), (2, text[:40] + "\u3402" + text[41:]), (3, text[::-1])]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_one_near_copy_stays_without_ids(spark):
    rows = [(None, LONG * 3 + f"end{i}", "x") for i in range(30)] + [(4, LONG[::-1], "y")] * 3 + [(None, "other words", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    assert sorted(r.class_id for r in ngram_join.drop_near_duplicates(docs).collect()) == ["x", "y", "z"]


def test_repeated_passages_match_brute_force(docs):
    first: dict[bytes, int] = {}
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t, *_ in ROWS]
    for i, t in texts:
        for p in range(len(t) - 49):
            first[t[p:p + 50]] = min(first.get(t[p:p + 50], 99), i)
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = True
        want.append((i, int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = suffix_dedup.remove_repeats(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)


def test_bpe_agrees_with_the_library(docs):
    path = tokenizer("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        text = next(t or "" for i, t, *_ in ROWS if i == row.doc_id)
        ids = known.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == known.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(docs):
    path = tokenizer(packing.TOKENIZER_FILE)
    known = Tokenizer.from_file(path)
    rows = packing.pack(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 2048
    total = sum(len(known.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in ROWS)
    assert rows.length.sum() == total and rows.sequence_id.nunique() == -(-total // 2048)
    ids = np.array(known.encode(ROWS[0][1], add_special_tokens=False).ids + [0], "<u4")
    assert rows[rows.doc_id == 1].ids_crc32.tolist() == [zlib.crc32(ids.tobytes())]


def test_packed_ids_are_those_of_the_texts(docs):
    path = tokenizer(packing.TOKENIZER_FILE)
    known = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, with_ids=True).toPandas().sort_values(["doc_id", "piece"])
    assert all(zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) == r.ids_crc32 for r in rows.itertuples())
    ids = [t for own in rows[rows.doc_id == 7].token_ids for t in own]
    assert ids == known.encode(ROWS[7][1], add_special_tokens=False).ids + [0]


def test_two_pieces_replace_one_for_a_tighter_fit():
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2, 7]), 10)
    assert bins.max() == 1


# Invented personal data.
def test_personal_data():
    text = "mail a.b@c.org, +1 (555) 010-9999; 10.0.0.1 and 4111 1111 1111 1111 or 300.1.1.1"
    found = {text[s:e] for _, s, e in pii.certain_spans(text)}
    assert found == {"a.b@c.org", "+1 (555) 010-9999", "10.0.0.1", "4111 1111 1111 1111"}
    field = pii.fit_field([text] * 3)
    assert pii.redact_text(text, field).startswith("mail <EMAIL>, <PHONE>; <IP> and <CARD>")
    assert pii.find_spans("", field) == ([], [])


def test_certain_spans_equal_the_patterns():
    rng = np.random.default_rng(4)
    parts = ["a", "B.c", "@", ".", "-", " ", "  ", "(", ")", "+", "+4", "1", "25", "256", "4111", "1111", "0", "x_y", "\u00f6", "\n", "10.0.0.1"]

    def plain(text):
        found = []
        for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                                        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = [int(d) for d in m[0] if d in "0123456789"]
                doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
                if (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else None,
                        13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, 9 <= len(digits) <= 15)[kind]:
                    found.append((kind, *m.span()))
        return found

    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(1, 25)))
        assert pii.certain_spans(text) == plain(text), text


def test_whole_addresses_are_redacted():
    field = pii.fit_field([])
    for local in ("a" * 100, "j\u00f6rg.doe", ".".join("abcdefghijkl")):
        assert pii.redact_text(f"to {local}@example.org.", field) == "to <EMAIL>."


def test_personal_data_keeps_rows_and_columns(docs):
    field = pii.train_on(docs)
    assert pii.redact(docs, field).columns == docs.columns
    assert pii.detect(docs, field).count() == len(ROWS)


def test_languages_of_held_out_documents(spark, sf_mid):
    rows = language.run_languages(spark, sf_mid).join(
        language.read_documents(spark, sf_mid).select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.95


def test_every_labelled_language_is_learned(spark):
    # Invented languages of one repeated word each.
    rows = [(i, f"{chr(97 + i % 26)}{chr(97 + i // 26)} " * 20, f"l{i}") for i in range(100)]
    model = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted(r[2] for r in rows)


def test_language_of_odd_rows(docs):
    model = language.train_on(docs)
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert got[4] == got[5] == got[8] == "und" and got[7] in ("en", "fr")
    named = docs.withColumn("has_letter", F.lit("clash"))
    kept = language.keep_determined(named, model)
    assert kept.columns == named.columns and {r.doc_id: r.lang for r in kept.collect()}[3] in ("en", "fr") and kept.count() == 6


def test_texts_outweigh_wrong_labels(spark):
    # Invented languages of one repeated word each; the last document is labelled wrongly.
    rows = [(i, ("aba " if i % 2 else "xyx ") * 30, "a" if i % 2 else "x") for i in range(60)] + [(60, "aba " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_determined(docs, language.train_on(docs.filter("doc_id < 60")))
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: lang for i, _, lang in rows[:60]} | {60: "a"}


def test_sequences_hold_one_language(docs):
    path = tokenizer(packing.TOKENIZER_FILE)
    rows = packing.pack(docs, path, with_ids=True, lang_col="lang").toPandas()
    assert sorted(rows.ids_crc32) == sorted(packing.pack(docs, path).toPandas().ids_crc32)
    assert rows.groupby("sequence_id").lang.nunique(dropna=False).max() == 1 and rows.lang.nunique() > 1


def test_quality_of_held_out_documents(spark, sf_mid):
    rows = quality.run_quality(spark, sf_mid).join(
        quality.read_table(spark, sf_mid, "labels"), "doc_id").filter("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95 and rows.score.between(0, 1).all()


def test_quality_of_odd_rows(docs):
    rows = quality.measured(docs)
    model = quality.fit(rows.filter("doc_id in (1, 4, 5, 7)").withColumn("label", (F.col("doc_id") < 5).cast("double")))
    for found in (quality.score(rows, model), quality.score(rows, None)):
        scores = [r.score for r in found.collect()]
        assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)


def test_neighbours_of_few_and_equal_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [None, 1.0]), (6, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("part", F.lit("x"))
    vectors = neighbours.usable(frame, "vec_id", "vector")
    found = neighbours.search(vectors, vectors.filter("vec_id = 2")).collect()
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in found]
    assert sorted(got) == [(2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, 0.0)]
    none = vectors.limit(0)
    assert neighbours.search(none, none).count() == neighbours.search(vectors, none).count() == 0


def test_neighbours_of_two_widths_and_repeated_ids(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(60)] + [(100 + i, [1.0, float(i), 2.0]) for i in range(5)]
    rows += [(100, [9.0, 9.0, 9.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id", "vector")
    found = neighbours.search(vectors, vectors, nearest=6).toPandas()
    got = sorted(found[found.query_id >= 100].itertuples(index=False, name=None))
    want = []
    for a, (i, v) in enumerate(rows[60:]):
        near = sorted((-sum(x * y for x, y in zip(v, w)), j) for b, (j, w) in enumerate(rows[60:]) if a != b)
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(near, 1)]
    assert got == sorted(want) and (found[found.query_id < 100].groupby("query_id").size() == 6).all()


def test_neighbours_recall_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_VECTORS", 512)  # at most 16 parts of a partition, so that some are cut twice
    monkeypatch.setattr(neighbours, "PARTITION_VECTORS", 250)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, 9000)] + 0.3 * rng.normal(size=(9000, 16))
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    vectors = neighbours.usable(frame, "vec_id", "embedding")
    found = neighbours.search(vectors, vectors.filter("vec_id % 100 = 0")).toPandas().groupby("query_id").vec_id.apply(set)
    true = {i: set(np.argsort(-np.where(np.arange(9000) == i, -np.inf, x @ x[i]))[:20]) for i in range(0, 9000, 100)}
    assert sum(len(found[i] & near) for i, near in true.items()) / (20 * len(true)) >= 0.9


def test_licences(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License.\n"), (2, "a/b/c.py", "code"), (3, "a/b/c.py", None),
        (4, "z.py", "# Licensed under the Apache License, Version 2.0"), (5, None, "")], "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.found) for r in licenses.scan(files).collect()}
    assert got == {1: ("MIT", "own"), 2: ("MIT", "inherited"), 3: ("MIT", "inherited"), 4: ("Apache-2.0", "own"),
                   5: (None, "none")}


def test_licence_files_are_judged_as_wholes(spark):
    # Licence texts wrapped anew under an invented holder, and invented source files below them.
    texts = dict(licenses.full_texts())
    rows = [(i, f"{name}/LICENSE", "Copyright 2020 Jo Doe. All rights reserved.\n\n" + textwrap.fill(text, 60))
            for i, (name, text) in enumerate(texts.items())]
    rows += [(i + 100, f"{name}/src/a.c", "int a;") for i, name in enumerate(texts)]
    got = {r.path: r.licence for r in licenses.scan(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert len(texts) > 15 and got == {path: path.split("/")[0] for _, path, _ in rows}


def test_licence_headers_are_judged_as_paragraphs(spark):
    header = """/* Copyright 2020 Jo Doe. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */

int a;"""
    files = spark.createDataFrame([(i, f"{i}.c", header.format(i)) for i in (2, 3)], "doc_id long, path string, text string")
    assert {r.doc_id: r.licence for r in licenses.scan(files).collect()} == {2: "GPL-2.0", 3: "GPL-3.0"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer(packing.TOKENIZER_FILE)
    for found in (exact_dedup.drop_duplicates(none), ngram_join.near_duplicates(none), suffix_dedup.remove_repeats(none),
                  packing.pack(none, path), bpe.encode(none, tokenizer("word_bpe_49k.json")),
                  pii.redact(none, pii.train_on(none)), language.predict(none, language.train_on(none)),
                  quality.measured(none), licenses.scan(none.withColumn("path", none.text))):
        assert found.count() == 0


def test_sample_filter_keeps_the_least_hashes(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("pick"))
    few = rows.filter(among_first(F.col("pick"), 400, 200_000))
    assert 400 <= few.count() <= 2000
    assert few.orderBy("pick").limit(400).collect() == rows.orderBy("pick").limit(400).collect()


def test_encoder_remembers_chunks_in_few_bytes():
    def block(numbers):
        text = " ".join(f"w{i}" for i in numbers).encode()
        return np.frombuffer(text, np.uint8), np.array([0, len(text)])

    encoder = ChunkEncoder(lambda texts: [[int(t.strip()[1:])] for t in texts])
    encoder.encode_block(*block(range(10)))
    tracemalloc.start()
    try:
        for low in range(0, 200_000, 40_000):
            encoder.encode_block(*block(range(low, low + 40_000)))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert encoder.encode_block(*block([7, 199_999, 7, 200_001]))[0].tolist() == [7, 199_999, 7, 200_001]
    assert held < 48 * 200_000
