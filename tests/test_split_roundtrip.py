"""The quote-aware splitter against Python's csv module on random rows."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from storepulse.functions.text import split_quoted

ALPHABET = ['a', 'b', 'Z', '0', '7', ' ', ',', '"', ':', 'é', 'Ñ', '-', '.']


def _random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def _line(fields) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


def test_split_matches_csv_module(spark):
    rng = random.Random(20260110)
    rows = [[_random_field(rng) for _ in range(rng.randint(1, 9))] for _ in range(400)]
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_quoted(F.col("line"), drop_trailing=False).alias("f")).collect()}
    for i, line in enumerate(lines):
        want = [f.strip(" ") for f in next(csv.reader([line]))] if line else [""]
        assert got[i] == want, (line, got[i], want)


def test_stray_and_very_many_quotes(spark):
    many = '"' * 20_000
    lines = {
        '5,Monitor 24" wide,Tech,7.00': ["5", 'Monitor 24" wide', "Tech", "7.00"],
        '"open,b': ['"open', "b"],
        'a "x,y" b,c': ['a "x,y" b', "c"],
        f"a,{many}": ["a", '"' * 9_999],
        ",".join(['"q,"'] * 20_000): ["q,"] * 20_000,
        "x" * 100_000 + ',"': ["x" * 100_000, '"'],
        '"",': ["", ""],
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select("line", split_quoted(F.col("line"), drop_trailing=False).alias("f")).collect()
    assert {r.line: r.f for r in got} == lines
