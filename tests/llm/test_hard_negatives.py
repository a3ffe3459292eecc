"""Hard negatives against a brute-force version, on invented vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from storepulse.llm import hard_negatives

SCHEMA = "vec_id long, vector array<double>, label int, row string"


def brute_force(rows):
    held = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, vector, label) in enumerate(held):
        if anchor % 10:
            continue
        near = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for b, (i, v, other) in enumerate(held)
                      if b != a and len(v) == len(vector))
        for positive, positive_id, _ in [n for n in near if n[2] == label][:5]:
            fits = [(s, i) for s, i, other in near if other != label and 30 * -positive <= 100 * -s <= 90 * -positive][:10]
            out += [(anchor, positive_id, k, i, -positive, -s) for k, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows):
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect())


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_VALUES", 300)  # several blocks on both sides
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", 60)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).round(1).tolist(), int(rng.integers(0, 3))) for i in range(150)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(150, 200)]  # ties
    rows += [(200, None, 1), (210, [1.0, None], 1), (220, [math.nan] * 6, 1), (230, [1.0] * 6, None), (None, [1.0] * 6, 1),
             (240, [1.0, 2.0], 1), (241, [1.0, 1.9], 1), (242, [1.0, 1.0], 2), (250, [], 1), (-10, [1.0] * 6, 0),
             (7, [0.9] * 6, 1), (7, [0.9] * 6, 1), (260, [0.0] * 6, 1)]
    got = mined(spark, rows)
    assert got == brute_force(rows) and {r[0] for r in got} >= {0, -10, 240}


def test_scores_beyond_floating_point_are_exact():
    a = np.array([[2**40 + 1, 3]])
    assert hard_negatives.scores(a, np.array([[2**20 + 1, 5]])).tolist() == [[(2**40 + 1) * (2**20 + 1) + 15]]


def test_keys_sort_by_anchor_score_kind_and_id():
    rows = [(1, 5, 0, 9), (1, 5, 1, -3), (1, 5, 1, 2), (1, -7, 0, 1), (2, 8, 0, 0)]
    keys = [hard_negatives.pack(*r) for r in rows]
    assert keys == sorted(keys) and [hard_negatives.unpack(k) for k in keys] == rows


def test_empty_table(spark):
    assert mined(spark, []) == []
