"""Model queries against the properties their results must have."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storepulse.plans import models
from tests.conftest import duck


@pytest.fixture(scope="module")
def root():
    from tests.conftest import data_root
    return data_root("sf0.01")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_a_kmeans_fixed_point(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    rows = models.run_user_engagement_segments(spark, root).collect()
    feats = {r.user_id: (r.x1, r.x2, r.x3) for r in
             models.engagement_features(*_tables(spark, root)).collect()}
    assert {r.user_id for r in rows} == set(feats)
    centres = {}
    for r in rows:
        c = (r.c1, r.c2, r.c3)
        assert centres.setdefault(r.segment, c) == c
    assert sorted(centres) == [0, 1, 2, 3]
    members = {s: [feats[r.user_id] for r in rows if r.segment == s] for s in centres}
    for s, pts in members.items():
        mean = tuple(sum(p[i] for p in pts) / len(pts) for i in range(3))
        for a, b in zip(mean, centres[s]):
            assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    for r in rows:
        p = feats[r.user_id]
        own = math.dist(p, centres[r.segment])
        assert all(own <= math.dist(p, c) + 1e-6 for c in centres.values())


def _tables(spark, root):
    from storepulse.sources.tables import Store
    s = Store(spark, root)
    return s.activity, s.transactions


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(l for _, l in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_propensity_quality(spark, root):
    rows = models.run_purchase_propensity(spark, root).collect()
    con = duck(root)
    users = {u for (u,) in con.execute(
        "SELECT DISTINCT user_id FROM activity_log WHERE user_id IS NOT NULL "
        "AND activity_ts < TIMESTAMP '2026-06-01'").fetchall()}
    buyers = {u for (u,) in con.execute(
        "SELECT DISTINCT user_id FROM store_transactions WHERE transaction_ts >= TIMESTAMP '2026-06-01'"
    ).fetchall()}
    assert {r.user_id for r in rows} == users
    assert all(r.label == (1 if r.user_id in buyers else 0) for r in rows)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    if len(rows) >= 1000:
        probs, labels = [r.probability for r in rows], [r.label for r in rows]
        assert _auc(probs, labels) >= 0.6
        assert abs(sum(probs) / len(probs) - sum(labels) / len(labels)) <= 0.05


def test_recommendations_are_catalog_products(spark, root):
    recs = models.run_product_recommendations(spark, root).collect()
    catalog = {p for (p,) in duck(root).execute("SELECT DISTINCT product_id FROM product_catalog").fetchall()}
    per_user = {}
    for r in recs:
        assert r.product_id in catalog
        per_user.setdefault(r.user_id, []).append((r.rank, r.product_id, r.score))
    assert per_user
    for items in per_user.values():
        assert sorted(i[0] for i in items) == list(range(1, len(items) + 1))
        assert len(items) <= 10 and len({i[1] for i in items}) == len(items)
        scores = [i[2] for i in sorted(items)]
        assert scores == sorted(scores, reverse=True)


def test_forecast_covers_two_weeks(spark, root):
    rows = models.run_daily_revenue_forecast(spark, root).collect()
    last = duck(root).execute("SELECT max(CAST(transaction_ts AS DATE)) FROM store_transactions").fetchall()[0][0]
    dates = sorted({r.forecast_date for r in rows})
    assert len(dates) == 14 and (dates[0] - last).days == 1
    cats = {r.category for r in rows}
    assert len(rows) == 14 * len(cats)


def test_forecast_back_test(spark, root):
    import datetime as dt
    from storepulse.sources.tables import Store
    t = Store(spark, root).transactions
    last = t.select(F.max(F.to_date("transaction_ts"))).first()[0]
    as_of = last - dt.timedelta(days=14)
    fc = models.daily_revenue_forecast(t, as_of=as_of)
    assert {r.forecast_date for r in fc.collect()} == {as_of + dt.timedelta(days=i) for i in range(1, 15)}
    actual = (t.where(F.col("revenue").isNotNull() & (F.to_date("transaction_ts") > F.lit(as_of)))
              .agg(F.sum("revenue")).first()[0])
    predicted = fc.agg(F.sum("forecast_revenue")).first()[0]
    assert abs(float(predicted) - float(actual)) <= 0.35 * float(actual)


def test_recommendations_beat_chance_on_later_purchases(spark, root):
    import datetime as dt
    from storepulse.plans.catalog import catalog_current
    from storepulse.sources.tables import Store
    s = Store(spark, root)
    cut = dt.datetime(2026, 6, 1)
    recs = models.product_recommendations(s.activity, s.transactions, s.catalog, before=cut)
    later = (s.transactions.where(F.col("transaction_ts") >= F.lit("2026-06-01").cast("timestamp_ntz"))
             .select("user_id", "product_id").distinct())
    hits = recs.join(later, ["user_id", "product_id"]).count()
    users = recs.select("user_id").distinct().join(later.select("user_id").distinct(), "user_id").count()
    n_products = catalog_current(s.catalog).count()
    bought_per_user = later.count() / max(later.select("user_id").distinct().count(), 1)
    chance = users * 10 * bought_per_user / n_products
    assert hits > 2 * chance
