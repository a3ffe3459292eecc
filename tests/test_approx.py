"""Approximate queries against exact answers computed in DuckDB, within their error bounds."""

from __future__ import annotations

import math

import pytest

from storepulse.plans import approx
from tests.conftest import duck

SCALES = ["sf0.01", "sf0.1"]

_KIND = "lower(trim(activity_type, ' \t\n\r'))"


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    from tests.conftest import data_root
    return data_root(request.param)


def _within(est, exact, rel, small_abs=1):
    if exact < 100:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= math.ceil(rel * exact)


def test_distinct_users_per_product(spark, scale):
    got = {r.product_id: r.users for r in approx.run_approx_distinct_users_per_product(spark, scale).collect()}
    exact = dict(duck(scale).execute(
        "SELECT product_id, count(DISTINCT user_id) FROM activity_log "
        "WHERE product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(_within(got[p], exact[p], 0.10) for p in exact)
    good = sum(_within(got[p], exact[p], 0.05) for p in exact)
    assert good >= 0.95 * len(exact)


def test_daily_active_users(spark, scale):
    got = {r.activity_date: r.active_users for r in approx.run_approx_daily_active_users(spark, scale).collect()}
    exact = dict(duck(scale).execute(
        "SELECT CAST(activity_ts AS DATE), count(DISTINCT user_id) FROM activity_log "
        "WHERE activity_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d], 0.05) for d in exact)


def test_revenue_quantiles(spark, scale):
    con = duck(scale)
    rows = approx.run_approx_revenue_quantiles(spark, scale).collect()
    counts = dict(con.execute("SELECT category, count(*) FROM store_transactions "
                              "WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY 1").fetchall())
    assert {r.category for r in rows} == set(counts)
    for r in rows:
        assert r.n_rows == counts[r.category]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            le, lt = con.execute(
                "SELECT count(*) FILTER (WHERE revenue <= ?), count(*) FILTER (WHERE revenue < ?) "
                "FROM store_transactions WHERE category = ? AND revenue IS NOT NULL",
                [v, v, r.category]).fetchall()[0]
            n = r.n_rows
            assert le >= (q - 0.01) * n and lt <= (q + 0.01) * n, (r.category, q, v)


def test_top_viewed_products(spark, scale):
    con = duck(scale)
    exact = dict(con.execute(
        f"SELECT product_id, count(*) FROM activity_log WHERE product_id IS NOT NULL "
        f"AND {_KIND} = 'browse' GROUP BY 1").fetchall())
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[19] if len(ranked) >= 20 else 0
    got = {r.product_id: r.browses for r in approx.run_approx_top_viewed_products(spark, scale).collect()}
    assert len(got) <= 20
    for p, b in got.items():
        assert abs(b - exact[p]) <= 0.001 * n
        assert exact[p] >= twentieth - 0.002 * n
    for p, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert p in got


def test_category_hourly_peak(spark, scale):
    con = duck(scale)
    hourly = con.execute(
        "SELECT category, hour(transaction_ts), count(*) FROM store_transactions "
        "WHERE category IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2").fetchall()
    per_cat = {}
    for c, h, n in hourly:
        per_cat.setdefault(c, {})[h] = n
    got = {r.category: r.peak_hour for r in approx.run_approx_category_hourly_peak(spark, scale).collect()}
    for c, hours in per_cat.items():
        if sum(hours.values()) >= 1000:
            assert c in got
            assert hours.get(got[c], 0) >= 0.9 * max(hours.values()), (c, got[c], hours)
