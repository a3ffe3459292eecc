"""Customer views: repeat buyers against SQL, RFM scores against their definition."""

from __future__ import annotations

from storepulse.plans import customers
from tests.compare import check_against_sql
from tests.conftest import duck


def test_category_repeat_buyers(spark, sf_mid):
    check_against_sql(customers.run_category_repeat_buyers(spark, sf_mid), duck(sf_mid),
                      customers.CATEGORY_REPEAT_BUYERS_SQL)


def test_rfm_scores(spark, sf_mid):
    rows = customers.run_rfm_scores(spark, sf_mid).collect()
    con = duck(sf_mid)
    exact = {u: (d, n, float(m)) for u, d, n, m in con.execute("""
        SELECT user_id, date_diff('day', max(transaction_ts)::DATE,
                                  (SELECT max(transaction_ts)::DATE FROM store_transactions)),
               count(*), coalesce(sum(revenue), 0)
        FROM store_transactions WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1""").fetchall()}
    assert {r.user_id for r in rows} == set(exact)
    for r in rows:
        assert (r.recency_days, r.frequency, float(r.monetary)) == exact[r.user_id]
        assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))
    # Scores never decrease as the measure improves.
    for attr, score, better in (("frequency", "f_score", 1), ("monetary", "m_score", 1),
                                ("recency_days", "r_score", -1)):
        ordered = sorted(rows, key=lambda r: better * float(getattr(r, attr)))
        scores = [getattr(r, score) for r in ordered]
        assert scores == sorted(scores)
    assert {r.r_score for r in rows} == {1, 2, 3, 4, 5}


def test_product_affinity_by_category(spark, sf_mid):
    check_against_sql(customers.run_product_affinity_by_category(spark, sf_mid), duck(sf_mid),
                      customers.PRODUCT_AFFINITY_BY_CATEGORY_SQL)
