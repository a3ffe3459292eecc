"""Journeys, baskets, daily facts and repairs against their SQL, and edge cases on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.plans import baskets, journeys, mart, repairs
from storepulse.session import run_folder
from storepulse.sources.tables import ACTIVITY_SCHEMA, TRANSACTIONS_SCHEMA, Store
from tests.compare import check_against_sql
from tests.conftest import data_root, duck

CASES = {
    "sale_last_touch": (journeys.run_sale_last_touch, journeys.SALE_LAST_TOUCH_SQL),
    "session_funnel": (journeys.run_session_funnel, journeys.SESSION_FUNNEL_SQL),
    "also_bought_products": (baskets.run_also_bought_products, baskets.ALSO_BOUGHT_PRODUCTS_SQL),
    "cohort_retention": (baskets.run_cohort_retention, baskets.COHORT_RETENTION_SQL),
    "daily_product_mart": (mart.run_daily_product_mart, mart.DAILY_PRODUCT_MART_SQL),
    "purchase_reconciliation": (mart.run_purchase_reconciliation, mart.PURCHASE_RECONCILIATION_SQL),
    "sales_category_repair_job": (repairs.run_sales_category_repair_job, repairs.SALES_CATEGORY_REPAIR_SQL),
    "daily_revenue_restatements": (repairs.run_daily_revenue_restatements, repairs.DAILY_REVENUE_RESTATEMENTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_sql(spark, name, scale):
    run, sql = CASES[name]
    check_against_sql(run(spark, data_root(scale)), duck(data_root(scale)), sql)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def actions(spark, *rows):
    """Actions given as (log_id, user_id, type, time), all on product 1."""
    return spark.createDataFrame([(i, u, k, 1, at(t), at(t)) for i, u, k, t in rows], ACTIVITY_SCHEMA)


def test_sessions_join_over_midnight(spark):
    found = journeys.sessions(actions(
        spark, (1, 1, "Browse", "2026-01-01 23:00"), (2, 1, "Browse", "2026-01-01 23:40"), (3, 1, " addtocart", "2026-01-02 00:10"),
        (4, 1, None, "2026-01-02 00:40"), (5, 1, "Purchase", "2026-01-02 01:10:01"), (6, 2, "Browse", "2026-01-02 00:00")))
    got = {(r.user_id, r.first_ts, r.last_ts, r.reached_cart, r.reached_purchase) for r in found.collect()}
    assert got == {
        (1, at("2026-01-01 23:00"), at("2026-01-01 23:00"), False, False),
        (1, at("2026-01-01 23:40"), at("2026-01-02 00:40"), True, False),
        (1, at("2026-01-02 01:10:01"), at("2026-01-02 01:10:01"), False, True),
        (2, at("2026-01-02 00:00"), at("2026-01-02 00:00"), False, False)}


def test_sessions_spread_over_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(journeys, "TASK_ROWS", 5_000)
    log = spark.range(20_000).selectExpr("id AS log_id", "id % 100 AS user_id", "'Browse' AS activity_type", "1L AS product_id",
                                         "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 6) AS activity_ts")
    found = journeys.sessions(log)
    assert found.rdd.getNumPartitions() == 5
    assert {(r.first_ts.minute, (r.last_ts - r.first_ts).total_seconds()) for r in found.collect()} == {
        (i // 10, 199 * 600.0) for i in range(100)}


def test_last_touch_of_an_earlier_day_and_of_the_same_moment(spark):
    log = actions(spark, (1, 1, "Browse", "2026-01-01 10:00"), (2, 1, "AddToCart", "2026-01-01 10:00"),
                  (3, 1, "Browse", "2026-01-05 12:00"), (4, 1, "Purchase", "2026-01-05 11:00"))
    sales = spark.createDataFrame([(i, 1, "x", 1, q, None, at(t), at(t)) for i, q, t in [
        (1, 1, "2026-01-04 10:00"), (2, None, "2026-01-05 12:00"), (3, 1, "2026-01-01 09:59"), (4, -1, "2026-01-04 10:00")]],
        TRANSACTIONS_SCHEMA)
    got = {tuple(r) for r in journeys.sale_last_touch(log, sales).collect()}
    assert got == {(1, 2, "AddToCart", 3 * 86400), (2, 3, "Browse", 0), (3, None, None, None)}


def test_facts_are_published_only_if_totals_agree(spark, monkeypatch):
    store = Store(spark, data_root("sf0.001"))
    whole = mart.product_events
    monkeypatch.setattr(mart, "product_events", lambda *tables: whole(*tables).where("record_id % 50 != 0"))
    out = run_folder(spark, "test_mart")
    with pytest.raises(mart.TotalsDiffer):
        mart.daily_product_mart(store.activity, store.transactions, store.catalog, out)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(out + "/facts")


def test_counterparts_that_differ_are_written(spark, sf_small):
    store, out = Store(spark, sf_small), run_folder(spark, "test_reconciliation")
    days = mart.purchase_reconciliation(store.activity, store.transactions, out)
    total = days.agg(F.sum("actions_without_sale"), F.sum("sales_without_action")).first()
    written = spark.read.parquet(out).agg(F.sum(F.expr("greatest(purchase_actions - sales, 0)")),
                                          F.sum(F.expr("greatest(sales - purchase_actions, 0)"))).first()
    assert tuple(total) == tuple(written)


def test_a_second_repair_changes_nothing(spark, sf_small):
    store = Store(spark, sf_small)
    once = repairs.repaired_sales(store.transactions, store.catalog).drop("repair")
    again = repairs.repaired_sales(once, store.catalog)
    assert again.where("repair in ('spelling', 'filled')").count() == 0 and again.count() == once.count()
