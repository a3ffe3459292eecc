"""Merges into keyed tables: stopped half-way, repeated and out of order."""

from __future__ import annotations

import pytest

from storepulse.operators import tables
from storepulse.operators.tables import merge_rows, read_merged
from storepulse.plans import merges


def _sales(spark, rows):
    return spark.createDataFrame(rows, "t bigint, p bigint, r string, ts string, at string").selectExpr(
        "t transaction_id", "p product_id", "cast(r as decimal(18,2)) revenue",
        "cast(ts as timestamp_ntz) transaction_ts", "cast(at as timestamp_ntz) ingested_at")


def test_newest_version_wins_and_repeats_add_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    new = spark.createDataFrame([(1, "b", 5, 0), (2, "c", 1, 0)], "k int, v string, n int, part int")
    old = spark.createDataFrame([(1, "a", 3, 0), (3, "d", 1, 1)], "k int, v string, n int, part int")
    for batch in (new, old, new, old):
        merge_rows(spark, batch, path, ["k"], "n", "part")
    table = spark.read.parquet(path)
    assert table.count() == 3
    assert {(r.k, r.v) for r in read_merged(table, ["k"], "n").collect()} == {(1, "b"), (2, "c"), (3, "d")}
    assert len(table.inputFiles()) <= 4


def test_merge_stopped_before_the_totals_is_completed_by_a_replay(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "r")
    one = _sales(spark, [(1, 7, "2.00", "2026-01-01 10:00:00", "2026-01-01 10:01:00")])
    two = _sales(spark, [(2, 7, "3.50", "2026-01-01 11:00:00", "2026-01-02 00:00:00"),
                         (3, 8, "1.00", "2026-01-02 11:00:00", "2026-01-02 12:00:00")])
    merges.merge_daily_revenue_batch(spark, one, path)
    real = tables.write_partitioned

    def stop(*args):
        raise RuntimeError("made-up stop after the ledger was written")

    monkeypatch.setattr(merges, "write_partitioned", stop)
    with pytest.raises(RuntimeError):
        merges.merge_daily_revenue_batch(spark, two, path)
    assert [r.sales for r in merges.read_daily_revenue(spark, path).collect()] == [1]
    monkeypatch.setattr(merges, "write_partitioned", real)
    for _ in range(2):
        merges.merge_daily_revenue_batch(spark, two, path)
    got = {(str(r.sale_date), r.product_id, r.sales, str(r.revenue))
           for r in merges.read_daily_revenue(spark, path).collect()}
    assert got == {("2026-01-01", 7, 2, "5.50"), ("2026-01-02", 8, 1, "1.00")}
