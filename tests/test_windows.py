"""Event-time windows of streams that hold rows dated in the future."""

from __future__ import annotations

from storepulse.sources.tables import ACTIVITY_SCHEMA, TRANSACTIONS_SCHEMA
from storepulse.streaming import jobs


def _arrive(spark, folder, schema, rows):
    """Append rows given as SQL values by column name; other columns are null."""
    for row in rows:
        (spark.createDataFrame([], schema)
         .unionByName(spark.range(1).selectExpr(*(f"{v} AS {k}" for k, v in row.items())), allowMissingColumns=True)
         .coalesce(1).write.mode("append").parquet(folder))


def test_a_future_date_closes_no_day_early(spark, tmp_path):
    def row(user, event, arrival):
        return {"user_id": f"{user}L", "activity_ts": f"timestamp_ntz'{event}'", "ingested_at": f"timestamp_ntz'{arrival}'"}

    arrivals = [[row(1, "2026-01-01 10:00:00", "2026-01-01 10:00:05"), row(9, "2026-03-01 00:00:00", "2026-01-01 11:00:00")],
                [row(2, "2026-01-01 12:00:00", "2026-01-01 12:00:00")],
                [row(1, "2026-01-02 09:00:00", "2026-01-02 09:00:00"), row(2, "2026-01-01 20:00:00", "2026-01-02 10:00:00")],
                [row(3, "2026-01-05 09:00:00", "2026-01-05 09:00:00")], [row(3, "2026-01-05 10:00:00", "2026-01-05 10:00:00")]]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in arrivals:
        _arrive(spark, source, ACTIVITY_SCHEMA, rows)
        jobs.daily_active_users(jobs.read_arrivals(spark, source, ACTIVITY_SCHEMA), out, str(tmp_path / "state"))
    got = {str(r.activity_date): r.active_users for r in spark.read.parquet(out).collect()}
    assert got == {"2026-01-01": 2, "2026-01-02": 1}


def test_a_future_date_closes_no_hour_early(spark, tmp_path):
    def row(category, event, arrival):
        return {"category": f"'{category}'", "transaction_ts": f"timestamp_ntz'{event}'",
                "ingested_at": f"timestamp_ntz'{arrival}'"}

    arrivals = [[row("Toys", "2026-01-01 10:10:00", "2026-01-01 10:10:00"), row("Toys", "2026-02-01 00:00:00", "2026-01-01 10:11:00")],
                [row("Toys", "2026-01-01 10:20:00", "2026-01-01 11:30:00"), row("Books", "2026-01-01 11:20:00", "2026-01-01 11:30:00")],
                [row("Toys", "2026-01-01 15:00:00", "2026-01-01 15:00:00")], [row("Toys", "2026-01-01 15:01:00", "2026-01-01 15:01:00")]]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in arrivals:
        _arrive(spark, source, TRANSACTIONS_SCHEMA, rows)
        jobs.category_hourly_windows(jobs.read_arrivals(spark, source, TRANSACTIONS_SCHEMA), out, str(tmp_path / "state"))
    got = {(r.category, str(r.window_start)): r.purchases for r in spark.read.parquet(out).collect()}
    assert got == {("Toys", "2026-01-01 10:00:00"): 2, ("Books", "2026-01-01 11:00:00"): 1}
