"""The nightly job taken night by night, stopped and run again, against the one-off jobs over all files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse import cli
from storepulse.plans import landed, nightly
from storepulse.session import run_folder
from storepulse.sources.tables import Store
from tests.conftest import data_root


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_every_night_equals_the_job_over_all_files_so_far(spark, sf_mid, monkeypatch):
    landing = Store(spark, sf_mid).landing
    state = run_folder(spark, "test_nightly")
    nights = sorted(r.night for r in nightly.landed_nights(landing).select("night").distinct().collect())
    until = {night: landing.join(nightly.landed_nights(landing).where(F.col("night") <= night), "file_name", "left_semi")
             for night in (nights[3], nights[7], nights[-1])}
    nightly.nightly_reports_job(until[nights[3]], state)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(nightly, "write_current_reports", stop)
        with pytest.raises(RuntimeError):
            nightly.nightly_reports_job(until[nights[7]], state)
    nightly.nightly_reports_job(until[nights[7]], state)
    got = nightly.nightly_reports_job(landing, state)

    columns = ["category", "revenue_rank", "product_id", "product_name", "total_revenue", "price"]
    for night, lines in until.items():
        assert rows(got.where(F.col("night") == night), *columns) == rows(landed.landed_top_products(lines), *columns)
    once = nightly.nightly_reports_job(landing, run_folder(spark, "test_nightly"))
    assert rows(got) == rows(once)
    assert rows(nightly.nightly_reports_job(landing, state)) == rows(once)

    reports = nightly.current_run(spark, state)
    for name, job in (("engaged_users", landed.engaged_users_job(landing)),
                      ("product_conversion", landed.product_conversion_job(landing).result),
                      ("category_peak_hour", landed.category_peak_hour_job(landing))):
        assert rows(spark.read.parquet(f"{reports}/{name}"), *job.columns) == rows(job)


def test_late_catalog_file_changes_its_own_and_later_nights(spark):
    def lines(kind, day, *text):
        return [(f"landing/{kind}/dt={day}/a.csv", i, t) for i, t in enumerate(text, 1)]

    first = (lines("transactions", "2026-01-01", "1,7,x,5,1,2.50,2026-01-01 10:00:00")
             + lines("transactions", "2026-01-03", "2,7,x,5,1,1.00,2026-01-03 10:00:00")
             + lines("transactions", "2026-02-30", "3,7,x,5,1,9.00,2026-01-03 10:00:00"))
    late = lines("catalog", "2026-01-02", "ProductID,ProductName,ProductCategory,Price", "5,Pan,Kitchen,3")
    schema, state = "file_name string, line_no bigint, line string", run_folder(spark, "test_nightly_late")
    assert nightly.nightly_reports_job(spark.createDataFrame([], schema), state).isEmpty()
    assert nightly.nightly_reports_job(spark.createDataFrame(first, schema), state).isEmpty()
    got = nightly.nightly_reports_job(spark.createDataFrame(first + late, schema), state)
    assert [(str(r.night), str(r.total_revenue)) for r in got.orderBy("night").collect()] == [
        ("2026-01-02", "2.50"), ("2026-01-03", "3.50")]


def test_odd_files(spark):
    landing = Store(spark, data_root("odd")).landing
    got = nightly.nightly_reports_job(landing, run_folder(spark, "test_nightly_odd"))
    last = got.where(F.col("night") == got.select(F.max("night")).scalar())
    columns = ["category", "product_id", "total_revenue"]
    assert rows(last, *columns) == rows(landed.landed_top_products(landing), *columns)


def test_only_new_files_are_read(spark, tmp_path):
    def land(kind, day, *text):
        folder = tmp_path / "landing" / kind / f"dt={day}"
        folder.mkdir(parents=True)
        (folder / "a.csv").write_text("\n".join(text) + "\n", encoding="utf-8")
        return folder / "a.csv"

    def totals():
        cli.run(spark, ["nightly_reports_job", "--landed", str(tmp_path), "--out", state])
        report = nightly.read_top_products(spark, nightly.current_run(spark, state)).orderBy("night")
        return [(str(r.night), r.product_name, str(r.total_revenue)) for r in report.collect()]

    state = run_folder(spark, "test_nightly_files")
    land("catalog", "2026-01-01", "ProductID,ProductName,ProductCategory,Price", "5,Pan,Kitchen,3")
    first = land("transactions", "2026-01-01", "1,7,x,5,1,2.50,2026-01-01 10:00:00")
    assert totals() == [("2026-01-01", "Pan", "2.50")]
    first.write_text("unreadable by now\n", encoding="utf-8")
    land("transactions", "2026-01-02", "2,7,x,5,1,1.00,2026-01-02 10:00:00")
    assert totals() == totals() == [("2026-01-01", "Pan", "2.50"), ("2026-01-02", "Pan", "3.50")]
