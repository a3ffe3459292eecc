"""Erasing users, and reports without crawlers, against their SQL and on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.plans import crawlers, erasure
from storepulse.session import run_folder
from storepulse.sources.tables import ACTIVITY_SCHEMA, TRANSACTIONS_SCHEMA, Store
from tests.compare import check_against_sql
from tests.conftest import data_root, duck

LANDING_SCHEMA = "file_name string, line_no bigint, line string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", [
    (erasure.run_user_erasure_job, erasure.USER_ERASURE_SQL),
    (crawlers.run_crawler_free_reports_job, crawlers.CRAWLER_FREE_CONVERSION_SQL)], ids=["erasure", "crawlers"])
def test_equals_sql(spark, run, sql, scale):
    check_against_sql(run(spark, data_root(scale)), duck(data_root(scale)), sql)


def test_kept_lines_are_unchanged_and_in_order(spark, sf_mid):
    store, out = Store(spark, sf_mid), run_folder(spark, "test_erasure")
    users = erasure.users_with_returns(store.transactions)
    report = erasure.user_erasure_job(store.landing, store.activity, store.transactions, users, out)
    ids = {r.user_id for r in users.collect()}
    want = {}
    for r in erasure.lines_with_user(store.landing).orderBy("file_name", "line_no").collect():
        if r.user_id not in ids - {None}:
            want.setdefault(r.file_name, []).append(r.line)
    files = [r.source for r in report.where("source LIKE 'landing/%'").collect()]
    parts = spark.read.text(out + "/files", lineSep="\n").select("file_name", "value", F.col("_metadata.file_path").alias("part"),
                                                                   F.monotonically_increasing_id().alias("place")).collect()
    got = {}
    for r in sorted(parts, key=lambda r: (r.part, r.place)):
        got.setdefault(r.file_name, []).append(r.value)
    assert got == {f: want[f] for f in files if f in want}

    # With the rewritten files and tables in place of the old ones, a second run has nothing to erase.
    rewritten = (erasure.read_erased_files(spark, out + "/files").withColumn("line_no", F.lit(1).cast("bigint")))
    again = erasure.user_erasure_job(rewritten, spark.read.parquet(out + "/activity_log"),
                                     spark.read.parquet(out + "/store_transactions"), users, run_folder(spark, "test_erasure"))
    assert again.isEmpty()


def test_a_line_belongs_to_the_number_in_its_second_field(spark):
    # Made-up lines, some of them broken on purpose.
    text = ["LogID,UserID", "1,0012345,x", '2," 12345 "', "3,12345\r", "4,-12345", "5,12345a", "", "6", '"7,12345",8', "x,1234"]
    landing = spark.createDataFrame([(f"landing/{k}/dt=2026-01-01/a.csv", i, t) for k in ("activity", "catalog")
                                     for i, t in enumerate(text, 1)], LANDING_SCHEMA)
    nothing = [spark.createDataFrame([], s) for s in (ACTIVITY_SCHEMA, TRANSACTIONS_SCHEMA)]
    users = spark.createDataFrame([(12345,), (12345,), (None,)], "user_id bigint")
    report = erasure.user_erasure_job(landing, *nothing, users, run_folder(spark, "test_erasure"))
    assert [tuple(r) for r in report.collect()] == [("landing/activity/dt=2026-01-01/a.csv", 3, 7)]


def test_a_user_left_behind_is_an_error(spark, monkeypatch, sf_small):
    store = Store(spark, sf_small)
    monkeypatch.setattr(erasure, "write_landed_lines",
                        lambda lines, path, write=erasure.write_landed_lines: write(store.landing.where("file_name LIKE '%/activity/%'"), path))
    with pytest.raises(erasure.UsersRemain):
        erasure.user_erasure_job(store.landing, store.activity, store.transactions, store.activity.select("user_id"),
                                 run_folder(spark, "test_erasure"))


def test_a_busy_customer_is_no_crawler(spark):
    def actions(user, kind, n):
        return [(i, user, kind, 1, None, None) for i in range(n)]

    log = actions(1, "Browse", 400) + actions(2, " browse", 300) + actions(2, "Purchase", 100)
    log += [row for user in range(3, 103) for row in actions(user, "Browse", 3)]
    found = crawlers.crawler_accounts(spark.createDataFrame(log, ACTIVITY_SCHEMA))
    assert [r.user_id for r in found.collect()] == [1]
