"""Landed-file ingest and jobs against the line-by-line Python statements of their rules."""

from __future__ import annotations

import pytest

from storepulse.plans import landed
from storepulse.sources.tables import Store
from tests import landed_rules as ref
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(spark, request):
    from tests.conftest import data_root
    df = Store(spark, data_root(request.param)).landing
    return df, [r.asDict() for r in df.collect()]


def spark_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def py_rows(rows):
    return rows_of([dict(enumerate(r)) for r in rows], range(len(rows[0]) if rows else 0))


CASES = {
    "activity_ingest": (lambda df: landed.activity_ingest(df), ref.activity_ingest),
    "transactions_ingest": (lambda df: landed.transactions_ingest(df), ref.transactions_ingest),
    "catalog_ingest": (lambda df: landed.catalog_ingest(df), ref.catalog_ingest),
    "ingest_issue_counts": (lambda df: landed.ingest_issue_counts(df), ref.ingest_issue_counts),
    "engaged_users_job": (lambda df: landed.engaged_users_job(df), ref.engaged_users_job),
    "engagement_levels_job": (lambda df: landed.engagement_levels_job(df), ref.engagement_levels_job),
    "product_conversion_job": (lambda df: landed.product_conversion_job(df).result, ref.product_conversion_job),
    "category_conversion_job": (lambda df: landed.category_conversion_job(df), ref.category_conversion_job),
    "category_peak_hour_job": (lambda df: landed.category_peak_hour_job(df), ref.peak_hour_job),
    "category_hourly_purchases_job": (lambda df: landed.category_hourly_purchases_job(df), ref.hourly_job),
    "category_top_products_job": (lambda df: landed.category_top_products_job(df).result, ref.top_products_job),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_landed_matches_rules(landing, name):
    df, lines = landing
    build, expected = CASES[name]
    assert_same_rows(spark_rows(build(df)), py_rows(expected(lines)))


def test_skipped_line_counts(spark, landing):
    from storepulse.session import run_folder
    df, lines = landing
    conv = landed.product_conversion_job(df, run_folder(spark, "test_conversion_job"))
    assert conv.skipped.first()["unreadable_revenue"] == ref.unreadable_revenue_lines(lines)
    top = landed.category_top_products_job(df, run_folder(spark, "test_top_products_job"))
    assert top.skipped.first()["unparsable_lines"] == ref.unparsable_transaction_lines(lines)


def test_reports_are_written_in_order(spark, landing):
    from storepulse.session import run_folder
    df, lines = landing
    out = run_folder(spark, "test_engaged_users_job")
    result = landed.engaged_users_job(df, out)
    text = [r.value for r in spark.read.text(out).collect()]
    assert text == [f"{u}\t{n}" for u, n in ref.engaged_users_job(lines)]
    assert [tuple(r) for r in result.collect()] == ref.engaged_users_job(lines)
    out = run_folder(spark, "test_peak_hour_job")
    landed.category_peak_hour_job(df, out)
    text = [r.value for r in spark.read.text(out).collect()]
    want = sorted(ref.peak_hour_job(lines))
    assert text == [f"{c}\tMost Popular Hour: {h} with {n} purchases" for c, h, n in want]


def test_history_files_read_in_splits(spark, landing):
    from storepulse.session import run_folder
    df, lines = landing
    folder = run_folder(spark, "test_history")
    whole = {}
    for kind in ("activity", "transactions"):
        whole[kind] = sorted(ref.of_kind(lines, kind), key=lambda r: (r["file_name"], r["line_no"]))
        (df.where(df.file_name.startswith(f"landing/{kind}/")).repartition(1).sortWithinPartitions("file_name", "line_no")
         .select("line").write.text(f"{folder}/{kind}"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = landed.history_load(spark, folder + "/activity", folder + "/transactions", folder + "/out").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = []
    for kind, parse in (("activity", ref.activity_ingest), ("transactions", ref.transactions_ingest)):
        numbered = [{"file_name": f"landing/{kind}/", "line_no": n, "line": r["line"]} for n, r in enumerate(whole[kind], 1)]
        want += [(kind, row[1], row[-1], ref.strip_cr(numbered[row[1] - 1]["line"])) for row in parse(numbered) if row[-1]]
    assert sorted(map(tuple, got)) == sorted(want)
