"""The building-block steps: SQL statements, invariants between steps, and sink round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.plans import conversion, revenue, steps, timeofday
from storepulse.sources.tables import Store
from tests import landed_rules as rules
from tests.compare import check_against_sql
from tests.conftest import duck

SQL_CASES = {
    "agg_user_counts": (steps.run_agg_user_counts, steps.AGG_USER_COUNTS_SQL),
    "agg_revenue_sum": (steps.run_agg_revenue_sum, steps.AGG_REVENUE_SUM_SQL),
    "agg_tagged_counts": (steps.run_agg_tagged_counts, steps.AGG_TAGGED_COUNTS_SQL),
    "rank_one_per_score": (steps.run_rank_one_per_score, steps.RANK_ONE_PER_SCORE_SQL),
    "join_catalog": (steps.run_join_catalog, steps.JOIN_CATALOG_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_step_matches_sql(spark, sf_mid, name):
    run, sql = SQL_CASES[name]
    check_against_sql(run(spark, sf_mid), duck(sf_mid), sql)


def test_tagged_union_counts_equal_the_join(spark, sf_mid):
    s = Store(spark, sf_mid)
    joined = conversion.product_conversion(s.activity, s.transactions).select("product_id", "interactions", "sales")
    tagged = steps.tagged_counts(steps.union_tagged(s.activity, s.transactions))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, tagged.collect()))


def test_sinks_round_trip(spark, sf_mid):
    s = Store(spark, sf_mid)
    top = {(r.category, r.product_name, r.total_revenue, r.price)
           for r in revenue.category_top_products(s.transactions, s.catalog).collect()}
    merged = {tuple(r) for r in steps.run_sink_merged_csv(spark, sf_mid).collect()}
    assert merged == top
    decoded = {(r.category, r.product_name, r.total_revenue, r.price)
               for r in steps.run_fn_json_record(spark, sf_mid).collect()}
    assert decoded == top
    parts = steps.run_sink_keyed_json(spark, sf_mid)
    files_per_category = (parts.select("file_name", F.regexp_extract("value", r"^([^\t]*)\t", 1).alias("k"))
                          .groupBy("k").agg(F.count_distinct("file_name").alias("n")).collect())
    assert all(r.n == 1 for r in files_per_category)
    report = steps.run_sink_text_report(spark, sf_mid).count()
    assert report == conversion.product_conversion(s.activity, s.transactions).count()


def test_ranked_parts_read_back(spark, sf_mid):
    from storepulse.plans import landed
    want = {(r.category, r.product_name, r.total_revenue, r.price)
            for r in landed.category_top_products_job(Store(spark, sf_mid).landing).result.collect()}
    got = {tuple(r) for r in steps.run_scan_ranked_parts(spark, sf_mid).collect()}
    assert got == want


def test_plain_dialect_splits_quoted_commas(spark):
    from storepulse.sources.landing import parse_transactions
    # Made-up landed line for this test: a quoted category holding a comma.
    lines = spark.createDataFrame(
        [("landing/transactions/x.csv", 2, '1,2,"Toys, Games",3,1,2.00,2026-01-01 10:00:00')],
        "file_name string, line_no long, line string")
    quoted = parse_transactions(lines).first()
    plain = parse_transactions(lines, dialect="plain").first()
    assert quoted.category == "Toys, Games" and quoted.issue is None
    assert plain.category == '"Toys' and plain.issue == "field_count"


def test_unbounded_report_is_ordered_across_part_files(spark, sf_mid):
    import glob
    import os

    from storepulse.session import run_folder
    from storepulse.sinks.reports import tab_line, write_text_report
    s = Store(spark, sf_mid)
    conv = conversion.product_conversion(s.activity, s.transactions)
    out = run_folder(spark, "ordered_report")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_text_report(conv.select(F.col("product_id").cast("string").alias("key"),
                                      tab_line(F.col("product_id"), F.col("sales")).alias("value")),
                          out, ["key"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(os.path.join(out.removeprefix("file:"), "part-*")))
    assert len(parts) > 1
    keys = []
    for part in parts:
        with open(part, encoding="utf-8") as f:
            keys += [line.split("\t")[0] for line in f.read().splitlines()]
    assert keys == sorted(keys) and len(keys) == conv.count()


def test_line_steps_equal_the_rules(spark, sf_mid):
    lines = [r.asDict() for r in Store(spark, sf_mid).landing.collect()]
    acts, txns = rules.of_kind(lines, "activity"), rules.of_kind(lines, "transactions")
    key = lambda r: (r["file_name"], r["line_no"])
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in steps.run_project_fields(spark, sf_mid).collect()}
    assert got == {key(r): tuple(rules.get(rules.quoted(r["line"]), i) for i in range(1, 5)) for r in acts}
    is_header = lambda r: rules.get(rules.quoted(r["line"]), 1) in ("LogID", "TransactionID")
    got = {(r.file_name, r.line_no) for r in steps.run_filter_header_rows(spark, sf_mid).collect()}
    assert got == {key(r) for r in acts + txns if not is_header(r)}
    for least, most in ((7, 7), (6, None), (2, 4)):
        got = {(r.file_name, r.line_no): r.fields for r in steps.run_filter_field_count(spark, sf_mid, least, most).collect()}
        fields = {key(r): rules.quoted(r["line"]) for r in txns if not is_header(r)}
        assert got == {k: fs for k, fs in fields.items() if least <= len(fs) <= (most or 99)}
    got = {(r.file_name, r.line_no) for r in steps.run_filter_parsable(spark, sf_mid).collect()}
    assert got == {r[:2] for r in rules.transactions_ingest(lines) if r[7] is not None and r[8] is not None}


def test_sorted_products_and_report_lines(spark, sf_small):
    s = Store(spark, sf_small)
    products = sorted(conversion.product_conversion(s.activity, s.transactions).collect(), key=lambda r: str(r.product_id))
    assert steps.run_sort_by_key(spark, sf_small).collect() == products
    got = steps.run_fn_report_line(spark, sf_small).groupBy("report").agg(F.sort_array(F.collect_list("line"))).collect()
    got = dict(map(tuple, got))
    assert got["conversion"] == sorted(
        f"{r.product_id}\t{r.category or ''}, ConversionRate: {r.conversion_rate}, CumulativeRevenue: {r.total_revenue}" for r in products)
    users = s.activity.where("user_id is not null").groupBy("user_id").count().collect()
    assert got["engagement"] == sorted(f"{r.user_id}\t{r['count']}" for r in users)
    peaks = timeofday.category_peak_hour(s.transactions).collect()
    assert got["time_of_day"] == sorted(
        f"{r.category}\tMost Popular Hour: {r.peak_hour} with {r.purchases} purchases" for r in peaks)
