"""Landed-file jobs on a small hand-built set of files full of edge cases.

All lines below are made up for the test: ties, orphans, repeated headers,
blank lines, CRLF endings, quoted commas and quotes, a colon in a category,
zero-padded ids, impossible times and unreadable revenue.
"""

from __future__ import annotations

import pytest

from storepulse.plans import landed
from tests import landed_rules as ref
from tests.compare import assert_same_rows, rows_of

FILES = {
    "landing/activity/dt=2024-01-01/a-0.csv": [
        "LogID,UserID,ActivityType,ProductID,ActivityTimestamp",
        "1,u1,Browse,1,2024-01-01 08:00:00",
        "2,u1,AddToCart,1,2024-01-01 08:05:00",
        "3,u1,Purchase,1,2024-01-01 09:00:00",
        "4,u2,Browse,1,2024-01-01 10:00:00",
        "LogID,UserID,ActivityType,ProductID,ActivityTimestamp",
        "5,u2,Browse,2,2024-01-01 10:01:00",
        "6,u3,Browse,5,2024-01-01 11:00:00",
        "7,u3,Browse,6,not-a-time",
        "8,u4",
        "garbage",
        "",
        "9, 007 ,browse,7,2024-01-02 24:00:00,,",
        "10,7,Browse,7,2024-01-02 23:59:59\r",
    ],
    "landing/activity/dt=2024-01-02/a-1.csv": [
        "11,u2,Browse,1,2024-01-02 08:00:00\r",
        "12,,Browse,1,2024-01-02 08:00:00\r",
        "13,u9,Browse,,2024-01-02 08:00:00\r",
    ],
    "landing/transactions/dt=2024-01-01/t-0.csv": [
        "TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp",
        "1,u1,Books,1,1,10.00,2024-01-01 09:00:00",
        "2,u2,Books,1,3,30.00,2024-01-02 09:30:00",
        "3,u2,Books,2,2,40.00,2024-01-02 17:00:00",
        "4,u3,Books,3,1,5.00,2024-01-03 17:10:00",
        "5,u3,Books,4,1,5.00,2024-02-30 09:00:00",
        "6,u1,Sports,5,1,8.00,2024-03-10 02:30:00",
        "7,u2,Sports,5,1,8.00,2024-03-11 02:00:00",
        "8,u2,Sports,9,1,99.00,2024-03-11 23:00:00",
        "9,u4,Sports,5,1,oops,2024-03-12 02:15:00",
        "10,u4,Sports",
        "11,u4,Toys,9,1,1.00,2024-03-13 12:00:00,extra",
        '12,u5,"Toys, Games",10,2,"1,234.50",2024-03-13 12:00:00',
        '13,u5,"Kitchen: Appliances",11,1,20.00,2024-03-13 13:00:00',
        "14,u5,Sports,12,1,nan,2024-03-13 14:00:00",
        "15,u5,Sports,12,1,-3.50,2024-03-13 14:00:00,,",
        "TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp",
        "16,u6,Books,2,1,40.00,2024-01-02 17:00:00\r",
        "17,u6,Books,,1,40.00,2024-01-02 17:00:00\r",
    ],
    "landing/catalog/dt=2024-01-01/c-0.csv": [
        "ProductID,ProductName,ProductCategory,Price",
        "1,Atlas,Books,10.00",
        '2,"Novel, signed",Books,20.00',
        "3,Comic,Books,5.00",
        "4,Diary,Books,5.00",
        "5,Ball,Sports,7.00",
        "5,Ball v2,Sports,8.00",
        "6,Kite,Toys,3.00",
        '11,"Blender ""Pro""",Kitchen: Appliances,N/A',
        "12,Cap,,4.00",
        "",
    ],
    "landing/catalog/dt=2024-01-02/c-1.csv": [
        "ProductID,ProductName,ProductCategory,Price",
        "9,Puzzle,Toys,2.50",
        "3,Comic deluxe,Books,6.00",
    ],
}


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return df, [{"file_name": f, "line_no": n, "line": t} for f, n, t in rows]


CASES = {
    "activity_ingest": (landed.activity_ingest, ref.activity_ingest),
    "transactions_ingest": (landed.transactions_ingest, ref.transactions_ingest),
    "catalog_ingest": (landed.catalog_ingest, ref.catalog_ingest),
    "ingest_issue_counts": (landed.ingest_issue_counts, ref.ingest_issue_counts),
    "engaged_users_job": (landed.engaged_users_job, ref.engaged_users_job),
    "engagement_levels_job": (landed.engagement_levels_job, ref.engagement_levels_job),
    "product_conversion_job": (lambda df: landed.product_conversion_job(df).result, ref.product_conversion_job),
    "category_conversion_job": (landed.category_conversion_job, ref.category_conversion_job),
    "category_peak_hour_job": (landed.category_peak_hour_job, ref.peak_hour_job),
    "category_hourly_purchases_job": (landed.category_hourly_purchases_job, ref.hourly_job),
    "category_top_products_job": (lambda df: landed.category_top_products_job(df).result, ref.top_products_job),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_fixture_matches_rules(landing, name):
    df, lines = landing
    build, expected = CASES[name]
    got = rows_of([r.asDict() for r in build(df).collect()], build(df).columns)
    want = expected(lines)
    assert_same_rows(got, rows_of([dict(enumerate(r)) for r in want], range(len(want[0]))) if want else [])


def test_fixture_spot_values(landing):
    df, _ = landing
    peak = {r.category: (r.peak_hour, r.purchases) for r in landed.category_peak_hour_job(df).collect()}
    assert peak["Books"] == (17, 4)
    assert peak["Sports"] == (2, 3)
    users = [tuple(r) for r in landed.engaged_users_job(df).collect()]
    assert users[:3] == [("u1", 3), ("u2", 3), ("u3", 2)]
    assert ("007", 1) in users and ("7", 1) in users
    conv = {r.product_id: r for r in landed.product_conversion_job(df).result.collect()}
    assert conv["1"].category == "Books" and conv["1"].sales == 2 and conv["1"].interactions == 6
    assert conv["6"].sales == 0 and conv["6"].conversion_rate == 0.0
    assert conv["12"].sales == 1 and str(conv["12"].total_revenue) == "-3.50"
    top = {(r.category, r.revenue_rank): r.product_id for r in landed.category_top_products_job(df).result.collect()}
    assert top[("Books", 1)] == "2" and top[("Books", 2)] == "1"
    assert ("", 1) not in top
