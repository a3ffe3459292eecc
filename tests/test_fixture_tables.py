"""Every SQL-stated analysis on tiny hand-built tables full of edge cases.

The rows are made up for the test: tied counts and revenues, NULL users,
products, categories, times and revenue, exact copies, re-delivered log ids,
category spellings that differ in case and spaces, returns, a re-listed
product, a NULL price and products missing from the catalog.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storepulse.plans import customers, steps
from tests.compare import check_against_sql
from tests.conftest import duck
from tests.test_analyses import CASES


def T(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


ACTIVITY = [  # log_id, user_id, activity_type, product_id, activity_ts, ingested_at
    (1, 10, "Browse", 100, T(1, 8), T(1, 8)),
    (2, 10, " addtocart", 100, T(1, 8, 5), T(1, 8, 5)),
    (3, 10, "Purchase ", 100, T(1, 9), T(1, 9)),
    (4, 11, "Browse", 100, T(1, 10), T(1, 10)),
    (4, 11, "Browse", 100, T(1, 10), T(1, 10)),
    (4, 11, "Browse", 100, T(1, 10), T(3, 10)),
    (5, 11, "BROWSE", 101, T(2, 23, 59), T(2, 23, 59)),
    (6, 12, "Wishlist", 101, T(2, 1), T(4, 1)),
    (7, 12, None, None, None, T(2, 2)),
    (8, None, "Browse", 102, T(2, 3), T(2, 3)),
    (9, 13, "AddToCart", 101, T(5, 12), T(5, 12)),
    (10, 13, "Browse", 999, T(5, 13), T(5, 13)),
]
TRANSACTIONS = [  # transaction_id, user_id, category, product_id, quantity, revenue, transaction_ts, ingested_at
    (1, 10, "Books", 100, 1, D("10.00"), T(1, 9), T(1, 9)),
    (2, 11, "books ", 100, 3, D("30.00"), T(2, 9, 30), T(2, 9, 30)),
    (3, 11, "Books", 101, 2, D("40.00"), T(2, 17), T(2, 17)),
    (3, 11, "Books", 101, 2, D("40.00"), T(2, 17), T(2, 17)),
    (4, 12, "Sports", 102, 1, D("40.00"), T(3, 17, 10), T(3, 18)),
    (5, 12, "Sports", 102, -1, D("-40.00"), T(3, 17, 20), T(3, 20)),
    (6, 13, "Sports", 103, 1, None, T(4, 2), T(4, 2)),
    (7, 13, None, 103, 0, D("5.00"), T(4, 2), T(4, 2)),
    (8, None, "Toys", 999, 1, D("1.00"), None, T(5, 1)),
    (9, 14, "Toys", 104, None, D("7.50"), T(5, 23), T(6, 1)),
    (10, 10, "Sports", 102, 1, D("40.00"), T(5, 2), T(5, 2)),
    (11, 10, "Books", 103, 1, D("-1.00"), None, T(5, 3)),
]
CATALOG = [  # product_id, product_name, category, price, line_no
    (100, "Atlas", "Books", D("10.00"), 2),
    (101, "Novel, signed", "Books", D("20.00"), 3),
    (102, "Ball", "Sports", None, 4),
    (103, "Bat", "Sports ", D("9.00"), 5),
    (102, "Ball v2", "Sports", D("8.00"), 6),
    (104, "Kite", None, D("3.00"), 7),
    (105, "Drum", "Music", D("1.00"), 8),
    (105, "Drum", "Music", D("1.00"), 9),
]

SCHEMAS = {
    "activity_log": pa.schema([("log_id", pa.int64()), ("user_id", pa.int64()), ("activity_type", pa.string()),
                               ("product_id", pa.int64()), ("activity_ts", pa.timestamp("us")),
                               ("ingested_at", pa.timestamp("us"))]),
    "store_transactions": pa.schema([("transaction_id", pa.int64()), ("user_id", pa.int64()),
                                     ("category", pa.string()), ("product_id", pa.int64()),
                                     ("quantity", pa.int32()), ("revenue", pa.decimal128(18, 2)),
                                     ("transaction_ts", pa.timestamp("us")), ("ingested_at", pa.timestamp("us"))]),
    "product_catalog": pa.schema([("product_id", pa.int64()), ("product_name", pa.string()),
                                  ("category", pa.string()), ("price", pa.decimal128(18, 2)),
                                  ("line_no", pa.int64())]),
}


@pytest.fixture(scope="module")
def fixture_root():
    root = tempfile.mkdtemp(prefix="store-fixture-")
    for name, rows in (("activity_log", ACTIVITY), ("store_transactions", TRANSACTIONS),
                       ("product_catalog", CATALOG)):
        schema = SCHEMAS[name]
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    return root


ALL = {**CASES,
       "category_repeat_buyers": (customers.run_category_repeat_buyers, customers.CATEGORY_REPEAT_BUYERS_SQL),
       "product_affinity_by_category": (customers.run_product_affinity_by_category,
                                        customers.PRODUCT_AFFINITY_BY_CATEGORY_SQL),
       "agg_tagged_counts": (steps.run_agg_tagged_counts, steps.AGG_TAGGED_COUNTS_SQL),
       "join_catalog": (steps.run_join_catalog, steps.JOIN_CATALOG_SQL)}


@pytest.mark.parametrize("name", sorted(ALL))
def test_fixture_matches_sql(spark, fixture_root, name):
    run, sql = ALL[name]
    check_against_sql(run(spark, fixture_root), duck(fixture_root), sql)


def test_fixture_spot_values(spark, fixture_root):
    from storepulse.plans import conversion, engagement, revenue, timeofday
    users = [tuple(r) for r in engagement.run_top_engaged_users(spark, fixture_root).collect()]
    assert users[:2] == [(11, 4), (10, 3)]
    levels = [tuple(r) for r in engagement.run_top_engagement_levels(spark, fixture_root).collect()]
    assert levels == [(11, 4), (10, 3), (12, 2)]
    conv = {r.product_id: r for r in conversion.run_product_conversion(spark, fixture_root).collect()}
    assert conv[100].category == "books "
    assert conv[102].category == "Sports" and conv[102].sales == 3 and str(conv[102].total_revenue) == "40.00"
    assert conv[103].category == "Books" and conv[103].sales == 2
    assert conv[999].interactions == 1 and conv[999].sales == 1
    peak = {r.category: (r.peak_hour, r.purchases) for r in timeofday.run_category_peak_hour(spark, fixture_root).collect()}
    assert peak["Books"] == (17, 2) and peak["Sports"] == (2, 2)
    top = [(r.category, r.product_id, r.revenue_rank)
           for r in revenue.run_category_top_products(spark, fixture_root).collect()]
    assert sorted(top) == [("Books", 100, 2), ("Books", 101, 1), ("Sports", 102, 1), ("Sports ", 103, 1)]
