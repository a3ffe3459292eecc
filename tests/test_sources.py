"""Reading landed CSV files from disk, and the edge cases of the line rules."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storepulse.functions.text import split_plain, split_quoted
from storepulse.functions.values import activity_kind, parse_money, parse_time
from storepulse.plans import landed
from storepulse.sources.landing import read_landed_files

# Made-up landed files for this test: CRLF endings, a repeated header, a blank
# line, a quoted category with a comma and doubled quotes, bad values.
ACTIVITY = ("LogID,UserID,ActivityType,ProductID,ActivityTimestamp\r\n"
            "1,007,Browse,10,2026-01-01 08:00:00\r\n"
            "LogID,UserID,ActivityType,ProductID,ActivityTimestamp\r\n"
            "\r\n"
            "2,7, AddToCart ,10,2026-02-30 10:15:00\r\n"
            "3,7,Purchase,11\r\n")
TRANSACTIONS = ("TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp\n"
                '9,7,"Toys, Games",10,2,12.50,2026-01-02 24:00:00\n'
                '10,7,"Say ""hi""",11,1,oops,2026-01-02 10:00:00\n'
                "11,7,Books,12,1,3.00,2026-01-03 09:00:00,\n")


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_read_and_parse_landed_files(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    _write(root, "landing/activity/dt=2026-01-01/a.csv", ACTIVITY)
    _write(root, "landing/transactions/dt=2026-01-02/t.csv", TRANSACTIONS)
    _write(root, "landing/activity/dt=2026-01-03/empty.csv", "")
    _write(root, "landing/activity/dt=2026-01-03/header-only.csv",
           "LogID,UserID,ActivityType,ProductID,ActivityTimestamp\n")
    lines = read_landed_files(spark, root)
    assert lines.where(F.col("file_name").endswith("empty.csv")).count() == 0
    assert lines.where(F.col("file_name").endswith("header-only.csv")).count() == 1
    assert lines.where(F.col("file_name") == "landing/activity/dt=2026-01-01/a.csv").count() == 6
    act = {r.line_no: r for r in landed.activity_ingest(lines).collect()}
    assert sorted(act) == [2, 4, 5, 6]
    assert act[2].user_id == "007" and act[2].issue is None
    assert act[4].issue == "field_count"
    assert act[5].activity_type == "AddToCart" and act[5].issue == "bad_timestamp"
    assert act[6].issue == "field_count"
    txn = {r.line_no: r for r in landed.transactions_ingest(lines).collect()}
    assert txn[2].category == "Toys, Games" and txn[2].issue == "bad_timestamp"
    assert txn[3].category == 'Say "hi"' and txn[3].issue == "bad_revenue"
    assert txn[4].issue is None and str(txn[4].revenue) == "3.00"


def test_field_splitting(spark):
    df = spark.createDataFrame([("a,b,,",), (",a",), ("",), ('x,"y,z",""',)], "line string")
    got = [r.f for r in df.select(split_quoted(F.col("line")).alias("f")).collect()]
    assert got == [["a", "b"], ["", "a"], [], ["x", "y,z"]]
    got = [r.f for r in df.select(split_plain(F.col("line")).alias("f")).collect()]
    assert got == [["a", "b"], ["", "a"], [], ["x", '"y', 'z"', '""']]


def test_value_parsing(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00", "1.5"), ("2026-02-29 00:00:00", "nan"),
                                ("2026-01-01 1:00:00", "1,234.50"), ("2026-01-01 23:59:59", "-7")],
                               "t string, m string")
    rows = df.select(parse_time(F.col("t")).alias("t"), parse_money(F.col("m")).alias("m")).collect()
    assert [r.t is None for r in rows] == [False, True, True, False]
    assert rows[0].t.hour == 2
    assert [None if r.m is None else str(r.m) for r in rows] == ["1.50", None, None, "-7.00"]


def test_activity_kind(spark):
    df = spark.createDataFrame([(" browse",), ("AddToCart ",), ("PURCHASE",), ("Wishlist",), (None,)], "t string")
    assert [r.k for r in df.select(activity_kind(F.col("t")).alias("k")).collect()] == \
        ["Browse", "AddToCart", "Purchase", None, None]


def test_strict_ingest_refuses_flagged_lines(spark):
    import pytest
    from storepulse.session import run_folder
    from storepulse.sources.landing import parse_transactions
    root = tempfile.mkdtemp(prefix="landed-")
    _write(root, "landing/transactions/dt=2026-01-02/t.csv", TRANSACTIONS)
    lines = read_landed_files(spark, root)
    out = run_folder(spark, "strict_ingest")
    with pytest.raises(landed.IngestIssues, match="bad_revenue: 1"):
        landed.write_ingest(parse_transactions(lines), out + "/clean", out + "/quarantine",
                            landed.TRANSACTIONS_OUT, strict=True)
    landed.write_ingest(parse_transactions(lines), out + "/clean", out + "/quarantine", landed.TRANSACTIONS_OUT)
    assert spark.read.parquet(out + "/clean").count() == 1
    assert spark.read.parquet(out + "/quarantine").count() == 2
