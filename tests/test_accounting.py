"""The account of landed lines against the rules in plain Python, and the scorecard on small CSV files."""

from __future__ import annotations

from collections import Counter

import pytest

from storepulse.plans import accounting, scorecard
from storepulse.session import run_folder
from storepulse.sources.tables import Store
from tests import landed_rules as rules
from tests.conftest import data_root

WIDTHS = {"engagement": ("activity", 2, 99, 2), "interactions": ("activity", 4, 99, 4),
          "revenue": ("transactions", 6, 99, 4), "time_of_day": ("transactions", 7, 7, 3)}


def outcome(report: str, line: str) -> str:
    _, least, most, key = WIDTHS[report]
    fields = rules.quoted(line)
    if fields and fields[0] in ("LogID", "TransactionID"):
        return "header"
    if not least <= len(fields) <= most:
        return "width"
    good = fields[key - 1] != ""
    if report == "revenue":
        good &= rules.exact(fields[5]) is not None
    if report == "time_of_day":
        good &= rules.parse_time(fields[6]) is not None
    return "used" if good else "value"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_has_one_outcome_per_report(spark, scale):
    landing = Store(spark, data_root(scale)).landing
    lines = [r.asDict() for r in landing.collect()]
    want = Counter((report, outcome(report, r["line"])) for report, (kind, *_) in WIDTHS.items()
                   for r in rules.of_kind(lines, kind))
    got = {(r.report, r.outcome): r.n_lines for r in accounting.report_line_accounting(landing).collect()}
    assert got == want


def test_scorecard_of_small_files(spark):
    # Invented files; a re-listed product, a comma in a category, a return and an unreadable revenue.
    folder = run_folder(spark, "test_scorecard")
    files = {
        "a.csv": ["LogID,UserID,ActivityType,ProductID,ActivityTimestamp", "1,1,Browse,10,2026-01-01 08:00:00",
                  "2,1,Browse,10,", "3,1,Browse,99,2026-01-01 08:00:00"],
        "t.csv": ["TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp",
                  "1,1,x,10,1,5.00,2026-01-01 09:00:00", "2,1,x,11,1,7.50,2026-01-01 10:00:00",
                  "3,1,x,11,-1,-7.50,2026-01-01 10:30:00", "4,1,x,10,1,oops,2026-01-01 09:10:00"],
        "c.csv": ["ProductID,ProductName,ProductCategory,Price", "10,Old,Garden,1.00", '11,"Yo ""yo""","Toys, Games",2.00',
                  '10,New,"Toys, Games ",1.50', "12,Rake,Garden,9.00", "13,Odd,,1.00"]}
    for name, lines in files.items():
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{folder}/{name}")
    got = scorecard.category_scorecard_job(spark, folder + "/a.csv", folder + "/t.csv", folder + "/c.csv", folder + "/out")
    rows = {tuple(str(v) for v in r) for r in got.collect()}
    assert rows == {("Toys, Games", "2", "3", "1.5", "5.00", "9", "10"), ("Garden", "0", "0", "0.0", "0.00", "None", "None")}
    text = [r.value for r in spark.read.text(folder + "/out").collect()]
    assert text[0].startswith("category,interactions") and text[2].startswith('"Toys, Games",2,3,1.5')
