"""An account of every landed line: what each report does with it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import field
from storepulse.functions.values import is_number, parse_time
from storepulse.sources.landing import ACTIVITY_HEADER, TRANSACTIONS_HEADER, has_width, is_header, quoted_fields
from storepulse.sources.tables import Store

HEADERS = {"activity": ACTIVITY_HEADER, "transactions": TRANSACTIONS_HEADER}


@dataclass(frozen=True)
class LineRule:
    """Which lines a report can use: their file kind, width, key field and, if any, a test of another field."""
    report: str
    kind: str
    least: int
    most: int | None
    key: int
    readable: Callable[[Column], Column] | None = None

    def outcome(self, fields: Column) -> Column:
        """'header', 'width', 'value' or 'used', the first that fits."""
        key = field(fields, self.key)
        usable = F.coalesce(key != "", F.lit(False))
        if self.readable:
            usable &= self.readable(fields)
        return (F.when(is_header(fields, HEADERS[self.kind]), "header")
                .when(~has_width(fields, self.least, self.most), "width")
                .when(~usable, "value").otherwise("used"))


REPORTS = (
    LineRule("engagement", "activity", 2, None, 2),
    LineRule("interactions", "activity", 4, None, 4),
    LineRule("revenue", "transactions", 6, None, 4, lambda fields: is_number(field(fields, 6))),
    LineRule("time_of_day", "transactions", 7, 7, 3, lambda fields: parse_time(field(fields, 7)).isNotNull()),
)


def report_line_accounting(landing: DataFrame, rules: tuple[LineRule, ...] = REPORTS) -> DataFrame:
    """Lines per report and outcome; each line is split once for all reports of its file kind."""
    found = None
    for kind in sorted({rule.kind for rule in rules}):
        outcomes = F.array(*[F.struct(F.lit(rule.report).alias("report"), rule.outcome(F.col("fields")).alias("outcome"))
                             for rule in rules if rule.kind == kind])
        own = quoted_fields(landing, kind).select(F.explode(outcomes).alias("o")).select("o.*")
        found = own if found is None else found.unionByName(own)
    return found.groupBy("report", "outcome").agg(F.count(F.lit(1)).alias("n_lines"))


def run_report_line_accounting(spark: SparkSession, root: str) -> DataFrame:
    return report_line_accounting(Store(spark, root).landing)
