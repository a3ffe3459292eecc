"""Laws between analyses, and results that must not depend on session settings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storepulse.plans import conversion, engagement, landed, revenue, timeofday
from storepulse.sources.tables import Store


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("name", ["product_conversion", "category_top_products", "top_engagement_levels"])
def test_partition_count_does_not_matter(spark, sf_mid, name):
    run = {"product_conversion": conversion.run_product_conversion,
           "category_top_products": revenue.run_category_top_products,
           "top_engagement_levels": engagement.run_top_engagement_levels}[name]
    base = _rows(run(spark, sf_mid))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = _rows(run(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert other == base


def test_category_sums_equal_product_sums(spark, sf_mid):
    s = Store(spark, sf_mid)
    prod = conversion.product_conversion(s.activity, s.transactions).agg(
        F.sum("interactions"), F.sum("sales")).first()
    cat = conversion.category_conversion(s.activity, s.transactions, s.catalog).agg(
        F.sum("interactions"), F.sum("sales")).first()
    assert tuple(prod) == tuple(cat)
    counts = ["browses", "carts", "purchase_actions", "sales"]
    pf = conversion.product_funnel(s.activity, s.transactions).agg(*[F.sum(c) for c in counts]).first()
    cf = conversion.category_funnel(s.activity, s.transactions, s.catalog).agg(*[F.sum(c) for c in counts]).first()
    assert tuple(pf) == tuple(cf)


def test_peak_is_the_hourly_maximum_and_weekdays_sum_to_hours(spark, sf_mid):
    t = Store(spark, sf_mid).transactions
    hourly = timeofday.category_hourly_purchases(t)
    peaks = {r.category: r.purchases for r in timeofday.category_peak_hour(t).collect()}
    maxima = {r.category: r.m for r in hourly.groupBy("category").agg(F.max("purchases").alias("m")).collect()}
    assert peaks == maxima
    weekly = (timeofday.weekday_hour_purchases(t).groupBy("category", "hour_of_day")
              .agg(F.sum("purchases").alias("purchases")))
    assert _rows(weekly.select("category", "hour_of_day", "purchases")) == _rows(hourly)


def test_revenue_shares_sum_to_one_and_totals_agree(spark, sf_mid):
    s = Store(spark, sf_mid)
    shares = revenue.category_revenue_share(s.transactions).agg(F.sum("share")).first()[0]
    assert math.isclose(shares, 1.0, rel_tol=1e-9)
    conv_total = conversion.product_conversion(s.activity, s.transactions).agg(F.sum("total_revenue")).first()[0]
    rev_total = revenue.product_revenue(s.transactions).agg(F.sum("total_revenue")).first()[0]
    assert conv_total == rev_total
