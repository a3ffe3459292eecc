"""Each analysis against its SQL statement of the same result, run in DuckDB."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from storepulse.functions.values import parse_money
from storepulse.plans import catalog, conversion, engagement, revenue, timeofday
from tests.compare import check_against_sql
from tests.conftest import duck

CASES = {
    "top_engaged_users": (engagement.run_top_engaged_users, engagement.TOP_ENGAGED_USERS_SQL),
    "top_engagement_levels": (engagement.run_top_engagement_levels, engagement.TOP_ENGAGEMENT_LEVELS_SQL),
    "user_engagement_by_type": (engagement.run_user_engagement_by_type, engagement.USER_ENGAGEMENT_BY_TYPE_SQL),
    "daily_active_users": (engagement.run_daily_active_users, engagement.DAILY_ACTIVE_USERS_SQL),
    "hourly_activity_profile": (engagement.run_hourly_activity_profile, engagement.HOURLY_ACTIVITY_PROFILE_SQL),
    "user_conversion": (engagement.run_user_conversion, engagement.USER_CONVERSION_SQL),
    "catalog_current": (catalog.run_catalog_current, catalog.CATALOG_CURRENT_SQL),
    "catalog_history": (catalog.run_catalog_history, catalog.CATALOG_HISTORY_SQL),
    "product_conversion": (conversion.run_product_conversion, conversion.PRODUCT_CONVERSION_SQL),
    "category_conversion": (conversion.run_category_conversion, conversion.CATEGORY_CONVERSION_SQL),
    "product_funnel": (conversion.run_product_funnel, conversion.PRODUCT_FUNNEL_SQL),
    "category_funnel": (conversion.run_category_funnel, conversion.CATEGORY_FUNNEL_SQL),
    "cart_abandonment": (conversion.run_cart_abandonment, conversion.CART_ABANDONMENT_SQL),
    "hourly_conversion": (conversion.run_hourly_conversion, conversion.HOURLY_CONVERSION_SQL),
    "category_hourly_purchases": (timeofday.run_category_hourly_purchases, timeofday.CATEGORY_HOURLY_PURCHASES_SQL),
    "category_peak_hour": (timeofday.run_category_peak_hour, timeofday.CATEGORY_PEAK_HOUR_SQL),
    "weekday_hour_purchases": (timeofday.run_weekday_hour_purchases, timeofday.WEEKDAY_HOUR_PURCHASES_SQL),
    "product_revenue": (revenue.run_product_revenue, revenue.PRODUCT_REVENUE_SQL),
    "category_top_products": (revenue.run_category_top_products, revenue.CATEGORY_TOP_PRODUCTS_SQL),
    "daily_category_revenue": (revenue.run_daily_category_revenue, revenue.DAILY_CATEGORY_REVENUE_SQL),
    "top_spenders": (revenue.run_top_spenders, revenue.TOP_SPENDERS_SQL),
    "category_revenue_share": (revenue.run_category_revenue_share, revenue.CATEGORY_REVENUE_SHARE_SQL),
    "monthly_category_top_products": (revenue.run_monthly_category_top_products,
                                      revenue.MONTHLY_CATEGORY_TOP_PRODUCTS_SQL),
    "product_unit_revenue": (revenue.run_product_unit_revenue, revenue.PRODUCT_UNIT_REVENUE_SQL),
    "product_returns": (revenue.run_product_returns, revenue.PRODUCT_RETURNS_SQL),
    "user_purchase_summary": (revenue.run_user_purchase_summary, revenue.USER_PURCHASE_SUMMARY_SQL),
    "monthly_repeat_buyers": (revenue.run_monthly_repeat_buyers, revenue.MONTHLY_REPEAT_BUYERS_SQL),
    "time_to_first_purchase": (revenue.run_time_to_first_purchase, revenue.TIME_TO_FIRST_PURCHASE_SQL),
}


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, scale, name):
    from tests.conftest import data_root
    root = data_root(scale)
    run, sql = CASES[name]
    check_against_sql(run(spark, root), duck(root), sql, rel=1e-9)


def test_money_reads_any_finite_number(spark):
    # Made up: numbers that landed files could hold.
    texts = ["12.345", "1e3", "99999999999999999999.00", "nan", "inf", "", "1,2", "-.5", "7."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money(F.col("t"))).collect()
    assert [None if r[0] is None else str(r[0]) for r in rows] == [
        "12.35", "1000.00", None, None, None, None, None, "-0.50", "7.00"]
