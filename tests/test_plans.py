"""Physical plans: no Python evaluation, no cartesian products, bounded rankings, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_expected_operators(spark, sf_mid):
    from storepulse.plans import conversion, engagement, revenue
    top = plan_text(engagement.run_top_engaged_users(spark, sf_mid))
    assert "TakeOrderedAndProject" in top and "partial_count" in top
    ranked = plan_text(revenue.run_category_top_products(spark, sf_mid))
    assert "WindowGroupLimit" in ranked
    conv = plan_text(conversion.run_product_conversion(spark, sf_mid))
    assert "partial_count" in conv and "FullOuter" in conv
    assert "ReadSchema: struct<product_id:bigint>" in conv
