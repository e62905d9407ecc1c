"""Physical plans: everything stays in the JVM, no pairing of whole tables, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shelfwise.plans import report, runs

REPORTS = sorted(
    set(report.INVENTORY_REPORTS)
    | set(report.DASHBOARD_TABLES)
    | {
        "latest_stock",
        "stockouts",
        "overstock",
        "reorder_alerts",
        "stock_to_sales",
        "sell_through",
        "days_sales_in_inventory",
        "weeks_on_hand",
        "backorder_rate",
        "stock_movement",
        "regional_trends",
        "weekly_sales_stock_trend",
        "slice_sales",
        "key_violations",
        "repeated_snapshots",
        "upsert_latest_snapshots",
        "current_reorder_alerts",
        "forecast_error_by_category",
        "store_scorecard",
        "approx_distinct_products_per_store",
        "approx_stock_quantiles",
        "approx_top_products",
        "smoothed_daily_demand",
    }
)

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_side_and_join_safe(spark, data_root, name):
    text = plan_text(getattr(runs, name)(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in text, node


@pytest.mark.parametrize(
    "name, columns",
    [
        ("fast_movers", {"Store_ID", "Product_ID", "Units_Sold", "Region"}),
        ("inventory_turnover", {"Product_ID", "Units_Sold", "Inventory_Level"}),
        ("sales_by_weather", {"Store_ID", "Date", "Units_Sold", "Weather_Condition", "Seasonality"}),
        ("store_daily_sales", {"Store_ID", "Date", "Units_Sold"}),
    ],
)
def test_scans_read_only_needed_columns(spark, data_root, name, columns):
    text = plan_text(getattr(runs, name)(spark, f"{data_root}/sf0.001"))
    read = set()
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        read |= {field.split(":")[0] for field in schema.split(",")}
    assert read == columns


def test_top_k_per_store_is_cut_before_the_shuffle(spark, data_root):
    text = plan_text(runs.fast_movers(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_scalar_statistics_are_computed_once(spark, data_root):
    df = runs.performance_flags(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "ReusedExchange" in plan_text(df)
