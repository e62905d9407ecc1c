"""Reserve stock, dead stock, lost sales, suppliers and forecast bias against worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import planning
from shelfwise.plans import runs
from shelfwise.sources.feed import TERMS_SCHEMA, history
from shelfwise.sources.model import normalize

from .sqlcheck import duck
from .tables import feed_rows, write_tables


def _row(day: int, product: str, level: int | str, sold: int | str) -> str:
    return f"2023-01-{day:02d},S1,North,{product},Toys,10.00,{level},{sold},0,4.00,Sunny,Winter"


@pytest.fixture(scope="module")
def tables(spark):
    """P1 sells 2 and 4; P2 sells once, then rests for seven days; P3 runs out for two days."""
    rows = [_row(1, "P1", 9, 2), _row(2, "P1", 9, 4), _row(1, "P2", 5, 1), *(_row(d, "P2", 5, 0) for d in range(2, 9))]
    rows += [_row(1, "P3", 10, 3), _row(2, "P3", 10, 4), _row(3, "P3", 0, 1), _row(4, "P3", -1, 9), _row(5, "P3", "NULL", 99)]
    model = normalize(history(spark, write_tables(spark, feed_rows("\n".join(rows)))))
    day = dt.date(2022, 1, 1)
    terms = [
        (1, "P1", "V1", day, Decimal("2.00"), 9),
        (2, "P1", "V1 ", day, Decimal("2.50"), 4),
        (3, "P1", "V2", dt.date(2024, 1, 1), Decimal("9.00"), 1),
        (4, "P2", "V1", day, Decimal("1.50"), None),
        (5, None, "V1", day, Decimal("1.50"), 2),
    ]
    return model, spark.createDataFrame(terms, TERMS_SCHEMA)


def test_safety_stock(tables):
    found = {r.Product_ID: r for r in planning.safety_stock(*tables).collect()}
    assert found["P1"][2:] == pytest.approx((3.0, 4, 3.29, 15.29, 9.0))
    assert found["P2"].Lead_Time_Days == found["P3"].Lead_Time_Days == 3


def test_dead_stock(tables):
    assert [tuple(r) for r in planning.dead_stock(*tables).collect()] == [("S1-North", "P2", 5, dt.date(2023, 1, 1), Decimal("7.50"))]
    assert planning.dead_stock(*tables, quiet_days=8).isEmpty()


def test_lost_sales(tables):
    """P3 sells 3.5 a day with stock; it lost 2.5 on the day it sold 1, and nothing on the day it sold 9."""
    assert [tuple(r) for r in planning.stockout_lost_sales(tables[0]).collect()] == [("S1-North", "P3", 2, 3.5, 2.5)]


def test_suppliers(tables):
    found = {r.Supplier_Code: (r.Products, r.Pairs) for r in planning.supplier_performance(*tables).collect()}
    assert found == {"V1": (2, 2), None: (1, 1)}


def test_supplier_flags(spark):
    """V1 has eight pairs of age 1 and one of age 100, V2 one of age 1: only the old one is inefficient."""
    rows = [_row(1, f"P{i}", 10, 10) for i in range(9)] + [_row(1, "P9", 1000, 10)]
    model = normalize(history(spark, write_tables(spark, feed_rows("\n".join(rows)))))
    day = dt.date(2022, 1, 1)
    terms = spark.createDataFrame([(i, f"P{i}", "V2" if i == 0 else "V1", day, None, None) for i in range(10)], TERMS_SCHEMA)
    found = {r.Supplier_Code: tuple(r)[2:] for r in planning.supplier_performance(model, terms).collect()}
    assert found == {"V1": (9, 1, 0, 8, 12.0), "V2": (1, 0, 0, 1, 1.0)}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_supplier_flags_cover_all_pairs(spark, data_root, dataset):
    found = runs.supplier_performance(spark, f"{data_root}/{dataset}").collect()
    assert all(r.Pairs == r.Inefficient_Pairs + r.Efficient_Pairs + r.Moderate_Pairs for r in found)
    assert sum(r.Inefficient_Pairs for r in found) > 0
    assert sum(r.Pairs for r in found) == runs.performance_flags(spark, f"{data_root}/{dataset}").count()


def test_forecast_bias(tables):
    """Fifteen forecasts of 4 against 123 units sold."""
    (row,) = planning.forecast_bias_by_store(tables[0]).collect()
    assert tuple(row) == ("S1", dt.date(2023, 1, 1), 15, -4.2, 9.1333)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_safety_stock_matches_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    found = {(r[0], r[1]): tuple(r)[2:] for r in runs.safety_stock(spark, folder).collect()}
    expected = {(r[0], r[1]): r[2:] for r in duck(folder).execute(planning.SAFETY_STOCK_SQL).fetchall()}
    assert found.keys() == expected.keys() and found
    assert all(found[k] == pytest.approx(expected[k], abs=1e-6) for k in found)
