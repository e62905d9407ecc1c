"""Revenue classes, margins, price changes, orders, the keyed load and the nightly update against worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import planning, pricing
from shelfwise.plans import load, runs
from shelfwise.session import run_folder
from shelfwise.sources.feed import FEED_SCHEMA, TERMS_SCHEMA
from shelfwise.sources.model import normalize

from .sqlcheck import duck
from .tables import feed_rows, write_tables


def _row(day: str, product: str, price: str, level: int | str, sold: int | str, store: str = "S1", region: str = "North") -> str:
    return f"{day},{store},{region},{product},Toys,{price},{level},{sold},0,4.00,Sunny,Winter"


def _feed(spark, *rows: str):
    return spark.createDataFrame(feed_rows("\n".join(rows)), FEED_SCHEMA)


def _terms(spark, *rows):
    return spark.createDataFrame(rows, TERMS_SCHEMA)


def test_revenue_classes(spark):
    """P1 earns 80 %, P2 and P3 7.5 % each, P4 5 %, P5 nothing and P6 gives money back."""
    sales = [("P1", 160), ("P2", 15), ("P3", 15), ("P4", 10), ("P5", "NULL"), ("P6", -5)]
    found = pricing.abc_classification(_feed(spark, *(_row("2023-01-01", p, "1.00", 1, n) for p, n in sales)))
    assert {r.Product_ID: (r.Revenue, r.Cumulative_Share_Pct, r.ABC_Class) for r in found.collect()} == {
        "P1": (160, 80.0, "A"),
        "P2": (15, 95.0, "B"),
        "P3": (15, 95.0, "B"),
        "P4": (10, 100.0, "C"),
        "P5": (None, None, "C"),
        "P6": (-5, None, "C"),
    }


def test_margin_return(spark):
    """The cost is unknown on the first day, then 4, then 6."""
    feed = _feed(spark, *(_row(f"2023-01-0{d}", "P1", "10.00", 5, d) for d in (1, 2, 3)))
    costs = [(1, "2.00", 2), (2, "4.00", 2), (3, "6.00", 3)]
    terms = _terms(spark, *((i, "P1", "V", dt.date(2023, 1, day), Decimal(cost), 1) for i, cost, day in costs))
    (row,) = pricing.gross_margin_return(feed, terms).collect()
    # Margin 2 * 6 + 3 * 4; stock cost (20 + 30) / 3 days.
    assert tuple(row) == ("Toys", dt.date(2023, 1, 1), 24, Decimal("16.67"), 1.44, 1)


def test_price_changes(spark):
    rows = [_row("2023-01-01", "P1", "5.00", 1, 100), _row("2023-01-10", "P1", "5.00", 1, 4), _row("2023-01-10", "P1", "3.00", 1, 2)]
    feed = _feed(spark, *rows, _row("2023-02-05", "P1", "4.00", 1, 6), _row("2023-03-30", "P1", "6.00", 1, 1))
    found = [tuple(r)[1:] for r in pricing.price_change_effect(feed).orderBy("Change_Date").collect()]
    # 1 January lies 35 days before the first change; nothing was sold in the 28 days before the second.
    assert found == [(dt.date(2023, 2, 5), 5, 4, 3.0, 6.0, 100.0), (dt.date(2023, 3, 30), 4, 6, None, 1.0, None)]


def test_orders(spark):
    """P1 needs 6 a day for 2 days of lead time and has 11; P2 has no terms; P3 has enough."""
    rows = [_row("2023-01-01", "P1", "1.00", 50, 5), _row("2023-01-02", "P1", "1.00", 11, 7)]
    feed = _feed(spark, *rows, _row("2023-01-01", "P2", "1.00", 0, 1), _row("2023-01-01", "P3", "1.00", 12, 4), _row("2023-01-01", "P4", "1.00", "NULL", 4))
    terms = _terms(spark, (1, "P1", " V1 ", dt.date(2022, 1, 1), Decimal("2.50"), 2))
    written = load.write_orders(planning.replenishment_plan(normalize(feed), terms), run_folder(spark, "orders"))
    assert {tuple(r) for r in written.collect()} == {("V1", "S1", "P1", 11, 2, 43, Decimal("107.50")), (None, "S1", "P2", 0, 3, 40, None)}


def test_keyed_load(spark):
    """The last value of each column holds, whatever the case and spaces of its key."""
    rows = [_row("2023-01-01", "p1 ", "5.00", 7, 1), _row("2023-1-1", " P1", "NULL", "NULL", 2, " s1"), _row("2023-02-30", "P1", "1.00", 1, 1)]
    folder = run_folder(spark, "keyed")
    (row,) = load.load_keyed_model(_feed(spark, *rows, _row("2023-01-01", " ", "1.00", 1, 1)), folder).collect()
    assert tuple(row)[:8] == (dt.date(2023, 1, 1), "S1", "NORTH", "P1", "TOYS", 5, 7, 2)
    assert spark.read.parquet(f"{folder}/quarantine").count() == 2


def test_nightly_update(spark):
    """The delivery corrects one sale; merged again, or empty, it changes nothing."""
    history = feed_rows("\n".join([_row("2023-01-01", "P1", "5.00", 7, 1), _row("2023-01-01", "P2", "5.00", 7, 1)]))
    delivery = feed_rows(_row("2023-01-01", "P2", "5.00", 7, 3), dt.datetime(2024, 2, 1))
    changed = {r.table_name: r.Rows_Changed for r in runs.nightly_dashboard_update(spark, write_tables(spark, history, delivery)).collect()}
    assert len(changed) == 8 and changed["sales_share"] == 1 and changed["stock_health"] == 0
    assert changed["drilldown"] == 5  # all but the line of P1
    for rows in ([], delivery):
        again = runs.nightly_dashboard_update(spark, write_tables(spark, [*history, *delivery], rows))
        assert again.where("Rows_Changed > 0 OR Rows_Before != Rows_After").isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_markdowns_match_sql(spark, data_root, dataset):
    """Responses are unrounded, so they may differ in the last digits."""
    folder = f"{data_root}/{dataset}"
    found = {(r[0], r[1]): tuple(r)[2:] for r in runs.markdown_plan(spark, folder).collect()}
    expected = {(r[0], r[1]): r[2:] for r in duck(folder).execute(pricing.MARKDOWN_PLAN_SQL).fetchall()}
    assert found.keys() == expected.keys() and found
    for key, row in expected.items():
        assert found[key][:2] + found[key][3:] == row[:2] + row[3:], key
        assert found[key][2] == pytest.approx(row[2])
