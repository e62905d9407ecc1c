"""Hand-built feeds with expected values worked out by hand."""

from __future__ import annotations

import pytest

from shelfwise.operators import efficiency, movers
from shelfwise.sources.feed import history
from shelfwise.sources.model import normalize

from .tables import feed_rows, write_tables

CLEAN = """
2023-01-10,S1,North,P1,Toys,10.00,100,10,20,12.00,Snowy,Winter
2023-01-10,S1,North,P2,Food,2.50,30,30,40,35.00,Snowy,Winter
2023-01-10,S1,North,P3,Food,4.00,50,0,0,1.00,Snowy,Winter
2023-04-05,S1,North,P1,Toys,10.00,60,20,20,18.00,Sunny,Spring
2023-04-05,S1,North,P2,Food,2.50,15,0,10,5.00,Sunny,Spring
2023-01-10,S2,South,P1,Toys,10.00,45,15,10,15.00,Rainy,Winter
2024-01-10,S2,South,P1,Toys,10.00,5,15,30,20.00,Sunny,Winter
2023-04-05,S2,South,P2,Food,2.50,40,1,0,2.00,Rainy,Spring
2023-04-05,S2,South,P4,Toys,7.25,0,8,8,10.00,Rainy,Spring
"""

# One store code reported in two regions, one product at two prices, one store-day in two weathers.
FAN_OUT = """
2023-01-10,S1,North,P1,Toys,10.00,100,10,10,10.00,Snowy,Winter
2023-01-10,S1,South,P1,Toys,12.00,40,5,5,5.00,Sunny,Winter
"""

# One store, product and weather; dates clean, unpadded, junk and missing.
DIRTY_DATES = """
2023-01-05,S1,North,P1,Toys,1.00,5,10,0,1.00,Snowy,Winter
2023-1-5,S1,North,P1,Toys,1.00,5,20,0,1.00,Snowy,Winter
junk,S1,North,P1,Toys,1.00,5,30,0,1.00,Snowy,Winter
NULL,S1,North,P1,Toys,1.00,5,40,0,1.00,Snowy,Winter
"""


@pytest.fixture(scope="module")
def clean(spark):
    return normalize(history(spark, write_tables(spark, feed_rows(CLEAN))))


@pytest.fixture(scope="module")
def fan_out(spark):
    return normalize(history(spark, write_tables(spark, feed_rows(FAN_OUT))))


@pytest.fixture(scope="module")
def dirty(spark):
    return normalize(history(spark, write_tables(spark, feed_rows(DIRTY_DATES))))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def by_pair(df, value_cols):
    return {(r["Store_Region_ID"], r["Product_ID"]): tuple(r[c] for c in value_cols) for r in df.collect()}


def test_dimensions_and_fact(clean):
    assert clean.store.count() == 2
    assert clean.product.count() == 4
    assert clean.weather.count() == 5
    assert clean.fact.count() == 9


def test_turnover(clean):
    got = {r["Product_ID"]: r["Inventory_Turnover_Rate"] for r in efficiency.inventory_turnover(clean).collect()}
    assert got == {"P1": 1.14286, "P2": 1.09412, "P3": 0.0, "P4": None}


def test_best_and_worst_age(clean):
    best = [(r["Store_Region_ID"], r["Product_ID"]) for r in efficiency.best_inventory_age(clean).collect()]
    assert best == [("S2-South", "P4"), ("S1-North", "P2"), ("S2-South", "P1"), ("S1-North", "P1"), ("S2-South", "P2")]
    worst = [(r["Store_Region_ID"], r["Product_ID"]) for r in efficiency.worst_inventory_age(clean).collect()]
    assert worst == list(reversed(best))


def test_mover_counts(clean):
    assert rows(movers.mover_counts(clean)) == [("S1-North", 1, 0), ("S2-South", 1, 0)]


def test_performance_flags(clean):
    out = efficiency.performance_flags(clean).collect()
    assert {r["Avg_Threshold"] for r in out} == {1.0625}
    assert {r["Std_Dev"] for r in out} == {0.9814}
    flags = {(r["Store_Region_ID"], r["Product_ID"]): (r["Inventory_Age_Ratio"], r["Performance_Flag"]) for r in out}
    assert flags[("S1-North", "P1")] == (2.6667, "Inefficient - Overstocked & Slow")
    assert flags[("S2-South", "P4")] == (0.0, "Efficient - Fast-Moving")
    # One unit sold makes the ratio NULL here, which is Moderate.
    assert flags[("S2-South", "P2")] == (None, "Moderate")
    assert flags[("S1-North", "P3")] == (None, "Moderate")


def test_rank_ties(spark):
    sales = [70, 60, 50, 40, 30, 30, 10]
    csv = "\n".join(f"2023-01-10,S1,North,P{i},Toys,1.00,10,{u},0,1.00,Sunny,Winter" for i, u in enumerate(sales))
    m = normalize(history(spark, write_tables(spark, feed_rows(csv))))
    assert movers.fast_movers(m).count() == 6
    assert movers.slow_movers(m).count() == 5
    assert rows(movers.mover_counts(m)) == [("S1-North", 2, 2)]
    # Tiles of 2, 2, 1, 1 and 1 products.
    assert rows(movers.mover_counts(m, fast_max=2, slow_min=5)) == [("S1-North", 4, 1)]
    assert rows(movers.mover_counts(m, tiles=3, fast_max=1, slow_min=2)) == [("S1-North", 3, 4)]


def test_global_top_ten_tie_break(spark):
    csv = "\n".join(f"2023-01-10,S1,North,P{i:02d},Toys,1.00,10,5,0,1.00,Sunny,Winter" for i in range(1, 13))
    m = normalize(history(spark, write_tables(spark, feed_rows(csv))))
    expected = [f"P{i:02d}" for i in range(1, 11)]
    assert [r["Product_ID"] for r in efficiency.best_inventory_age(m).collect()] == expected
    assert [r["Product_ID"] for r in efficiency.worst_inventory_age(m).collect()] == expected
