"""Sketches, smoothing and learned models against brute force and held-out data."""

from __future__ import annotations

import datetime as dt
import math
import re
import tempfile

import pandas as pd
import pytest

from shelfwise.operators import sketches
from shelfwise.sources.feed import history

SHAPE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def parse(text):
    if text is None or not SHAPE.match(text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def frame(folder):
    return pd.read_parquet(f"{folder}/inventory_forecasting.parquet")


def test_distinct_products_within_ten_percent(spark, folder, frame):
    got = {r[0]: r[1] for r in sketches.approx_distinct_products_per_store(history(spark, folder)).collect()}
    exact = frame.groupby("Store_ID", dropna=False)["Product_ID"].nunique()
    exact = {(None if (isinstance(k, float) and math.isnan(k)) else k): v for k, v in exact.items()}
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.1 * n, store


def test_stock_quantiles_within_rank_error(spark, folder, frame):
    out = sketches.approx_stock_quantiles(history(spark, folder)).collect()
    levels = frame.dropna(subset=["Inventory_Level"])
    for r in out:
        group = levels[levels["Category"].isna()] if r["Category"] is None else levels[levels["Category"] == r["Category"]]
        values = sorted(int(v) for v in group["Inventory_Level"])
        n = len(values)
        assert r["Snapshots"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["Median_Level"]), (0.9, r["P90_Level"])):
            target = math.ceil(q * n)
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - slack <= target <= last + slack, (r["Category"], q)


def test_top_products_cover_the_heavy_hitters(spark, folder, frame):
    got = {r[0]: r[1] for r in sketches.approx_top_products(history(spark, folder)).collect()}
    total = frame["Units_Sold"].sum()
    per_product = frame.dropna(subset=["Product_ID"]).groupby("Product_ID")["Units_Sold"].sum()
    for product, units in per_product.items():
        if units >= 0.01 * total:
            assert product in got
        if units < 0.005 * total:
            assert product not in got
        if product in got:
            assert abs(got[product] - units) <= 0.001 * total
