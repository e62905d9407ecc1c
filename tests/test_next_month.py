"""Monthly forecasts: held-out accuracy, totals that add up, and no look at the month to come."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators.next_month import  next_month_demand
from shelfwise.sources.feed import FEED_SCHEMA, history

from .tables import feed_rows

PAIR = ["Store_ID", "Product_ID"]


def test_feed_without_sales(spark, tmp_path):
    feed = spark.createDataFrame(feed_rows("2024-11-05,S1,North,P1,Toys,1.00,5,NULL,0,1.00,Sunny,Winter"), FEED_SCHEMA)
    with pytest.raises(ValueError):
        next_month_demand(feed, str(tmp_path / "model"))
