"""Building small feed tables inside a test, written as Parquet like the real ones."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from shelfwise.sources.feed import FEED_SCHEMA, SLICE_SCHEMA

HEADER = (
    "Date,Store_ID,Region,Product_ID,Category,Price,Inventory_Level,Units_Sold,"
    "Units_Ordered,Demand_Forecast,Weather_Condition,Seasonality"
)
ARRIVAL = dt.datetime(2024, 1, 1, 6, 0, 0)


def _value(text: str, kind: str):
    if text == "NULL":
        return None
    if kind == "int":
        return int(text)
    if kind == "dec":
        return Decimal(text)
    return text


def feed_rows(csv: str, start: dt.datetime = ARRIVAL) -> list[tuple]:
    """Parse CSV lines (header optional, ``NULL`` for missing) into feed tuples.

    Each row gets an arrival time one minute after the previous one.
    """
    kinds = ["str", "str", "str", "str", "str", "dec", "int", "int", "int", "dec", "str", "str"]
    rows = []
    for i, line in enumerate(x for x in csv.strip().splitlines() if x.strip() and x.strip() != HEADER):
        parts = line.split(",")
        assert len(parts) == 12, line
        rows.append(tuple(_value(p, k) for p, k in zip(parts, kinds)) + (start + dt.timedelta(minutes=i),))
    return rows


def write_tables(spark, feed: list[tuple], increment: list[tuple] | None = None, slices: list[tuple] | None = None) -> str:
    """Write the given rows as a folder of feed tables and return the folder."""
    folder = tempfile.mkdtemp(prefix="feed-tables-", dir="/tmp")
    spark.createDataFrame(feed, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/inventory_forecasting.parquet")
    spark.createDataFrame(increment or [], FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/feed_increment.parquet")
    spark.createDataFrame(slices or [], SLICE_SCHEMA).coalesce(1).write.parquet(f"{folder}/report_slices.parquet")
    return folder
