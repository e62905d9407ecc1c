"""Edge cases: empty input, NULLs, label collisions, exact rounding, overflow."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfwise.functions import exact_ratio, feed_date
from shelfwise.operators import movers
from shelfwise.plans import report
from shelfwise.sources.feed import FEED_SCHEMA, history, read_feed
from shelfwise.sources.model import normalize

from .tables import HEADER, feed_rows, write_tables


def model_of(spark, csv):
    return normalize(history(spark, write_tables(spark, feed_rows(csv))))


def test_every_report_on_an_empty_feed(spark):
    m = normalize(history(spark, write_tables(spark, [])))
    for name, run in {**report.INVENTORY_REPORTS, **report.DASHBOARD_TABLES}.items():
        out = run(m)
        got = out.collect()
        if name == "kpi_summary":
            assert [tuple(r) for r in got] == [(None, None, 0)]
        elif name == "drilldown":
            # The grand total row of an empty rollup.
            assert [tuple(r) for r in got] == [(0, None, None, None, None, None)]
        else:
            assert got == [], name


def test_exact_ratio_signs_and_halves(spark):
    df = spark.createDataFrame(
        [(1, 8), (-1, 8), (5, 0), (None, 3), (2, 3), (-2, 3), (1, 200), (-1, 200)], "a long, b long"
    )
    got = [r[0] for r in df.select(exact_ratio("a", "b", 2)).collect()]
    assert got == [0.13, -0.13, None, None, 0.67, -0.67, 0.01, -0.01]


def test_feed_date_shapes(spark):
    cases = {
        "2023-04-05": dt.date(2023, 4, 5),
        "2023-4-5": dt.date(2023, 4, 5),
        " 2023-04-05": None,
        "2023-04-05 ": None,
        "2023-02-30": None,
        "0000-00-00": None,
        "31/12/2023": None,
        "2024-13-01": None,
        "2023-004-05": None,
        "N/A": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "Date string")
    got = {r[0]: r[1] for r in df.select("Date", feed_date("Date")).collect()}
    assert got == cases


def test_exact_repeat_counts_twice_but_leaves_dimensions(spark):
    row = "2023-01-10,S1,North,P1,Toys,1.00,10,4,0,1.00,Sunny,Winter"
    once = model_of(spark, row)
    twice = model_of(spark, row + "\n" + row)
    assert twice.store.count() == once.store.count() == 1
    assert twice.weather.count() == once.weather.count() == 1
    assert movers.fast_movers(twice).collect()[0]["Total_Sales"] == 8


def test_price_overflow_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    # A made-up CSV delivery whose price does not fit decimal(7,2).
    with open(f"{folder}/feed.csv", "w") as f:
        f.write(HEADER + ",received_at\n")
        f.write("2023-01-10,S1,North,P1,Toys,123456.70,10,4,0,1.00,Sunny,Winter,2024-01-01 06:00:00\n")
    feed = read_feed(spark, f"{folder}/feed.csv", fmt="csv")
    with pytest.raises(PySparkException):
        feed.collect()


def test_csv_feed_is_typed(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    with open(f"{folder}/feed.csv", "w") as f:
        f.write(HEADER + ",received_at\n")
        f.write("2023-01-10,S1,North,P1,Toys,12.50,10,4,0,1.00,Sunny,Winter,2024-01-01 06:00:00\n")
    feed = read_feed(spark, f"{folder}/feed.csv", fmt="csv")
    assert feed.schema == FEED_SCHEMA
    assert feed.select(F.col("Price").cast("string")).first()[0] == "12.50"


SHARED_LABELS = """
2023-01-10,A-B,C,P9,Toys,1.00,30,3,0,2.00,Sunny,Winter
2023-01-11,A-B,C,P9,Toys,1.00,0,3,0,2.00,Sunny,Winter
2023-01-11,A,B-C,P9,Toys,1.00,50,5,0,9.00,Sunny,Winter
2023-01-12,A,B-C,P9,Toys,1.00,4,1,0,9.00,Sunny,Winter
2023-01-12,A,B-C,P9,Toys,1.00,7,1,0,9.00,Sunny,Winter
2023-01-10,S1,NULL,P1,Toys,1.00,10,1,0,1.00,Sunny,Winter
2023-01-10,S2,NULL,P1,Toys,1.00,20,2,0,1.00,Sunny,Winter
2023-01-11,S2,NULL,P1,Toys,1.00,5,2,0,1.00,Sunny,Winter
2023-01-10,S3,East,P1,Toys,1.00,1,9,0,1.00,Sunny,Winter
"""
