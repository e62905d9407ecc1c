"""Feeds that are large or split into many files, and rows that only those have."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

from shelfwise.operators import efficiency
from shelfwise.plans import report, runs
from shelfwise.sources.feed import FEED_SCHEMA, history
from shelfwise.sources.model import normalize

from .tables import feed_rows, write_tables

SALES = """
2023-01-10,S1,North,P1,Toys,10.00,50,-2,0,1.00,Sunny,Winter
2023-01-10,S1,North,P2,Toys,10.00,50,5,0,1.00,Sunny,Winter
2023-01-10,S1,North,P3,Toys,10.00,50,1,0,1.00,Sunny,Winter
2023-01-11,S1,North,P1,Toys,10.00,50,0,0,1.00,Sunny,Winter
"""


def test_streams_read_one_file_or_many(spark):
    rows = feed_rows(SALES)
    whole = write_tables(spark, rows)
    split = tempfile.mkdtemp(prefix="feed-tables-", dir="/tmp")
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(3).write.parquet(f"{split}/inventory_forecasting.parquet")
    single = tempfile.mkdtemp(prefix="feed-tables-", dir="/tmp")
    part = spark.read.parquet(f"{whole}/inventory_forecasting.parquet").inputFiles()[0]
    shutil.copy(part.removeprefix("file://"), f"{single}/inventory_forecasting.parquet")
    for folder in (split, single):
        assert runs.stream_feed_to_fact(spark, folder).count() == 4
        assert runs.stream_sales_by_weather(spark, folder).first()[1] == 4


def test_stream_goes_on_where_it_stopped(spark):
    folder, root = write_tables(spark, feed_rows(SALES)), tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    assert runs.stream_feed_to_fact(spark, folder, root).count() == 4
    spark.createDataFrame(feed_rows(SALES)[:1], FEED_SCHEMA).write.mode("append").parquet(f"{folder}/inventory_forecasting.parquet")
    assert runs.stream_feed_to_fact(spark, folder, root).count() == 5


def test_refresh_replaces_the_one_before(spark):
    folder, root = write_tables(spark, feed_rows(SALES)), tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    runs.dashboard_refresh(spark, folder, root)
    first = report.current_dashboard_folder(spark, root)
    runs.dashboard_refresh(spark, folder, root)
    assert report.current_dashboard_folder(spark, root) != first


def test_negative_sales_count_in_performance_flags(spark):
    """P1 sold -2 with 50 in stock (ratio -25), P2 sold 5 (ratio 10), P3 sold 1 (no ratio)."""
    flags = efficiency.performance_flags(normalize(history(spark, write_tables(spark, feed_rows(SALES)))))
    found = {r.Product_ID: r for r in flags.collect()}
    assert {p: r.Inventory_Age_Ratio for p, r in found.items()} == {"P1": -25.0, "P2": 10.0, "P3": None}
    assert {(r.Avg_Threshold, r.Std_Dev) for r in found.values()} == {(-7.5, 17.5)}
