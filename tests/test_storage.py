"""Writing and reading the model: round trips, refusal to overwrite, appends, clustering."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfwise.plans import load
from shelfwise.sources.feed import FACT_SCHEMA, PRODUCT_SCHEMA, STORE_SCHEMA, WEATHER_SCHEMA, history, increment
from shelfwise.sources.model import normalize, read_model, write_model


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_write_and_read_back_keeps_rows_and_types(spark, small):
    m = normalize(history(spark, small))
    path = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/model"
    write_model(m, path)
    back = read_model(spark, path)
    assert back.store.schema == STORE_SCHEMA
    assert back.product.schema == PRODUCT_SCHEMA
    assert back.weather.schema == WEATHER_SCHEMA
    assert back.fact.schema == FACT_SCHEMA
    for name, df in m.tables().items():
        assert multiset(back.tables()[name]) == multiset(df), name


def test_load_refuses_to_overwrite_and_appends_when_asked(spark, small):
    feed = history(spark, small)
    path = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/model"
    counts = {r["table_name"]: r["row_count"] for r in load.load_star_schema(feed, path).collect()}
    assert counts["inventory_fact"] == feed.count()
    with pytest.raises(AnalysisException):
        load.load_star_schema(feed, path)
    again = {r["table_name"]: r["row_count"] for r in load.load_star_schema(feed, path, mode="append").collect()}
    assert again == {k: 2 * v for k, v in counts.items()}


def test_append_delivery_adds_every_increment_row(spark, small):
    path = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/model"
    load.load_star_schema(history(spark, small), path)
    before = read_model(spark, path)
    n_store, n_fact = before.store.count(), before.fact.count()
    fact = load.append_delivery(increment(spark, small), path)
    inc = normalize(increment(spark, small))
    assert fact.count() == n_fact + inc.fact.count()
    assert read_model(spark, path).store.count() == n_store + inc.store.count()


def test_clustered_fact_is_sorted_by_product_across_files(spark, small):
    path = tempfile.mkdtemp(prefix="clustered-", dir="/tmp") + "/fact"
    feed = history(spark, small)
    out = load.write_clustered_fact(feed, path, files=4)
    assert multiset(out) == multiset(normalize(feed).fact)
    ranges = []
    for f in sorted(glob.glob(f"{path}/part-*.parquet")):
        products = [p for p in pq.read_table(f, columns=["Product_ID"]).column(0).to_pylist()]
        if not products:
            continue
        non_null = [p for p in products if p is not None]
        assert non_null == sorted(non_null)
        ranges.append((min(non_null, default=None), max(non_null, default=None)))
    # Files cover ascending, non-overlapping product ranges (a product may span neighbours).
    bounds = [r for r in ranges if r[0] is not None]
    for (lo1, hi1), (lo2, hi2) in zip(bounds, bounds[1:]):
        assert hi1 <= lo2


def test_upsert_is_idempotent(spark, small):
    path = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    first = load.write_latest_snapshots(history(spark, small), increment(spark, small), f"{path}/a")
    second = load.write_latest_snapshots(first, increment(spark, small), f"{path}/b")
    assert multiset(first) == multiset(second)
    keys = first.select("Date", "Store_ID", "Product_ID")
    assert keys.count() == keys.distinct().count()


def test_quarantine_splits_every_row(spark, small):
    path = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    feed = history(spark, small)
    bad = load.quarantine(feed, path)
    clean = spark.read.parquet(f"{path}/clean")
    assert bad.count() + clean.count() == feed.count()
    assert all(r["reasons"] == sorted(r["reasons"]) and r["reasons"] for r in bad.collect())
