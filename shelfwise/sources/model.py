"""The star schema: splitting the flat feed into store, product, weather and fact tables.

Each dimension is the set of distinct rows of its columns in the feed, compared
exactly (case, spaces and NULLs matter). No key is forced unique: a store that
reported two regions has two store rows, and a product sold at two prices has
two product rows. Joins on the bare key therefore repeat facts, on purpose;
``key_violations`` reports where that happens.

The fact table is an unfiltered projection of the feed, repeats kept, so it is
never materialised just to be read back: the analytics read it straight from
the feed's files with column pruning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.feed import (
    FACT_SCHEMA,
    PRODUCT_SCHEMA,
    STORE_SCHEMA,
    WEATHER_SCHEMA,
    conform,
)

TABLES = ("store", "product", "weather", "inventory_fact")


@dataclass(frozen=True)
class StarModel:
    """The four tables every analytic reads. All are lazy DataFrames.

    ``pair_months`` holds the facts summed by ``operators.pairs.pair_months``,
    if a job has written these sums for its reports. Reports that need no more
    than sums then add them up and leave the facts unread. In the same way,
    ``pair_totals`` holds the model's ``operators.pairs.fact_sums`` by store
    and product, ``pair_states`` its ``operators.pairs.pair_day_state``, and
    ``store_days`` its ``operators.seasonality.store_day_totals``.
    """

    store: DataFrame
    product: DataFrame
    weather: DataFrame
    fact: DataFrame
    pair_months: DataFrame | None = None
    pair_totals: DataFrame | None = None
    pair_states: DataFrame | None = None
    store_days: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "store": self.store,
            "product": self.product,
            "weather": self.weather,
            "inventory_fact": self.fact,
        }


def store_dim(feed: DataFrame) -> DataFrame:
    """Distinct (Store_ID, Region) rows of the feed."""
    return feed.select(*STORE_SCHEMA.fieldNames()).distinct()


def product_dim(feed: DataFrame) -> DataFrame:
    """Distinct (Product_ID, Category, Price) rows of the feed."""
    return feed.select(*PRODUCT_SCHEMA.fieldNames()).distinct()


def weather_dim(feed: DataFrame) -> DataFrame:
    """Distinct (Date, Store_ID, Weather_Condition, Seasonality) rows; Date unparsed."""
    return feed.select(*WEATHER_SCHEMA.fieldNames()).distinct()


def inventory_fact(feed: DataFrame) -> DataFrame:
    """The seven snapshot columns of every feed row, repeats kept, nothing trimmed."""
    return feed.select(*FACT_SCHEMA.fieldNames())


def normalize(feed: DataFrame) -> StarModel:
    """Split a conformed feed into the star model."""
    return StarModel(
        store=store_dim(feed),
        product=product_dim(feed),
        weather=weather_dim(feed),
        fact=inventory_fact(feed),
    )


def write_model(model: StarModel, path: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the four tables as Parquet folders under ``path``.

    The default mode refuses to overwrite an existing model; ``mode="append"``
    adds rows to it the way a repeated ``INSERT ... SELECT`` does, so a second
    load of the same feed doubles the fact and repeats dimension rows.
    Returns the folder of each table.
    """
    if mode not in ("errorifexists", "error", "append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    written = {}
    for name, df in model.tables().items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(target)
        written[name] = target
    return written


def read_model(spark: SparkSession, path: str) -> StarModel:
    """Read a model written by ``write_model``.

    Read back from files, the dimensions carry real size statistics, so the
    planner broadcasts the small ones on its own and keeps large ones
    (weather grows with stores x days) on a shuffled join.
    """
    base = path.rstrip("/")
    return StarModel(
        store=conform(spark.read.parquet(f"{base}/store"), STORE_SCHEMA),
        product=conform(spark.read.parquet(f"{base}/product"), PRODUCT_SCHEMA),
        weather=conform(spark.read.parquet(f"{base}/weather"), WEATHER_SCHEMA),
        fact=conform(spark.read.parquet(f"{base}/inventory_fact"), FACT_SCHEMA),
    )


def cluster_fact(fact: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> str:
    """Write the fact table laid out by product: the file form of a product-first index.

    Rows are range-partitioned on (Product_ID, Store_ID, Date) and sorted in
    each file, so files cover ascending, contiguous product ranges and Parquet
    min/max statistics let a product filter skip most files. Adding Store_ID
    and Date to the range key splits a very popular product across several
    neighbouring files instead of one oversized one.
    """
    keys = ["Product_ID", "Store_ID", "Date"]
    spread = fact.repartitionByRange(files, *keys) if files else fact.repartitionByRange(*keys)
    spread.sortWithinPartitions(*keys).write.mode(mode).parquet(path)
    return path
