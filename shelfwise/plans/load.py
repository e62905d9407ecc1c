"""Load jobs: building the star schema from feed deliveries and maintaining it.

Every job writes Parquet folders under a location the caller passes and
returns a small DataFrame describing what it wrote, read back from the
written files so the figures are those of the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import STAR_CTES
from shelfwise.operators.quality import split_bad_rows
from shelfwise.operators.snapshots import upsert_latest_snapshots
from shelfwise.sources.feed import FACT_SCHEMA, FEED_SCHEMA, conform
from shelfwise.sources.keyed_model import denormalised, dimension_values, has_key, keyed_tables
from shelfwise.sources.model import TABLES, cluster_fact, inventory_fact, normalize, read_model, write_model


def row_counts(spark: SparkSession, folders: dict[str, str], label: str = "table_name") -> DataFrame:
    """One row per written folder: its name and its row count, computed by Spark."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_star_schema(feed: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Split a conformed feed into store, product, weather and fact tables under ``path``.

    Existing tables are never overwritten unless ``mode`` asks to append.
    A price or forecast beyond ``decimal(7,2)`` fails the job when the feed
    is conformed. Returns (table_name, row_count) per written table.
    """
    folders = write_model(normalize(feed), path, mode)
    return row_counts(feed.sparkSession, folders)


def append_delivery(increment: DataFrame, path: str) -> DataFrame:
    """Append a later delivery to a model at ``path``, as a repeated load does.

    The increment's fact rows are added as they are, and each dimension
    receives the increment's own distinct rows, so rows already present are
    repeated rather than merged. Earlier files are left untouched. Returns
    the fact table after the append.
    """
    write_model(normalize(increment), path, mode="append")
    return read_model(increment.sparkSession, path).fact


def write_clustered_fact(feed: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write the fact table clustered by product and return it read back."""
    cluster_fact(inventory_fact(feed), path, files)
    return conform(feed.sparkSession.read.parquet(path), FACT_SCHEMA)


def write_latest_snapshots(current: DataFrame, increment: DataFrame, path: str) -> DataFrame:
    """Merge ``increment`` into ``current`` (latest version per key) and write the result.

    The merge is idempotent: merging the same increment into the written
    table again yields the same rows. Returns the written table.
    """
    upsert_latest_snapshots(current, increment).write.mode("errorifexists").parquet(path)
    return conform(current.sparkSession.read.parquet(path), FEED_SCHEMA)


def quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Write rows the analytics cannot use to ``path/quarantine`` and the rest to ``path/clean``.

    Returns the quarantined rows, with their reasons, as written.
    """
    bad, clean = split_bad_rows(feed)
    bad.write.mode("errorifexists").parquet(f"{path}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{path}/clean")
    return feed.sparkSession.read.parquet(f"{path}/quarantine")


def load_keyed_model(feed: DataFrame, path: str) -> DataFrame:
    """Write the keyed tables of ``feed`` under ``path``, and rows without a usable key to ``path/quarantine``.

    Returns every fact with its dimensions, from the written tables.
    """
    feed.where(~has_key()).write.mode("errorifexists").parquet(f"{path}/quarantine")
    # Written once, so that the store, product and weather tables don't each read the feed.
    values = written(dimension_values(feed), f"{path}/values")
    return denormalised({name: written(table, f"{path}/{name}") for name, table in keyed_tables(feed, values).items()})


def written(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to the new folder ``path`` and return it read back."""
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_orders(plan: DataFrame, path: str) -> DataFrame:
    """Write orders to a folder for each supplier under ``path``; those without a known one go to ``ordered=false``."""
    foldered = plan.withColumn("ordered", F.col("Supplier_Code").isNotNull()).withColumn("supplier", F.col("Supplier_Code"))
    # Few files for each supplier; large suppliers are split over several tasks.
    foldered.hint("rebalance", "supplier").write.mode("errorifexists").partitionBy("ordered", "supplier").parquet(path)
    return plan.sparkSession.read.schema(plan.schema).parquet(path).select(*plan.columns)


def write_transfers(plan: DataFrame, path: str) -> DataFrame:
    """Write the transfers of ``plan`` to ``path/part=transfers`` and the units still to be ordered to ``path/part=orders``.

    Returns both, from the written tables.
    """
    plan.withColumn("part", F.when(F.col("From_Store_ID").isNull(), "orders").otherwise("transfers")).write.mode("errorifexists").partitionBy("part").parquet(path)
    return plan.sparkSession.read.schema(plan.schema).parquet(path).select(*plan.columns)


# Row counts of the four tables a load writes.
LOAD_STAR_SCHEMA_SQL = f"""{STAR_CTES}
SELECT 'store' AS table_name, COUNT(*)::BIGINT AS row_count FROM store
UNION ALL SELECT 'product', COUNT(*)::BIGINT FROM product
UNION ALL SELECT 'weather', COUNT(*)::BIGINT FROM weather
UNION ALL SELECT 'inventory_fact', COUNT(*)::BIGINT FROM fact"""

# The store table a load writes.
LOAD_STORE_DIM_SQL = f"""{STAR_CTES}
SELECT * FROM store"""

# The product table a load writes.
LOAD_PRODUCT_DIM_SQL = f"""{STAR_CTES}
SELECT * FROM product"""

# The weather table a load writes.
LOAD_WEATHER_DIM_SQL = f"""{STAR_CTES}
SELECT * FROM weather"""

# The fact table a load writes (also the clustered fact's rows).
LOAD_INVENTORY_FACT_SQL = f"""{STAR_CTES}
SELECT * FROM fact"""

# The fact table after the later delivery is appended.
APPEND_FEED_INCREMENT_SQL = """
SELECT Date, Store_ID, Product_ID, Inventory_Level, Units_Sold, Units_Ordered, Demand_Forecast
FROM inventory_forecasting
UNION ALL
SELECT Date, Store_ID, Product_ID, Inventory_Level, Units_Sold, Units_Ordered, Demand_Forecast
FROM feed_increment"""


__all__ = [
    "TABLES",
    "append_delivery",
    "load_star_schema",
    "quarantine",
    "write_clustered_fact",
    "write_latest_snapshots",
]
