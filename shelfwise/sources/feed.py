"""Reading the raw daily feed and the saved report filters with their declared types.

The feed arrives as one flat row per store, product and day. Its columns keep
the types the star schema declares: codes and labels are strings, stock and
sales are integers, money and forecasts are ``decimal(7,2)``. ``Date`` stays a
string because the feed sends junk dates that must survive the load unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(7, 2)

# Declared column types of the four star-schema tables.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("Store_ID", T.StringType()),
        T.StructField("Region", T.StringType()),
    ]
)
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Price", MONEY),
    ]
)
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Store_ID", T.StringType()),
        T.StructField("Weather_Condition", T.StringType()),
        T.StructField("Seasonality", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Store_ID", T.StringType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Inventory_Level", T.IntegerType()),
        T.StructField("Units_Sold", T.IntegerType()),
        T.StructField("Units_Ordered", T.IntegerType()),
        T.StructField("Demand_Forecast", MONEY),
    ]
)

# The flat feed: every dimension and fact column, plus the arrival time.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Store_ID", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Price", MONEY),
        T.StructField("Inventory_Level", T.IntegerType()),
        T.StructField("Units_Sold", T.IntegerType()),
        T.StructField("Units_Ordered", T.IntegerType()),
        T.StructField("Demand_Forecast", MONEY),
        T.StructField("Weather_Condition", T.StringType()),
        T.StructField("Seasonality", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("slice_id", T.LongType()),
        T.StructField("slice_name", T.StringType()),
        T.StructField("store_ids", T.ArrayType(T.StringType())),
        T.StructField("product_ids", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("supplier_code", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("unit_cost", MONEY),
        T.StructField("lead_time_days", T.IntegerType()),
    ]
)

FEED_TABLE = "inventory_forecasting"
INCREMENT_TABLE = "feed_increment"
SLICES_TABLE = "report_slices"
TERMS_TABLE = "supply_terms"


def _strict_cast(c: Column, name: str, target: T.DataType) -> Column:
    """Cast that fails the job on a value the target type cannot hold.

    A price of 123456.70 does not fit ``decimal(7,2)``; silently turning it
    into NULL would understate revenue, so the row raises instead, whatever
    the session's ANSI setting.
    """
    converted = c.try_cast(target)
    bad = c.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"{name}: value does not fit {target.simpleString()}: "), c.cast("string"))
    return F.when(bad, F.raise_error(message)).otherwise(converted)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same names, declared types, declared order.

    Columns that already have the declared type pass through untouched, so a
    typed Parquet feed costs nothing here; columns of another type (CSV text,
    wider decimals) are cast strictly.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"feed is missing column {field.name!r}")
        c = F.col(field.name)
        # A renamed column would be another one to Spark, which then repeats work that several parts of a report share.
        if present[field.name] != field.dataType:
            if isinstance(field.dataType, T.StringType):
                c = c.cast(field.dataType).alias(field.name)
            else:
                c = _strict_cast(c, field.name, field.dataType).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def conform_feed(df: DataFrame) -> DataFrame:
    """Give a raw feed the declared column types and order (13 columns)."""
    return conform(df, FEED_SCHEMA)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a raw feed at ``path`` and conform it.

    ``fmt`` is ``parquet`` (the default), ``csv`` (with a header row) or
    ``table`` (``path`` is then a catalog table name).
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        # Read every column as text; conform() applies the declared types strictly.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "table":
        raw = spark.table(path)
    else:
        raise ValueError(f"unknown feed format {fmt!r}")
    return conform_feed(raw)


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """Scan the saved dashboard filters."""
    return conform(spark.read.parquet(path), SLICE_SCHEMA)


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a folder of feed tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed received so far, from a folder holding ``inventory_forecasting``."""
    return read_feed(spark, table_path(data_dir, FEED_TABLE))


def increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later delivery of the feed, from a folder holding ``feed_increment``."""
    return read_feed(spark, table_path(data_dir, INCREMENT_TABLE))


def slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved dashboard filters, from a folder holding ``report_slices``."""
    return read_slices(spark, table_path(data_dir, SLICES_TABLE))


def supply_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers, costs and lead times agreed for products, from a folder holding ``supply_terms``."""
    return conform(spark.read.parquet(table_path(data_dir, TERMS_TABLE)), TERMS_SCHEMA)
