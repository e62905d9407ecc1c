"""Feed audits: keys that multiply joins, rows the analytics cannot use, re-sent snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import feed_date
from shelfwise.functions.sqltext import STAR_CTES, parsed, same
from shelfwise.sources.feed import FEED_SCHEMA
from shelfwise.sources.model import StarModel

# Reasons a feed row is set aside, as written to the quarantine table.
BAD_DATE = "bad_date"
MISSING_STORE = "missing_store"
MISSING_PRODUCT = "missing_product"
NEGATIVE_STOCK = "negative_stock"
NEGATIVE_SALES = "negative_sales"


def key_violations(model: StarModel) -> DataFrame:
    """Dimension keys with more than one row: each one repeats facts in joins.

    Store is keyed by Store_ID, product by Product_ID and weather by
    (Date, Store_ID); NULL is a key value of its own.
    """
    text = "string"
    store = model.store.groupBy("Store_ID").agg(F.count(F.lit(1)).alias("Dimension_Rows")).select(
        F.lit("store").alias("Dimension"),
        F.lit(None).cast(text).alias("Date"),
        "Store_ID",
        F.lit(None).cast(text).alias("Product_ID"),
        "Dimension_Rows",
    )
    product = model.product.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("Dimension_Rows")).select(
        F.lit("product").alias("Dimension"),
        F.lit(None).cast(text).alias("Date"),
        F.lit(None).cast(text).alias("Store_ID"),
        "Product_ID",
        "Dimension_Rows",
    )
    weather = model.weather.groupBy("Date", "Store_ID").agg(F.count(F.lit(1)).alias("Dimension_Rows")).select(
        F.lit("weather").alias("Dimension"),
        "Date",
        "Store_ID",
        F.lit(None).cast(text).alias("Product_ID"),
        "Dimension_Rows",
    )
    return store.unionByName(product).unionByName(weather).where(F.col("Dimension_Rows") > 1)


def _reasons() -> F.Column:
    checks = [
        (feed_date("Date").isNull(), BAD_DATE),
        (F.col("Store_ID").isNull(), MISSING_STORE),
        (F.col("Product_ID").isNull(), MISSING_PRODUCT),
        (F.col("Inventory_Level") < 0, NEGATIVE_STOCK),
        (F.col("Units_Sold") < 0, NEGATIVE_SALES),
    ]
    tagged = F.array(*[F.when(test, F.lit(reason)) for test, reason in checks])
    return F.array_sort(F.filter(tagged, lambda r: r.isNotNull()))


def split_bad_rows(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (quarantined, clean).

    A row is quarantined when its date does not parse, its store or product
    is missing, or its stock or sales are negative. Quarantined rows keep
    their key, arrival time and the sorted list of reasons; clean rows keep
    every feed column.
    """
    tagged = feed.withColumn("reasons", _reasons())
    bad = tagged.where(F.size("reasons") > 0).select("Date", "Store_ID", "Product_ID", "received_at", "reasons")
    clean = tagged.where(F.size("reasons") == 0).select(*FEED_SCHEMA.fieldNames())
    return bad, clean


def repeated_snapshots(feed: DataFrame) -> DataFrame:
    """Snapshots (Date, Store_ID, Product_ID as sent) received more than once.

    ``n_versions`` counts distinct contents among the copies, so 1 means
    exact re-sends and more means corrections. Contents are compared only where
    a key has several rows, which few have.
    """
    key = ["Date", "Store_ID", "Product_ID"]
    content = F.struct(*[c for c in FEED_SCHEMA.fieldNames() if c != "received_at"])
    return (
        feed.withColumn("key_rows", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        .where("key_rows > 1")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(content).alias("n_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


# Dimension keys with more than one row.
KEY_VIOLATIONS_SQL = f"""{STAR_CTES}
SELECT 'store' AS Dimension, NULL::VARCHAR AS Date, Store_ID, NULL::VARCHAR AS Product_ID,
       COUNT(*)::BIGINT AS Dimension_Rows
FROM store GROUP BY Store_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'product', NULL::VARCHAR, NULL::VARCHAR, Product_ID, COUNT(*)::BIGINT
FROM product GROUP BY Product_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'weather', Date, Store_ID, NULL::VARCHAR, COUNT(*)::BIGINT
FROM weather GROUP BY Date, Store_ID HAVING COUNT(*) > 1"""

# Feed rows set aside, with the sorted list of reasons.
QUARANTINE_BAD_ROWS_SQL = f"""
WITH tagged AS (
    SELECT Date, Store_ID, Product_ID, received_at,
           list_sort(list_filter([
               CASE WHEN {parsed("Date")} IS NULL THEN 'bad_date' END,
               CASE WHEN Store_ID IS NULL THEN 'missing_store' END,
               CASE WHEN Product_ID IS NULL THEN 'missing_product' END,
               CASE WHEN Inventory_Level < 0 THEN 'negative_stock' END,
               CASE WHEN Units_Sold < 0 THEN 'negative_sales' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM inventory_forecasting
)
SELECT * FROM tagged WHERE len(reasons) > 0"""

# Snapshot keys received more than once, with the number of distinct versions.
REPEATED_SNAPSHOTS_SQL = f"""
WITH r AS (
    SELECT Date, Store_ID, Product_ID, COUNT(*) AS n_rows, MIN(received_at) AS first_received,
           MAX(received_at) AS last_received
    FROM inventory_forecasting GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
),
v AS (
    SELECT Date, Store_ID, Product_ID, COUNT(*) AS n_versions FROM (
        SELECT DISTINCT Date, Store_ID, Region, Product_ID, Category, Price, Inventory_Level, Units_Sold,
               Units_Ordered, Demand_Forecast, Weather_Condition, Seasonality
        FROM inventory_forecasting
    ) GROUP BY 1, 2, 3
)
SELECT r.Date, r.Store_ID, r.Product_ID, r.n_rows::BIGINT AS n_rows, v.n_versions::BIGINT AS n_versions,
       r.first_received, r.last_received
FROM r JOIN v ON {same("r", "v", ["Date", "Store_ID", "Product_ID"])}"""
