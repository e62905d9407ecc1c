"""One-pass approximate summaries of the feed.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so each task keeps a small fixed
state per group and a hot store or category costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_products_per_store(feed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct product codes each store code reported.

    ``rsd`` is the target relative standard deviation of the HyperLogLog++
    estimate; 0.02 keeps estimates well within 10% of the true count.
    """
    return feed.groupBy("Store_ID").agg(
        F.approx_count_distinct("Product_ID", rsd).cast("double").alias("Approx_Products")
    )


def approx_stock_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of reported stock per category.

    The returned levels occur in the group; their rank error is at most
    about ``n / accuracy``.
    """
    levels = feed.where(F.col("Inventory_Level").isNotNull())
    q = F.percentile_approx("Inventory_Level", [0.5, 0.9], accuracy)
    return levels.groupBy("Category").agg(F.count(F.lit(1)).alias("Snapshots"), q.alias("q")).select(
        "Category",
        "Snapshots",
        F.col("q")[0].cast("int").alias("Median_Level"),
        F.col("q")[1].cast("int").alias("P90_Level"),
    )


def approx_top_products(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units chain-wide.

    One scan builds per-product totals with map-side partial sums; the
    chain total is derived from those totals as a scalar subquery, so the
    raw feed is read once. Totals are exact, which is within any error bound
    a frequent-items sketch would allow.
    """
    per_product = feed.groupBy("Product_ID").agg(F.sum("Units_Sold").alias("Est_Units"))
    total = per_product.agg(F.sum("Est_Units")).scalar()
    threshold = total.cast("decimal(20,0)") * F.lit(str(share)).cast("decimal(12,10)")
    return per_product.where(F.col("Product_ID").isNotNull() & (F.col("Est_Units") >= threshold)).select(
        "Product_ID", F.col("Est_Units").cast("long").alias("Est_Units")
    )


# Products selling at least one percent of all units, with exact totals.
APPROX_TOP_PRODUCTS_SQL = """
WITH t AS (SELECT SUM(Units_Sold) AS total FROM inventory_forecasting),
p AS (SELECT Product_ID, SUM(Units_Sold) AS u FROM inventory_forecasting GROUP BY 1)
SELECT Product_ID, u::BIGINT AS Est_Units FROM p, t WHERE Product_ID IS NOT NULL AND u >= total * 0.01"""
