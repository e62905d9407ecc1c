"""Fast and slow movers: which products sell most and least in each logical store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.sqltext import STAR_CTES, label
from shelfwise.operators.pairs import SR, fact_sums, with_regions
from shelfwise.sources.model import StarModel


def _store_product_sales(model: StarModel) -> DataFrame:
    """Units sold per (Store_ID, Region, Product_ID) with the SR label."""
    sales = fact_sums(model, "Store_ID", "Product_ID").select("Store_ID", "Product_ID", F.col("sold").alias("Total_Sales"))
    return with_regions(sales, model.store)


def fast_movers(model: StarModel, n: int = 5) -> DataFrame:
    """Top ``n`` products by units sold in each logical store, ties kept.

    Ranks use gaps after ties, so a store can return more than ``n`` rows.
    Filtering directly on ``rank`` lets Spark cut each partition to its
    top rows before the shuffle by store.
    """
    w = Window.partitionBy(SR).orderBy(F.col("Total_Sales").desc_nulls_last())
    ranked = _store_product_sales(model).withColumn("rnk", F.rank().over(w))
    return ranked.where(F.col("rnk") <= n).select(SR, "Product_ID", "Total_Sales")


def slow_movers(model: StarModel, n: int = 5) -> DataFrame:
    """Bottom ``n`` products by units sold in each logical store, ties kept.

    NULL sales rank first. Only products with rows in a store appear there.
    """
    w = Window.partitionBy(SR).orderBy(F.col("Total_Sales").asc_nulls_first())
    ranked = _store_product_sales(model).withColumn("rnk", F.rank().over(w))
    return ranked.where(F.col("rnk") <= n).select(SR, "Product_ID", "Total_Sales")


def mover_counts(model: StarModel, tiles: int = 5, fast_max: int = 1, slow_min: int = 4) -> DataFrame:
    """Per logical store, products in the best-selling tiles (fast) and in the worst-selling ones (slow).

    Products are split into ``tiles`` equal-count buckets by sales, best sellers
    first, the first buckets taking the remainder. Buckets up to ``fast_max``
    count as fast, those from ``slow_min`` on as slow. Only bucket sizes matter:
    with ``n`` products, the first ``k`` buckets hold
    ``k * (n div tiles) + min(k, n mod tiles)``. The counts follow from ``n``
    alone and no per-store sort is needed.
    """
    if not 0 <= fast_max <= tiles or not 1 <= slow_min <= tiles + 1:
        raise ValueError(f"fast_max and slow_min must name tiles from 1 to {tiles}")
    pairs = with_regions(fact_sums(model, "Store_ID", "Product_ID").select("Store_ID", "Product_ID"), model.store)
    counts = pairs.select(SR, "Product_ID").distinct().groupBy(SR).agg(F.count(F.lit(1)).alias("n"))

    def first(k: int) -> Column:
        return F.floor(F.col("n") / tiles) * k + F.least(F.col("n") % tiles, F.lit(k))

    return counts.select(
        SR,
        first(fast_max).cast("long").alias("Fast_Movers"),
        (F.col("n") - first(slow_min - 1)).cast("long").alias("Slow_Movers"),
    )


_STORE_PRODUCT_SALES_SQL = f"""{STAR_CTES},
sales AS (
    SELECT {label("s.Store_ID", "s.Region")} AS Store_Region_ID, f.Product_ID,
           SUM(f.Units_Sold)::BIGINT AS Total_Sales
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    GROUP BY s.Store_ID, s.Region, f.Product_ID
)"""

# Top five products per logical store by units sold, ties kept.
FAST_MOVERS_SQL = f"""{_STORE_PRODUCT_SALES_SQL}
SELECT Store_Region_ID, Product_ID, Total_Sales FROM (
    SELECT *, rank() OVER (PARTITION BY Store_Region_ID ORDER BY Total_Sales DESC NULLS LAST) AS rnk
    FROM sales
) WHERE rnk <= 5"""

# Bottom five products per logical store by units sold, NULL first, ties kept.
SLOW_MOVERS_SQL = f"""{_STORE_PRODUCT_SALES_SQL}
SELECT Store_Region_ID, Product_ID, Total_Sales FROM (
    SELECT *, rank() OVER (PARTITION BY Store_Region_ID ORDER BY Total_Sales ASC NULLS FIRST) AS rnk
    FROM sales
) WHERE rnk <= 5"""

# Products in the top sales quintile and in the bottom two, per logical store.
MOVER_COUNTS_SQL = f"""{STAR_CTES},
pairs AS (
    SELECT {label("s.Store_ID", "s.Region")} AS sr, f.Product_ID, SUM(f.Units_Sold) AS sold
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    GROUP BY 1, 2
),
tiers AS (SELECT sr, ntile(5) OVER (PARTITION BY sr ORDER BY sold DESC) AS tier FROM pairs)
SELECT sr AS Store_Region_ID,
       (COUNT(*) FILTER (WHERE tier = 1))::BIGINT AS Fast_Movers,
       (COUNT(*) FILTER (WHERE tier >= 4))::BIGINT AS Slow_Movers
FROM tiers GROUP BY sr"""
