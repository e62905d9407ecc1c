"""Report jobs: the twenty inventory analytics, and the dashboard tables.

Both jobs run every report against one model, write each result as its own
Parquet folder and return (name, row_count) read back from those folders. A
failing report fails the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import efficiency, movers, replenishment, revenue, seasonality
from shelfwise.operators.efficiency import (
    AVG_INVENTORY_SQL,
    BEST_INVENTORY_AGE_SQL,
    INVENTORY_AGE_SQL,
    INVENTORY_TURNOVER_SQL,
    PERFORMANCE_FLAGS_SQL,
    WORST_INVENTORY_AGE_SQL,
)
from shelfwise.operators.movers import FAST_MOVERS_SQL, MOVER_COUNTS_SQL, SLOW_MOVERS_SQL
from shelfwise.operators.pairs import fact_sums, pair_day_state, pair_months
from shelfwise.operators.replenishment import (
    LOW_INVENTORY_SQL,
    REORDER_POINTS_SQL,
    STOCK_HEALTH_SQL,
    STOCK_LEVELS_SQL,
)
from shelfwise.operators.revenue import (
    DRILLDOWN_SQL,
    INVENTORY_VALUATION_SQL,
    KPI_SUMMARY_SQL,
    REVENUE_BY_CATEGORY_SQL,
    SALES_SHARE_BY_REGION_SQL,
    SALES_SHARE_SQL,
    STORE_DAILY_SALES_SQL,
)
from shelfwise.operators.seasonality import (
    CATEGORY_DEMAND_BY_SEASON_SQL,
    FORECAST_VS_ORDERS_SQL,
    INVENTORY_BY_SEASON_SQL,
    MONTHLY_SALES_SQL,
    SALES_BY_WEATHER_SQL,
    SALES_STOCK_TREND_SQL,
    STORE_SALES_BY_WEATHER_SQL,
    TOP_PRODUCT_BY_MONTH_SQL,
)
from shelfwise.plans.load import row_counts, write_latest_snapshots, written
from shelfwise.sources.feed import PRODUCT_SCHEMA, STORE_SCHEMA
from shelfwise.sources.model import StarModel, normalize

# The twenty analytics in report order, each with its default parameters.
INVENTORY_REPORTS: dict[str, Callable[[StarModel], DataFrame]] = {
    "fast_movers": movers.fast_movers,
    "slow_movers": movers.slow_movers,
    "stock_levels": replenishment.stock_levels,
    "reorder_points": replenishment.reorder_points,
    "low_inventory": replenishment.low_inventory,
    "inventory_turnover": efficiency.inventory_turnover,
    "avg_inventory": efficiency.avg_inventory,
    "inventory_age": efficiency.inventory_age,
    "best_inventory_age": efficiency.best_inventory_age,
    "worst_inventory_age": efficiency.worst_inventory_age,
    "mover_counts": movers.mover_counts,
    "performance_flags": efficiency.performance_flags,
    "monthly_sales": seasonality.monthly_sales,
    "top_product_by_month": seasonality.top_product_by_month,
    "sales_by_weather": seasonality.sales_by_weather,
    "inventory_by_season": seasonality.inventory_by_season,
    "store_sales_by_weather": seasonality.store_sales_by_weather,
    "category_demand_by_season": seasonality.category_demand_by_season,
    "revenue_by_category": revenue.revenue_by_category,
    "store_daily_sales": revenue.store_daily_sales,
}

# The tables behind the dashboard: KPI card, trends, shares, forecast gaps, health, drill-down.
DASHBOARD_TABLES: dict[str, Callable[[StarModel], DataFrame]] = {
    "inventory_valuation": revenue.inventory_valuation,
    "sales_stock_trend": seasonality.sales_stock_trend,
    "sales_share": revenue.sales_share,
    "sales_share_by_region": revenue.sales_share_by_region,
    "forecast_vs_orders": seasonality.forecast_vs_orders,
    "stock_health": replenishment.stock_health,
    "drilldown": revenue.drilldown,
    "kpi_summary": revenue.kpi_summary,
}


def _write_all(model: StarModel, reports: dict[str, Callable[[StarModel], DataFrame]], path: str) -> dict[str, str]:
    folders = {}
    for name, report in reports.items():
        target = f"{path.rstrip('/')}/{name}"
        report(model).write.mode("errorifexists").parquet(target)
        folders[name] = target
    return folders


def report_model(model: StarModel, path: str) -> StarModel:
    """``model`` with sums of its facts written once under ``path``, so that few of the twenty analytics read every fact."""
    summed = replace(
        model,
        pair_months=written(pair_months(model.fact), f"{path}/pair_months"),
        store_days=written(seasonality.store_day_totals(model), f"{path}/store_days"),
    )
    return replace(summed, pair_totals=written(fact_sums(summed, "Store_ID", "Product_ID"), f"{path}/pair_totals"))


def run_inventory_report(model: StarModel, path: str) -> DataFrame:
    """Run the twenty analytics on ``model``, writing each under ``path``, and what they share under ``path/sums``.

    Returns (query, row_count) per report.
    """
    folders = _write_all(report_model(model, f"{path.rstrip('/')}/sums"), INVENTORY_REPORTS, path)
    return row_counts(model.fact.sparkSession, folders, label="query")


def dashboard_model(model: StarModel, path: str) -> StarModel:
    """``model`` with what all dashboard tables start from written once under ``path``, so that they don't each read every fact."""
    summed = replace(
        model,
        store=written(model.store, f"{path}/store"),
        product=written(model.product, f"{path}/product"),
        pair_months=written(pair_months(model.fact), f"{path}/pair_months") if model.pair_months is None else model.pair_months,
    )
    return replace(summed, pair_states=written(pair_day_state(summed), f"{path}/pair_states"))


def snapshot_model(snapshots: DataFrame, path: str) -> StarModel:
    """The star model of ``snapshots``, with its stores, products and sums of months found in one pass and written to ``path``."""
    columns = {"store": STORE_SCHEMA.fieldNames(), "product": PRODUCT_SCHEMA.fieldNames()}
    sums = written(pair_months(snapshots, **columns), path)
    store, product = (sums.where(F.col("part") == name).select(*columns[name]) for name in columns)
    months = sums.where(F.col("part") == "month").drop("part", "Region", "Category", "Price")
    return replace(normalize(snapshots), store=store, product=product, pair_months=months)


def refresh_dashboard(model: StarModel, root: str) -> DataFrame:
    """Rebuild the eight dashboard tables as one new version under ``root``.

    Each refresh writes a fresh folder and then appends one line to
    ``root/_refreshes``; readers take the newest line, so a refresh replaces
    the previous one as a whole, and a failed refresh is never visible.
    Returns (table_name, row_count) per table of this refresh.
    """
    spark = model.fact.sparkSession
    version = uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/{version}"
    folders = _write_all(dashboard_model(model, f"{root.rstrip('/')}/sums/{version}"), DASHBOARD_TABLES, folder)
    spark.createDataFrame([(version, folder)], "version string, folder string").selectExpr(
        "version", "folder", "current_timestamp() AS refreshed_at"
    ).write.mode("append").parquet(f"{root.rstrip('/')}/_refreshes")
    return row_counts(spark, folders)


def current_dashboard_folder(spark, root: str) -> str:
    """Folder of the newest completed dashboard refresh under ``root``."""
    latest = spark.read.parquet(f"{root.rstrip('/')}/_refreshes").orderBy("refreshed_at", ascending=False).first()
    if latest is None:
        raise FileNotFoundError(f"no dashboard refresh under {root}")
    return latest["folder"]


def update_dashboard(current: DataFrame, increment: DataFrame, root: str) -> DataFrame:
    """Merge a delivery into the current snapshots, refresh the dashboard, and tell what changed.

    ``current`` has one row per snapshot. The dashboard under ``root`` is built
    from it, then replaced as a whole by one built from the merged snapshots.
    Both are written to new folders under ``root/snapshots``. Merging a
    delivery again changes nothing. Returns for each table ``table_name``,
    ``Rows_Before``, ``Rows_After`` and ``Rows_Changed``: rows that the earlier
    table has no equal of.
    """
    spark = current.sparkSession
    snapshots = f"{root.rstrip('/')}/snapshots"
    # Written once, so that the eight tables don't each work it out again.
    current = written(current, f"{snapshots}/{uuid.uuid4().hex}")
    refresh_dashboard(snapshot_model(current, f"{root.rstrip('/')}/sums/{uuid.uuid4().hex}"), root)
    before = current_dashboard_folder(spark, root)
    merged = write_latest_snapshots(current, increment, f"{snapshots}/{uuid.uuid4().hex}")
    refresh_dashboard(snapshot_model(merged, f"{root.rstrip('/')}/sums/{uuid.uuid4().hex}"), root)
    after = current_dashboard_folder(spark, root)
    return reduce(DataFrame.unionByName, (_changes(spark, name, f"{before}/{name}", f"{after}/{name}") for name in DASHBOARD_TABLES))


def _changes(spark: SparkSession, name: str, before: str, after: str) -> DataFrame:
    old, new = spark.read.parquet(before), spark.read.parquet(after)
    # Rows of both tables are counted by content, so no join compares them.
    rows = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    alike = rows.groupBy(*old.columns).agg(F.count_if("is_new").alias("after"), F.count_if(~F.col("is_new")).alias("before"))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return alike.agg(
        total(F.col("before")).alias("Rows_Before"),
        total(F.col("after")).alias("Rows_After"),
        total(F.when(F.col("before") == 0, F.col("after"))).alias("Rows_Changed"),
    ).select(F.lit(name).alias("table_name"), "*")


def _count_sql(label: str, queries: dict[str, str]) -> str:
    parts = [f"SELECT '{name}' AS {label}, (SELECT COUNT(*) FROM ({sql}))::BIGINT AS row_count" for name, sql in queries.items()]
    return "\nUNION ALL\n".join(parts)


# Rows each of the twenty analytics returns.
RUN_INVENTORY_REPORT_SQL = _count_sql(
    "query",
    {
        "fast_movers": FAST_MOVERS_SQL,
        "slow_movers": SLOW_MOVERS_SQL,
        "stock_levels": STOCK_LEVELS_SQL,
        "reorder_points": REORDER_POINTS_SQL,
        "low_inventory": LOW_INVENTORY_SQL,
        "inventory_turnover": INVENTORY_TURNOVER_SQL,
        "avg_inventory": AVG_INVENTORY_SQL,
        "inventory_age": INVENTORY_AGE_SQL,
        "best_inventory_age": BEST_INVENTORY_AGE_SQL,
        "worst_inventory_age": WORST_INVENTORY_AGE_SQL,
        "mover_counts": MOVER_COUNTS_SQL,
        "performance_flags": PERFORMANCE_FLAGS_SQL,
        "monthly_sales": MONTHLY_SALES_SQL,
        "top_product_by_month": TOP_PRODUCT_BY_MONTH_SQL,
        "sales_by_weather": SALES_BY_WEATHER_SQL,
        "inventory_by_season": INVENTORY_BY_SEASON_SQL,
        "store_sales_by_weather": STORE_SALES_BY_WEATHER_SQL,
        "category_demand_by_season": CATEGORY_DEMAND_BY_SEASON_SQL,
        "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
        "store_daily_sales": STORE_DAILY_SALES_SQL,
    },
)

# Rows of each of the eight dashboard tables.
DASHBOARD_REFRESH_SQL = _count_sql(
    "table_name",
    {
        "inventory_valuation": INVENTORY_VALUATION_SQL,
        "sales_stock_trend": SALES_STOCK_TREND_SQL,
        "sales_share": SALES_SHARE_SQL,
        "sales_share_by_region": SALES_SHARE_BY_REGION_SQL,
        "forecast_vs_orders": FORECAST_VS_ORDERS_SQL,
        "stock_health": STOCK_HEALTH_SQL,
        "drilldown": DRILLDOWN_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
    },
)
