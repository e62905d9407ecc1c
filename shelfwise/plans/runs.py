"""Every report and job, run directly on a folder of feed tables.

Each function takes a session and a folder holding ``inventory_forecasting``
(and, where needed, ``feed_increment`` and ``report_slices``) as Parquet, and
returns the result as a DataFrame. Jobs that write tables put them in a new
folder under the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    balancing,
    demand,
    efficiency,
    forecasting,
    movers,
    next_month,
    planning,
    pricing,
    quality,
    replenishment,
    revenue,
    seasonality,
    sketches,
    slice_cards,
    slicing,
    snapshots,
)
from shelfwise.plans import load, report
from shelfwise.streaming import feed_stream as streams
from shelfwise.streaming import silent_stores
from shelfwise.session import run_folder
from shelfwise.sources import dated_model
from shelfwise.sources.feed import (
    FACT_SCHEMA,
    PRODUCT_SCHEMA,
    STORE_SCHEMA,
    WEATHER_SCHEMA,
    conform,
    history,
    increment,
    slices,
    supply_terms,
)
from shelfwise.sources.model import StarModel, normalize, read_model
from shelfwise.operators.replenishment import REORDER_ALERTS_SQL
from shelfwise.operators.snapshots import UPSERT_LATEST_SNAPSHOTS_SQL


def model(spark: SparkSession, data_dir: str) -> StarModel:
    """The star model of the feed history in ``data_dir`` (facts read in place)."""
    return normalize(history(spark, data_dir))


def _kept_in(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Writes a table that a job reads several times to ``folder``, and returns it read back."""
    return lambda table, name: load.written(table, f"{folder}/{name}")


# ------------------------------------------------------------ the twenty analytics


def fast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return movers.fast_movers(model(spark, data_dir))


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return movers.slow_movers(model(spark, data_dir))


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.stock_levels(model(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.reorder_points(model(spark, data_dir))


def low_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.low_inventory(model(spark, data_dir))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.inventory_turnover(model(spark, data_dir))


def avg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.avg_inventory(model(spark, data_dir))


def inventory_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.inventory_age(model(spark, data_dir))


def best_inventory_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.best_inventory_age(model(spark, data_dir))


def worst_inventory_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.worst_inventory_age(model(spark, data_dir))


def mover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return movers.mover_counts(model(spark, data_dir))


def performance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.performance_flags(model(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_sales(model(spark, data_dir))


def top_product_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.top_product_by_month(model(spark, data_dir))


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.sales_by_weather(model(spark, data_dir))


def inventory_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.inventory_by_season(model(spark, data_dir))


def store_sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.store_sales_by_weather(model(spark, data_dir))


def category_demand_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.category_demand_by_season(model(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_category(model(spark, data_dir))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.store_daily_sales(model(spark, data_dir))


# ------------------------------------------------------------ KPIs and dashboard


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.latest_stock(model(spark, data_dir))


def stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.stockouts(model(spark, data_dir))


def overstock(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.overstock(model(spark, data_dir))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.reorder_alerts(model(spark, data_dir))


def stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.stock_health(model(spark, data_dir))


def stock_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.stock_to_sales(model(spark, data_dir))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.sell_through(model(spark, data_dir))


def days_sales_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.days_sales_in_inventory(model(spark, data_dir))


def weeks_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.weeks_on_hand(model(spark, data_dir))


def backorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.backorder_rate(model(spark, data_dir))


def stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency.stock_movement(model(spark, data_dir))


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.inventory_valuation(model(spark, data_dir))


def sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sales_share(model(spark, data_dir))


def sales_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sales_share_by_region(model(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.kpi_summary(model(spark, data_dir))


def drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.drilldown(model(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.store_scorecard(model(spark, data_dir))


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.regional_trends(model(spark, data_dir))


def sales_stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.sales_stock_trend(model(spark, data_dir))


def weekly_sales_stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.weekly_sales_stock_trend(model(spark, data_dir))


def forecast_vs_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.forecast_vs_orders(model(spark, data_dir))


def forecast_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.forecast_error_by_category(model(spark, data_dir))


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return slicing.slice_sales(model(spark, data_dir), slices(spark, data_dir))


def newest_slice_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-down of what the filter saved last keeps, as the dashboard opens on it."""
    return revenue.drilldown(slicing.newest_slice(model(spark, data_dir), slices(spark, data_dir)))


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "slice_kpis")
    return slice_cards.slice_kpis(model(spark, data_dir), slices(spark, data_dir), keep=_kept_in(folder))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(model(spark, data_dir))


# ------------------------------------------------------------ sketches and models


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_products_per_store(history(spark, data_dir))


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_stock_quantiles(history(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_products(history(spark, data_dir))


def smoothed_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.smoothed_daily_demand(history(spark, data_dir))


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the demand model, write its predictions, return them read back."""
    folder = run_folder(spark, "demand_forecast_model")
    predictions = forecasting.demand_forecast(history(spark, data_dir), f"{folder}/model", keep=_kept_in(folder))
    predictions.write.parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the stockout model, write each pair's current risk, return it read back."""
    folder = run_folder(spark, "stockout_risk_model")
    risk = forecasting.stockout_risk(history(spark, data_dir), f"{folder}/model", keep=_kept_in(folder))
    risk.write.parquet(f"{folder}/risk")
    return spark.read.parquet(f"{folder}/risk")


# ------------------------------------------------------------ load and maintenance jobs


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_star_schema(history(spark, data_dir), f"{run_folder(spark, 'load_star_schema')}/model")


def _load_one(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    m = model(spark, data_dir)
    target = f"{run_folder(spark, 'load_' + table)}/{table}"
    m.tables()[table].write.mode("errorifexists").parquet(target)
    return conform(spark.read.parquet(target), schema)


def load_store_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "store", STORE_SCHEMA)


def load_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "product", PRODUCT_SCHEMA)


def load_weather_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "weather", WEATHER_SCHEMA)


def load_inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    target = f"{run_folder(spark, 'load_inventory_fact')}/inventory_fact"
    m.fact.write.mode("errorifexists").parquet(target)
    return conform(spark.read.parquet(target), FACT_SCHEMA)


def load_keyed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_keyed_model(history(spark, data_dir), f"{run_folder(spark, 'load_keyed_model')}/model")


def load_dated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then merge the later delivery into the written model."""
    folder = run_folder(spark, "load_dated_model")
    dated_model.load_dated_model(history(spark, data_dir), f"{folder}/loaded")
    return dated_model.merge_delivery(increment(spark, data_dir), f"{folder}/loaded", f"{folder}/merged")


def append_feed_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'append_feed_increment')}/model"
    load.load_star_schema(history(spark, data_dir), path)
    return load.append_delivery(increment(spark, data_dir), path)


def cluster_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'cluster_fact')}/inventory_fact"
    return load.write_clustered_fact(history(spark, data_dir), path)


def upsert_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'upsert_latest_snapshots')}/snapshots"
    return load.write_latest_snapshots(history(spark, data_dir), increment(spark, data_dir), path)


def current_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    current = snapshots.upsert_latest_snapshots(history(spark, data_dir), increment(spark, data_dir))
    return replenishment.reorder_alerts(normalize(current))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.quarantine(history(spark, data_dir), run_folder(spark, "quarantine_bad_rows"))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_snapshots(history(spark, data_dir))


def run_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model, read it back, and run and write the twenty analytics."""
    folder = run_folder(spark, "run_inventory_report")
    load.load_star_schema(history(spark, data_dir), f"{folder}/model")
    return report.run_inventory_report(read_model(spark, f"{folder}/model"), f"{folder}/reports")


def dashboard_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """With the ``root`` of an earlier refresh, the new one replaces it."""
    return report.refresh_dashboard(model(spark, data_dir), root or run_folder(spark, "dashboard_refresh"))


def nightly_dashboard_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the later delivery into the history's snapshots and replace the dashboard tables."""
    root = root or run_folder(spark, "nightly_dashboard_update")
    return report.update_dashboard(snapshots.latest_versions(history(spark, data_dir)), increment(spark, data_dir), root)


# Reorder alerts over the merged snapshots of history and increment.
CURRENT_REORDER_ALERTS_SQL = REORDER_ALERTS_SQL.replace(
    "WITH feed AS (SELECT * FROM inventory_forecasting)",
    f"WITH feed AS ({UPSERT_LATEST_SNAPSHOTS_SQL})",
)


# ------------------------------------------------------------ planning stock


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.safety_stock(model(spark, data_dir), supply_terms(spark, data_dir))


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.dead_stock(model(spark, data_dir), supply_terms(spark, data_dir))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.stockout_lost_sales(model(spark, data_dir))


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.supplier_performance(model(spark, data_dir), supply_terms(spark, data_dir))


def forecast_bias_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.forecast_bias_by_store(model(spark, data_dir))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later delivery, plan the orders on current data, and write them by supplier."""
    folder = run_folder(spark, "replenishment_plan")
    current = load.write_latest_snapshots(history(spark, data_dir), increment(spark, data_dir), f"{folder}/snapshots")
    return load.write_orders(planning.replenishment_plan(normalize(current), supply_terms(spark, data_dir)), f"{folder}/orders")


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later delivery, plan transfers on current data, and write them apart from what must be ordered."""
    both = history(spark, data_dir).unionByName(increment(spark, data_dir))
    return load.write_transfers(balancing.stock_transfer_plan(both), f"{run_folder(spark, 'stock_transfer_plan')}/plan")


# ------------------------------------------------------------ what moves demand


def weather_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weather_demand_effect(history(spark, data_dir))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_shifts(history(spark, data_dir))


def next_month_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model of monthly sales, write the forecasts of all levels, return them read back."""
    folder = run_folder(spark, "next_month_demand")
    return load.written(next_month.next_month_demand(history(spark, data_dir), f"{folder}/model", keep=_kept_in(folder)), f"{folder}/forecasts")


# ------------------------------------------------------------ prices and revenue


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.abc_classification(history(spark, data_dir))


def gross_margin_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.gross_margin_return(history(spark, data_dir), supply_terms(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_change_effect(history(spark, data_dir))


def markdown_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the proposed price cuts and return them read back."""
    return load.written(pricing.markdown_plan(history(spark, data_dir)), f"{run_folder(spark, 'markdown_plan')}/markdowns")


# ------------------------------------------------------------ streams
# With the ``root`` of an earlier run, a stream goes on where that one stopped.


def _history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.feed_stream(spark, f"{data_dir}/inventory_forecasting.parquet")


def stream_feed_to_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_feed_to_fact")
    query = streams.stream_feed_to_fact(_history_stream(spark, data_dir), f"{root}/fact", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.read_streamed_fact(spark, f"{root}/fact")


def stream_store_daily_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_store_daily_sales")
    streams.stream_store_daily_sales(_history_stream(spark, data_dir), root).awaitTermination()
    return streams.store_daily_sales_view(spark, root)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_low_stock_alerts")
    streams.stream_low_stock_alerts(_history_stream(spark, data_dir), root).awaitTermination()
    return streams.low_stock_alerts_view(spark, root)


def stream_sales_by_weather(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_sales_by_weather")
    streams.stream_sales_by_weather(_history_stream(spark, data_dir), root).awaitTermination()
    return streams.sales_by_weather_view(spark, root)


def stream_silent_stores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_silent_stores")
    silent_stores.stream_silent_stores(_history_stream(spark, data_dir), root).awaitTermination()
    return silent_stores.silent_stores_view(spark, root)


def stream_merge_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_merge_increment")
    streams.start_snapshot_table(history(spark, data_dir), root)
    delivery = streams.feed_stream(spark, f"{data_dir}/feed_increment.parquet")
    streams.stream_merge_increment(delivery, root).awaitTermination()
    return streams.snapshot_table_view(spark, root)
