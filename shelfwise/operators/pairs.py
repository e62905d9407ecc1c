"""Attaching logical stores to facts, and the per-pair daily state many reports share.

A *logical store* is a store code in one region, labelled ``Store_ID-Region``.
Facts carry no region, so a fact row joins every region its store code was
ever reported under; a code seen in two regions counts fully in both.

Every report aggregates facts *before* this join. The first aggregation runs
on keys that include ``Product_ID`` (and often the day), so a store holding a
large share of all rows is spread over many tasks and reduced map-side, and
only pair-level rows reach the join with the small store dimension, which
adaptive execution turns into a broadcast once it has measured it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import feed_date, hundredths, month_start, store_region_label
from shelfwise.sources.model import StarModel

SR = "Store_Region_ID"


def with_regions(df: DataFrame, store: DataFrame) -> DataFrame:
    """Join each row to every (Store_ID, Region) of its store and add the SR label.

    Inner equi-join, so rows with a NULL ``Store_ID`` drop out.
    """
    return df.join(store, on="Store_ID", how="inner").withColumn(SR, store_region_label())


def pair_months(fact: DataFrame, **dimensions: list[str]) -> DataFrame:
    """All facts, reduced to one row per (Store_ID, Product_ID) and calendar month.

    ``Month`` is NULL for facts whose date doesn't parse. ``reported`` has a
    bit for each day of the month, and ``latest`` is a ``latest_key``.

    ``dimensions`` are further columns of ``fact``, by the name of the table
    they make up. Their distinct rows are found in the same pass, and ``part``
    then holds that name, or ``month``. Each needs a last column of its own.
    """
    facts = fact.withColumn("day", feed_date("Date")).withColumn("Month", month_start(F.col("day")))
    parts = {"month": ["Store_ID", "Product_ID", "Month"]} | dimensions
    columns = dict.fromkeys(c for part in parts.values() for c in part)
    grouped = facts.groupingSets([*parts.values()], *columns) if dimensions else facts.groupBy(*columns)
    names = [F.when(F.grouping(part[-1]) == 0, name) for name, part in parts.items()]
    return grouped.agg(
        *([F.coalesce(*names).alias("part")] if dimensions else []),
        F.count(F.lit(1)).alias("rows"),
        F.sum("Units_Sold").alias("sold"),
        F.sum("Units_Ordered").alias("ordered"),
        F.sum("Demand_Forecast").alias("forecast"),
        F.sum("Inventory_Level").alias("level_sum"),
        F.count("Inventory_Level").alias("levels"),
        F.max("Inventory_Level").alias("level_max"),
        F.max(latest_key(F.col("day"), F.col("Inventory_Level"))).alias("latest"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("day"))).alias("reported"),
    )


def fact_sums(model: StarModel, *keys: str) -> DataFrame:
    """Units ``sold``, and sum, number and highest of the levels, for each of ``keys``: Store_ID, Product_ID, both or none."""
    if model.pair_totals is not None and keys == ("Store_ID", "Product_ID"):
        return model.pair_totals
    summed = model.pair_months if model.pair_totals is None else model.pair_totals
    if summed is not None:
        sums = [F.sum(c).alias(c) for c in ("sold", "level_sum", "levels")]
        return summed.groupBy(*keys).agg(*sums, F.max("level_max").alias("level_max"))
    return model.fact.groupBy(*keys).agg(
        F.sum("Units_Sold").alias("sold"),
        F.sum("Inventory_Level").alias("level_sum"),
        F.count("Inventory_Level").alias("levels"),
        F.max("Inventory_Level").alias("level_max"),
    )


def daily_pair_grain(fact: DataFrame) -> DataFrame:
    """Facts whose date parses, reduced to one row per (Store_ID, Product_ID, day).

    Keeps what the day-based reports need: units sold, forecast (in
    hundredths), the most units on one row, the highest level and the level sum
    and count.
    """
    day = feed_date("Date")
    return (
        fact.where(day.isNotNull())
        .groupBy("Store_ID", "Product_ID", day.alias("day"))
        .agg(
            F.sum("Units_Sold").alias("day_sold"),
            F.max("Units_Sold").alias("day_sold_max"),
            F.sum(hundredths("Demand_Forecast")).alias("day_forecast_c"),
            F.max("Inventory_Level").alias("day_level_max"),
            F.sum("Inventory_Level").alias("day_level_sum"),
            F.count("Inventory_Level").alias("day_levels"),
        )
    )


_LEVEL_OFFSET = 2**31
_DAY_SHIFT = 2**32


def latest_key(day: Column, level: Column) -> Column:
    """(day, level) packed into one ``long`` that orders by day, then level.

    ``unix_date(day) * 2^32 + (level + 2^31)``: the level part stays in
    [0, 2^32), so comparing keys compares days first and levels second. A
    plain ``max`` over this long is a hash aggregation, where ``max`` over a
    struct would force a sort-based one. NULL when the level is NULL.
    """
    return F.when(
        level.isNotNull(),
        F.unix_date(day).cast("long") * _DAY_SHIFT + (level.cast("long") + _LEVEL_OFFSET),
    )


def latest_day(key: Column) -> Column:
    """The day packed in a ``latest_key``."""
    return F.date_from_unix_date(F.floor(key / _DAY_SHIFT).cast("int"))


def latest_level(key: Column) -> Column:
    """The level packed in a ``latest_key``."""
    return (F.pmod(key, F.lit(_DAY_SHIFT)) - _LEVEL_OFFSET).cast("int")


def _state_columns(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        SR,
        "Product_ID",
        latest_day(F.col("latest")).alias("Latest_Date"),
        latest_level(F.col("latest")).alias("Latest_Stock"),
        "sold",
        "forecast_c",
        "days",
        "level_sum",
        "levels",
    )


def _pair_spans(model: StarModel) -> DataFrame:
    """Facts whose date parses, reduced to one row per (Store_ID, Product_ID) and span of 64 days, or month if these are summed already.

    ``reported`` has a bit for each day of the span, so days stay distinct when
    spans of several stores are merged, and no row for each day has to move.
    """
    if model.pair_months is not None:
        months = model.pair_months.where("Month IS NOT NULL").withColumnRenamed("Month", "span")
        return months.withColumn("forecast_c", hundredths("forecast"))
    fact, day = model.fact, feed_date("Date")
    facts = fact.select("Store_ID", "Product_ID", day.alias("day"), "Units_Sold", "Demand_Forecast", "Inventory_Level").where("day IS NOT NULL")
    number = F.unix_date("day")
    return facts.groupBy("Store_ID", "Product_ID", F.floor(number / 64).cast("int").alias("span")).agg(
        F.max(latest_key(F.col("day"), F.col("Inventory_Level"))).alias("latest"),
        F.sum("Units_Sold").alias("sold"),
        F.sum(hundredths("Demand_Forecast")).alias("forecast_c"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)))).alias("reported"),
        F.sum("Inventory_Level").alias("level_sum"),
        F.count("Inventory_Level").alias("levels"),
    )


def _days() -> Column:
    return F.sum(F.bit_count("reported")).alias("days")


def _merged(days: Column) -> list[Column]:
    return [F.max("latest").alias("latest"), days, *(F.sum(c).alias(c) for c in ("sold", "forecast_c", "level_sum", "levels"))]


def _code_states(spans: DataFrame) -> DataFrame:
    return spans.groupBy("Store_ID", "Product_ID").agg(*_merged(_days()))


def store_code_state(model: StarModel) -> DataFrame:
    """The state of each (Store_ID, Product_ID), with the day and level of ``latest`` packed as in ``latest_key``."""
    return _code_states(_pair_spans(model))


def label_sharing(store: DataFrame) -> DataFrame:
    """Each store-dimension row's (Store_ID, SR label) and how many rows carry that label.

    A label carried by one row belongs to one store code alone; a label
    carried by several (every store without a region shares the NULL label,
    and a repeated dimension row repeats its label) must merge their days.
    The NULL label is shared by a large part of all stores, so rows are counted
    before they are brought together.
    """
    labelled = store.where(F.col("Store_ID").isNotNull()).select("Store_ID", store_region_label().alias(SR))
    counts = labelled.groupBy(F.col(SR).alias("label")).agg(F.count(F.lit(1)).alias("label_rows"))
    return labelled.join(counts, F.col(SR).eqNullSafe(F.col("label"))).drop("label")


def merged_days(daily: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``daily_pair_grain`` added up for each of ``keys`` and day."""
    return daily.groupBy(*keys, "day").agg(
        F.sum("day_sold").alias("day_sold"),
        F.max("day_sold_max").alias("day_sold_max"),
        F.sum("day_forecast_c").alias("day_forecast_c"),
        F.max("day_level_max").alias("day_level_max"),
        F.sum("day_level_sum").alias("day_level_sum"),
        F.sum("day_levels").alias("day_levels"),
    )


def summarise_pairs(daily: DataFrame, store: DataFrame, summarise: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One summary per pair (SR label, Product_ID) of its days in ``daily_pair_grain``.

    ``summarise(days, owner)`` groups rows by (``owner``, Product_ID), with one
    row for each day. A label of one store code gets that code's summary, made
    before the region join, so only finished pair rows fan out to the regions
    of their store. Only labels shared by several dimension rows join on the
    daily rows, and merge them first, so that a day counts once per label.
    """
    labels = label_sharing(store)
    alone = labels.where(F.col("label_rows") == 1).select("Store_ID", SR)
    shared = labels.where(F.col("label_rows") > 1).select("Store_ID", SR)
    per_code = summarise(daily, "Store_ID").join(alone, "Store_ID").drop("Store_ID")
    per_label_day = merged_days(daily.join(shared, "Store_ID"), SR, "Product_ID")
    return per_code.unionByName(summarise(per_label_day, SR))


def pair_day_state(model: StarModel) -> DataFrame:
    """Per pair (SR label, Product_ID), over facts whose date parses.

    Columns: Latest_Date and Latest_Stock (level on the last day with a level,
    highest level on that day), sold (units), forecast_c (forecast in
    hundredths), days (distinct parsed dates), level_sum and levels. All stores
    without a region share the NULL label.
    """
    if model.pair_states is not None:
        return model.pair_states
    labels = label_sharing(model.store)
    alone = labels.where(F.col("label_rows") == 1).select("Store_ID", SR)
    shared = labels.where(F.col("label_rows") > 1).select("Store_ID", SR)
    spans = _pair_spans(model)
    per_code = _code_states(spans).join(alone, "Store_ID").drop("Store_ID")
    together = spans.join(shared, "Store_ID").groupBy(SR, "Product_ID", "span").agg(*_merged(F.bit_or("reported").alias("reported")))
    return _state_columns(per_code.unionByName(together.groupBy(SR, "Product_ID").agg(*_merged(_days()))))
