"""Turnover, stock age and related efficiency ratios.

All ratios are exact quotients of sums, rounded once (see
``shelfwise.functions.measures``). "Average stock" is the sum of reported
levels over the number of non-NULL levels; it averages rows, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import exact_product, exact_ratio, feed_date, hundredths, month_start
from shelfwise.functions.sqltext import STAR_CTES, cents, label, parsed, ratio
from shelfwise.operators.pairs import SR, fact_sums, label_sharing, pair_day_state, with_regions
from shelfwise.operators.replenishment import PAIR_STATE_SQL
from shelfwise.sources.model import StarModel

INEFFICIENT = "Inefficient - Overstocked & Slow"
EFFICIENT = "Efficient - Fast-Moving"
MODERATE = "Moderate"


def _pair_sales_stock(model: StarModel) -> DataFrame:
    """Per pair (SR label, Product_ID): sold, level_sum and levels over all fact rows."""
    return (
        with_regions(fact_sums(model, "Store_ID", "Product_ID"), model.store)
        .groupBy(SR, "Product_ID")
        .agg(
            F.sum("sold").alias("sold"),
            F.sum("level_sum").alias("level_sum"),
            F.sum("levels").alias("levels"),
        )
    )


def _age_ratio():
    """Average stock over units sold, 4 places; NULL at zero sales or no level."""
    return exact_ratio("level_sum", exact_product("levels", "sold"), 4)


def inventory_turnover(model: StarModel) -> DataFrame:
    """Units sold over average stock per product across all stores (no store join).

    Products that never reported a level are left out; zero average stock
    gives NULL.
    """
    return fact_sums(model, "Product_ID").where(F.col("levels") > 0).select(
        "Product_ID",
        exact_ratio(exact_product("sold", "levels"), "level_sum", 5).alias("Inventory_Turnover_Rate"),
    )


def avg_inventory(model: StarModel) -> DataFrame:
    """Average reported stock per logical store and product, 2 places."""
    return _pair_sales_stock(model).select(
        SR, "Product_ID", exact_ratio("level_sum", "levels", 2).alias("Avg_Inventory_Level")
    )


def inventory_age(model: StarModel) -> DataFrame:
    """Average stock over units sold per pair, 4 places. A ratio, not a number of days."""
    return _pair_sales_stock(model).select(SR, "Product_ID", _age_ratio().alias("Inventory_Age_Ratio"))


def _age_ranking(model: StarModel) -> DataFrame:
    return (
        _pair_sales_stock(model)
        .where(F.col("sold") > 0)
        .select(
            "Product_ID",
            SR,
            F.col("sold").alias("Total_Sales"),
            exact_ratio("level_sum", "levels", 4).alias("Avg_Stock"),
            _age_ratio().alias("Inventory_Age_Ratio"),
        )
    )


def best_inventory_age(model: StarModel, n: int = 10) -> DataFrame:
    """The ``n`` selling pairs with the lowest age ratio (NULL first); ties by Product_ID, then SR."""
    return _age_ranking(model).orderBy(
        F.col("Inventory_Age_Ratio").asc_nulls_first(), F.col("Product_ID").asc(), F.col(SR).asc()
    ).limit(n)


def worst_inventory_age(model: StarModel, n: int = 10) -> DataFrame:
    """The ``n`` selling pairs with the highest age ratio (NULL last); ties by Product_ID, then SR."""
    return _age_ranking(model).orderBy(
        F.col("Inventory_Age_Ratio").desc_nulls_last(), F.col("Product_ID").asc(), F.col(SR).asc()
    ).limit(n)


def performance_flags(model: StarModel, n_sigma: int = 1) -> DataFrame:
    """Flag each pair against the mean and spread of all age ratios.

    Here the age ratio is NULL for pairs that sold 0 or 1 unit (or none), so
    single sales do not swamp the statistics. m and s are the mean and
    population standard deviation of the non-NULL ratios; above ``m + s`` is
    Inefficient, below ``m - s`` is Efficient, anything else Moderate.
    The statistics are one row, computed once as a scalar subquery.
    """
    pairs = _pair_sales_stock(model)
    ratio = F.when(F.col("sold") != 1, _age_ratio())
    scored = pairs.select(
        "Product_ID",
        SR,
        F.col("sold").alias("Total_Sales"),
        exact_ratio("level_sum", "levels", 4).alias("Avg_Stock"),
        ratio.alias("Inventory_Age_Ratio"),
    )
    # Ratios have 4 places, so their sums are exact in ten-thousandths.
    units = F.round(F.col("Inventory_Age_Ratio") * 10000).cast("decimal(38,0)")
    totals = scored.agg(
        F.sum(units).alias("total"),
        F.sum(units * units).alias("squares"),
        F.count("Inventory_Age_Ratio").alias("n"),
    )
    spread = (F.col("squares") * F.col("n") - F.col("total") * F.col("total")).cast("double")
    stats = totals.select(
        F.struct(
            F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n") / 10000.0).alias("m"),
            F.when(F.col("n") > 0, F.sqrt(F.greatest(spread, F.lit(0.0))) / F.col("n") / 10000.0).alias("s"),
            exact_ratio("total", F.col("n") * 10000, 4).alias("Avg_Threshold"),
        )
    ).scalar()
    # One-row statistics travel as a scalar subquery: no join with the pairs.
    flagged = scored.withColumn("stats", stats).select(
        "*", F.col("stats.m").alias("m"), F.col("stats.s").alias("s"), F.col("stats.Avg_Threshold").alias("Avg_Threshold")
    )
    r = F.col("Inventory_Age_Ratio")
    flag = (
        F.when(r > F.col("m") + F.col("s") * n_sigma, INEFFICIENT)
        .when(r < F.col("m") - F.col("s") * n_sigma, EFFICIENT)
        .otherwise(MODERATE)
    )
    return flagged.select(
        "Product_ID",
        SR,
        "Total_Sales",
        "Avg_Stock",
        "Inventory_Age_Ratio",
        "Avg_Threshold",
        F.round(F.col("s"), 4).alias("Std_Dev"),
        flag.alias("Performance_Flag"),
    ).orderBy(F.col("Inventory_Age_Ratio").desc_nulls_last())


def stock_to_sales(model: StarModel) -> DataFrame:
    """Average stock over units sold per pair and calendar month (years apart), 4 places."""
    day = feed_date("Date")
    per_store = (
        model.fact.where(day.isNotNull())
        .groupBy("Store_ID", "Product_ID", month_start(day).alias("Month"))
        .agg(
            F.sum("Units_Sold").alias("sold"),
            F.sum("Inventory_Level").alias("level_sum"),
            F.count("Inventory_Level").alias("levels"),
        )
    )
    merged = (
        with_regions(per_store, model.store)
        .groupBy(SR, "Product_ID", "Month")
        .agg(
            F.sum("sold").alias("sold"),
            F.sum("level_sum").alias("level_sum"),
            F.sum("levels").alias("levels"),
        )
    )
    return merged.select(SR, "Product_ID", "Month", _age_ratio().alias("Stock_To_Sales"))


def sell_through(model: StarModel) -> DataFrame:
    """Units sold as a percentage of units ordered per pair; over 100 is kept."""
    per_store = model.fact.groupBy("Store_ID", "Product_ID").agg(
        F.sum("Units_Sold").alias("sold"), F.sum("Units_Ordered").alias("ordered")
    )
    merged = (
        with_regions(per_store, model.store)
        .groupBy(SR, "Product_ID")
        .agg(F.sum("sold").alias("Units_Sold_Total"), F.sum("ordered").alias("Units_Ordered_Total"))
    )
    return merged.select(
        SR,
        "Product_ID",
        "Units_Sold_Total",
        "Units_Ordered_Total",
        exact_ratio(F.col("Units_Sold_Total") * 100, "Units_Ordered_Total", 2).alias("Sell_Through_Pct"),
    )


def days_sales_in_inventory(model: StarModel) -> DataFrame:
    """Average stock over average daily sales per pair, 4 places (parsed dates only)."""
    state = pair_day_state(model)
    dsi = exact_ratio(exact_product("level_sum", "days"), exact_product("levels", "sold"), 4)
    return state.select(SR, "Product_ID", dsi.alias("Days_Sales_In_Inventory"))


def weeks_on_hand(model: StarModel) -> DataFrame:
    """Latest stock over average weekly sales per pair, 4 places."""
    state = pair_day_state(model).where(F.col("Latest_Stock").isNotNull())
    woh = exact_ratio(F.col("Latest_Stock") * F.col("days"), F.col("sold") * 7, 4)
    return state.select(SR, "Product_ID", "Latest_Stock", woh.alias("Weeks_On_Hand"))


def backorder_rate(model: StarModel) -> DataFrame:
    """Unmet forecast demand as a percentage of forecast per pair.

    A proxy for backorders: the feed has no customer orders, so demand the
    forecast expected but sales did not meet stands in for them.
    """
    both = model.fact.where(F.col("Demand_Forecast").isNotNull() & F.col("Units_Sold").isNotNull())
    unmet = F.greatest(F.col("Demand_Forecast") - F.col("Units_Sold"), F.lit(0))
    per_store = both.groupBy("Store_ID", "Product_ID").agg(
        F.sum("Demand_Forecast").alias("forecast"), F.sum(unmet).alias("unmet")
    )
    merged = (
        with_regions(per_store, model.store)
        .groupBy(SR, "Product_ID")
        .agg(F.sum("forecast").alias("forecast"), F.sum("unmet").alias("unmet"))
    )
    return merged.select(
        SR,
        "Product_ID",
        F.col("forecast").cast("decimal(17,2)").alias("Forecast_Total"),
        F.col("unmet").cast("decimal(17,2)").alias("Unmet_Total"),
        exact_ratio(hundredths("unmet") * 100, hundredths("forecast"), 2).alias("Backorder_Rate_Pct"),
    )


def _moves(days: DataFrame, key: str) -> DataFrame:
    """Change in level and days elapsed since the previous day, per (key, Product_ID)."""
    w = Window.partitionBy(key, "Product_ID").orderBy("Date")
    return days.select(
        key,
        "Product_ID",
        "Date",
        "Inventory_Level",
        (F.col("Inventory_Level") - F.lag("Inventory_Level").over(w)).alias("Level_Change"),
        F.datediff(F.col("Date"), F.lag("Date").over(w)).alias("Days_Elapsed"),
    )


def stock_movement(model: StarModel) -> DataFrame:
    """Day-to-day change in stock per pair, with days elapsed since the previous report.

    One row per pair and parsed date, holding the highest level of that day.
    A label of one store code takes that code's movements, computed before
    the region join, so the window sorts each store's days once however many
    regions the store reports under. Labels shared by several dimension rows
    merge their days per label first. Either window runs per pair over at
    most one row per calendar day.
    """
    day = feed_date("Date")
    per_store = (
        model.fact.where(day.isNotNull() & F.col("Inventory_Level").isNotNull())
        .groupBy("Store_ID", "Product_ID", day.alias("Date"))
        .agg(F.max("Inventory_Level").alias("Inventory_Level"))
    )
    labels = label_sharing(model.store)
    alone = labels.where(F.col("label_rows") == 1).select("Store_ID", SR)
    shared = labels.where(F.col("label_rows") > 1).select("Store_ID", SR)
    per_code = _moves(per_store, "Store_ID").join(alone, "Store_ID").drop("Store_ID")
    per_label_days = (
        per_store.join(shared, "Store_ID")
        .groupBy(SR, "Product_ID", "Date")
        .agg(F.max("Inventory_Level").alias("Inventory_Level"))
    )
    columns = [SR, "Product_ID", "Date", "Inventory_Level", "Level_Change", "Days_Elapsed"]
    return per_code.select(*columns).unionByName(_moves(per_label_days, SR).select(*columns))


_PAIRS_SQL = f"""{STAR_CTES},
pairs AS (
    SELECT f.Product_ID, {label("s.Store_ID", "s.Region")} AS sr, SUM(f.Units_Sold) AS sold,
           SUM(f.Inventory_Level) AS lsum, COUNT(f.Inventory_Level) AS lcnt
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    GROUP BY 1, 2
)"""

# Units sold over average stock per product, all stores, no store join.
INVENTORY_TURNOVER_SQL = f"""{STAR_CTES},
g AS (
    SELECT Product_ID, SUM(Units_Sold) AS sold, SUM(Inventory_Level) AS lsum, COUNT(Inventory_Level) AS lcnt
    FROM fact GROUP BY Product_ID
)
SELECT Product_ID, {ratio("sold * lcnt", "lsum", 5)} AS Inventory_Turnover_Rate FROM g WHERE lcnt > 0"""

# Average reported stock per logical store and product.
AVG_INVENTORY_SQL = f"""{_PAIRS_SQL}
SELECT sr AS Store_Region_ID, Product_ID, {ratio("lsum", "lcnt", 2)} AS Avg_Inventory_Level FROM pairs"""

# Average stock over units sold per pair.
INVENTORY_AGE_SQL = f"""{_PAIRS_SQL}
SELECT sr AS Store_Region_ID, Product_ID, {ratio("lsum", "lcnt * sold", 4)} AS Inventory_Age_Ratio FROM pairs"""

_AGE_RANKING_SQL = f"""{_PAIRS_SQL},
ranked AS (
    SELECT Product_ID, sr AS Store_Region_ID, sold::BIGINT AS Total_Sales,
           {ratio("lsum", "lcnt", 4)} AS Avg_Stock, {ratio("lsum", "lcnt * sold", 4)} AS Inventory_Age_Ratio
    FROM pairs WHERE sold > 0
)"""

# Ten selling pairs with the lowest age ratio.
BEST_INVENTORY_AGE_SQL = f"""{_AGE_RANKING_SQL}
SELECT * FROM ranked
ORDER BY Inventory_Age_Ratio ASC NULLS FIRST, Product_ID ASC NULLS FIRST, Store_Region_ID ASC NULLS FIRST
LIMIT 10"""

# Ten selling pairs with the highest age ratio.
WORST_INVENTORY_AGE_SQL = f"""{_AGE_RANKING_SQL}
SELECT * FROM ranked
ORDER BY Inventory_Age_Ratio DESC NULLS LAST, Product_ID ASC NULLS FIRST, Store_Region_ID ASC NULLS FIRST
LIMIT 10"""

# Each pair flagged against mean +- population deviation of the age ratios.
PERFORMANCE_FLAGS_SQL = f"""{_PAIRS_SQL},
scored AS (
    SELECT Product_ID, sr AS Store_Region_ID, sold::BIGINT AS Total_Sales, {ratio("lsum", "lcnt", 4)} AS Avg_Stock,
           CASE WHEN sold <> 1 THEN {ratio("lsum", "lcnt * sold", 4)} END AS Inventory_Age_Ratio
    FROM pairs
),
t AS (
    SELECT SUM(round(Inventory_Age_Ratio * 10000)::HUGEINT) AS total,
           SUM(round(Inventory_Age_Ratio * 10000)::HUGEINT * round(Inventory_Age_Ratio * 10000)::HUGEINT) AS squares,
           COUNT(Inventory_Age_Ratio) AS n
    FROM scored
),
stats AS (
    SELECT CASE WHEN n > 0 THEN total::DOUBLE / n / 10000.0 END AS m,
           CASE WHEN n > 0 THEN sqrt(greatest((squares * n - total * total)::DOUBLE, 0.0)) / n / 10000.0 END AS s,
           {ratio("total", "n * 10000", 4)} AS Avg_Threshold
    FROM t
)
SELECT Product_ID, Store_Region_ID, Total_Sales, Avg_Stock, Inventory_Age_Ratio, Avg_Threshold,
       round(s, 4) AS Std_Dev,
       CASE WHEN Inventory_Age_Ratio > m + s THEN 'Inefficient - Overstocked & Slow'
            WHEN Inventory_Age_Ratio < m - s THEN 'Efficient - Fast-Moving'
            ELSE 'Moderate' END AS Performance_Flag
FROM scored, stats
ORDER BY Inventory_Age_Ratio DESC NULLS LAST"""

# Average stock over units sold per pair and calendar month.
STOCK_TO_SALES_SQL = f"""{STAR_CTES},
g AS (
    SELECT {label("s.Store_ID", "s.Region")} AS sr, f.Product_ID,
           date_trunc('month', {parsed("f.Date")})::DATE AS Month,
           SUM(f.Units_Sold) AS sold, SUM(f.Inventory_Level) AS lsum, COUNT(f.Inventory_Level) AS lcnt
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    WHERE {parsed("f.Date")} IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT sr AS Store_Region_ID, Product_ID, Month, {ratio("lsum", "lcnt * sold", 4)} AS Stock_To_Sales FROM g"""

# Units sold as a percentage of units ordered per pair.
SELL_THROUGH_SQL = f"""{STAR_CTES},
g AS (
    SELECT {label("s.Store_ID", "s.Region")} AS sr, f.Product_ID,
           SUM(f.Units_Sold) AS sold, SUM(f.Units_Ordered) AS ordered
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    GROUP BY 1, 2
)
SELECT sr AS Store_Region_ID, Product_ID, sold::BIGINT AS Units_Sold_Total, ordered::BIGINT AS Units_Ordered_Total,
       {ratio("sold * 100", "ordered", 2)} AS Sell_Through_Pct
FROM g"""

# Average stock over average daily sales per pair, parsed dates only.
DAYS_SALES_IN_INVENTORY_SQL = f"""{PAIR_STATE_SQL}
SELECT sr AS Store_Region_ID, Product_ID, {ratio("lsum * days", "lcnt * sold", 4)} AS Days_Sales_In_Inventory
FROM st"""

# Latest stock over average weekly sales per pair.
WEEKS_ON_HAND_SQL = f"""{PAIR_STATE_SQL}
SELECT sr AS Store_Region_ID, Product_ID, Latest_Stock, {ratio("Latest_Stock * days", "sold * 7", 4)} AS Weeks_On_Hand
FROM st WHERE Latest_Stock IS NOT NULL"""

# Unmet forecast demand as a percentage of forecast per pair.
BACKORDER_RATE_SQL = f"""{STAR_CTES},
g AS (
    SELECT {label("s.Store_ID", "s.Region")} AS sr, f.Product_ID,
           SUM(f.Demand_Forecast) AS fc, SUM(greatest(f.Demand_Forecast - f.Units_Sold, 0)) AS unmet
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    WHERE f.Demand_Forecast IS NOT NULL AND f.Units_Sold IS NOT NULL
    GROUP BY 1, 2
)
SELECT sr AS Store_Region_ID, Product_ID, fc::DECIMAL(17,2) AS Forecast_Total, unmet::DECIMAL(17,2) AS Unmet_Total,
       {ratio(cents("unmet") + " * 100", cents("fc"), 2)} AS Backorder_Rate_Pct
FROM g"""

# Day-to-day change in the highest daily level per pair.
STOCK_MOVEMENT_SQL = f"""{STAR_CTES},
g AS (
    SELECT {label("s.Store_ID", "s.Region")} AS sr, f.Product_ID, {parsed("f.Date")} AS d,
           MAX(f.Inventory_Level) AS lvl
    FROM fact f JOIN store s ON f.Store_ID = s.Store_ID
    WHERE {parsed("f.Date")} IS NOT NULL AND f.Inventory_Level IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT sr AS Store_Region_ID, Product_ID, d AS Date, lvl AS Inventory_Level,
       (lvl - lag(lvl) OVER w)::INTEGER AS Level_Change,
       (d - lag(d) OVER w)::INTEGER AS Days_Elapsed
FROM g WINDOW w AS (PARTITION BY sr, Product_ID ORDER BY d)"""
