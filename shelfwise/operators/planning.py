"""Planning stock: what to hold in reserve, what no longer sells, what empty shelves and suppliers cost.

Pairs are a product in a logical store (``Store_ID-Region``); pairs without a
product, store code or region are left out. Supply terms hold from their
``valid_from`` until the product's next terms begin; reports use those in force
on the feed's last day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import exact_ratio, feed_date, hundredths, month_start
from shelfwise.functions.measures import exact_product
from shelfwise.functions.sqltext import STAR_CTES, cents, label, parsed, ratio
from shelfwise.operators.efficiency import EFFICIENT, INEFFICIENT, MODERATE, PERFORMANCE_FLAGS_SQL, performance_flags
from shelfwise.operators.pairs import SR, daily_pair_grain, latest_key, latest_level, store_code_state, summarise_pairs
from shelfwise.operators.snapshots import UPSERT_LATEST_SNAPSHOTS_SQL
from shelfwise.sources.model import StarModel


def current_terms(model: StarModel, terms: DataFrame) -> DataFrame:
    """Product_ID with the supplier, cost and lead time in force on the feed's last parsed day.

    Of terms that begin on one day, those with the greatest ``term_id`` hold.
    """
    last_day = model.fact.agg(F.max(feed_date("Date"))).scalar()
    held = F.struct("supplier_code", "unit_cost", "lead_time_days")
    return (
        terms.where(F.col("product_id").isNotNull() & (F.col("valid_from") <= last_day))
        .groupBy(F.col("product_id").alias("Product_ID"))
        .agg(F.max_by(held, F.struct("valid_from", "term_id")).alias("held"))
        .select("Product_ID", "held.*")
    )


def _named_pairs(model: StarModel, summarise) -> DataFrame:
    daily = daily_pair_grain(model.fact.where(F.col("Product_ID").isNotNull()))
    return summarise_pairs(daily, model.store.where(F.col("Region").isNotNull()), summarise)


def _units() -> Column:
    return F.coalesce("day_sold", F.lit(0).cast("long"))


def safety_stock(model: StarModel, terms: DataFrame, service_factor: float = 1.645, lead_time_days: int = 3) -> DataFrame:
    """Reserve that covers varying demand over the lead time, and the reorder point with it.

    ``service_factor`` standard deviations of daily sales, times the square
    root of the lead time; 1.645 keeps 95 % of lead times free of stockouts.
    ``lead_time_days`` stands in where no positive lead time is agreed, and
    gives the fixed reorder point beside it.
    """

    def demand(days: DataFrame, owner: str) -> DataFrame:
        return days.groupBy(owner, "Product_ID").agg(
            F.sum(_units()).alias("sold"),
            F.sum(exact_product(_units(), _units())).alias("squares"),
            F.count(F.lit(1)).alias("days"),
        )

    lead = F.when(F.col("lead_time_days") > 0, F.col("lead_time_days")).otherwise(F.lit(lead_time_days)).cast("int")
    mean = F.col("sold").cast("double") / F.col("days")
    deviation = F.sqrt((exact_product("days", "squares") - exact_product("sold", "sold")).cast("double")) / F.col("days")
    pairs = _named_pairs(model, demand).join(current_terms(model, terms), "Product_ID", "left")
    return (
        pairs.select(SR, "Product_ID", mean.alias("Avg_Daily_Sales"), lead.alias("Lead_Time_Days"), deviation.alias("deviation"))
        .withColumn("Safety_Stock", service_factor * F.col("deviation") * F.sqrt("Lead_Time_Days"))
        .withColumn("Reorder_Point", F.col("Lead_Time_Days") * F.col("Avg_Daily_Sales") + F.col("Safety_Stock"))
        .withColumn("Fixed_Reorder_Point", lead_time_days * F.col("Avg_Daily_Sales"))
        .drop("deviation")
    )


def replenishment_plan(model: StarModel, terms: DataFrame, lead_time_days: int = 3, cover_days: int = 7) -> DataFrame:
    """What to order for each store and product whose stock won't last until an order arrives.

    Demand is the larger of the daily sales and the daily forecast. An order
    fills the stock up to what is needed over the lead time and ``cover_days``
    more. ``lead_time_days`` stands in where no positive lead time is agreed.
    Products without known terms stay in the plan, without supplier and cost.
    """
    pairs = store_code_state(model)
    lead = F.when(F.col("lead_time_days") > 0, F.col("lead_time_days")).otherwise(F.lit(lead_time_days)).cast("int")
    demand = F.greatest(exact_product("sold", F.lit(100)), "forecast_c", F.lit(0).cast("decimal(38,0)"))
    needed = pairs.join(current_terms(model, terms), "Product_ID", "left").select(
        F.trim("supplier_code").alias("Supplier_Code"),
        "Store_ID",
        "Product_ID",
        latest_level(F.col("latest")).alias("Latest_Stock"),
        lead.alias("Lead_Time_Days"),
        "unit_cost",
        demand.alias("demand"),
        (F.col("days") * 100).alias("parts"),
    )
    # Demand and stock are compared in hundredths of a unit, times the days.
    held = exact_product("Latest_Stock", "parts")
    missing = exact_product(F.col("Lead_Time_Days") + cover_days, "demand") - held
    units = F.call_function("div", missing + F.col("parts") - 1, F.col("parts").cast("decimal(38,0)"))
    return needed.where(held < exact_product("Lead_Time_Days", "demand")).select(
        "Supplier_Code",
        "Store_ID",
        "Product_ID",
        "Latest_Stock",
        "Lead_Time_Days",
        units.alias("Order_Units"),
        (units * F.col("unit_cost")).cast("decimal(38,2)").alias("Order_Cost"),
    )


def dead_stock(model: StarModel, terms: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Pairs in stock that sold nothing on their last ``quiet_days`` reported days, and the money tied up in them."""

    def quiet(days: DataFrame, owner: str) -> DataFrame:
        # A pair has at most one row for each calendar day here.
        pair = Window.partitionBy(owner, "Product_ID")
        dated = days.withColumn("last_sale", F.max(F.when(F.col("day_sold_max") > 0, F.col("day"))).over(pair))
        return dated.groupBy(owner, "Product_ID").agg(
            F.max(latest_key(F.col("day"), F.col("day_level_max"))).alias("latest"),
            F.max("last_sale").alias("Last_Sale_Date"),
            F.count_if(F.col("last_sale").isNull() | (F.col("day") > F.col("last_sale"))).alias("quiet"),
        )

    stock = latest_level(F.col("latest"))
    held = _named_pairs(model, quiet).where((F.col("quiet") >= quiet_days) & (stock > 0))
    return held.join(current_terms(model, terms), "Product_ID", "left").select(
        SR,
        "Product_ID",
        stock.alias("Latest_Stock"),
        "Last_Sale_Date",
        (stock * F.col("unit_cost")).cast("decimal(38,2)").alias("Stock_Cost"),
    )


def stockout_lost_sales(model: StarModel) -> DataFrame:
    """Units likely lost on days without stock: a pair's average on days with stock, less what it sold.

    Days without a stock level are skipped. A day on which more than the
    average was sold lost nothing.
    """
    stocked = F.col("day_level_max") > 0

    def shortage(days: DataFrame, owner: str) -> DataFrame:
        # The list holds a number for each calendar day without stock at most.
        return days.where(F.col("day_level_max").isNotNull()).groupBy(owner, "Product_ID").agg(
            F.sum(F.when(stocked, _units())).alias("sold"),
            F.count_if(stocked).alias("days"),
            F.collect_list(F.when(~stocked, _units())).alias("out"),
        )

    nothing = F.lit(0).cast("decimal(38,0)")
    missed = F.aggregate("out", nothing, lambda sum_, units: sum_ + F.greatest(F.col("sold") - exact_product("days", units), nothing))
    return _named_pairs(model, shortage).where(F.size("out") > 0).select(
        SR,
        "Product_ID",
        F.size("out").cast("long").alias("Stockout_Days"),
        exact_ratio("sold", "days", 2).alias("Avg_Stocked_Sales"),
        exact_ratio(missed, "days", 2).alias("Lost_Units"),
    )


def supplier_performance(model: StarModel, terms: DataFrame) -> DataFrame:
    """How each supplier's pairs fare in ``performance_flags``. Products without a known supplier form one NULL supplier."""
    supplier = current_terms(model, terms).select("Product_ID", F.trim("supplier_code").alias("Supplier_Code"))

    def flagged(flag: str) -> Column:
        return F.count_if(F.col("Performance_Flag") == flag)

    age = F.round(F.col("Inventory_Age_Ratio") * 10_000).cast("decimal(38,0)")
    return (
        performance_flags(model)
        .join(supplier, "Product_ID", "left")
        .groupBy("Supplier_Code")
        .agg(
            F.count_distinct("Product_ID").alias("Products"),
            F.count(F.lit(1)).alias("Pairs"),
            flagged(INEFFICIENT).alias("Inefficient_Pairs"),
            flagged(EFFICIENT).alias("Efficient_Pairs"),
            flagged(MODERATE).alias("Moderate_Pairs"),
            exact_ratio(F.sum(age), F.count(age) * 10_000, 4).alias("Avg_Age_Ratio"),
        )
    )


def forecast_bias_by_store(model: StarModel) -> DataFrame:
    """Mean signed and absolute forecast error per store code and month; positive where the forecast was too high."""
    day = feed_date("Date")
    error = hundredths("Demand_Forecast") - F.col("Units_Sold").cast("long") * 100
    known = model.fact.where(day.isNotNull() & error.isNotNull())
    sums = known.groupBy("Store_ID", month_start(day).alias("Month")).agg(
        F.count(F.lit(1)).alias("Snapshots"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("size")
    )
    return sums.select(
        "Store_ID",
        "Month",
        "Snapshots",
        exact_ratio("error", F.col("Snapshots") * 100, 4).alias("Bias"),
        exact_ratio("size", F.col("Snapshots") * 100, 4).alias("Mean_Abs_Error"),
    )


_TERMS_CTE = f"""terms AS (
    SELECT product_id AS p, trim(supplier_code, ' ') AS supplier, unit_cost, lead_time_days FROM supply_terms
    WHERE product_id IS NOT NULL AND valid_from <= (SELECT MAX({parsed()}) FROM inventory_forecasting)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, term_id DESC) = 1
)"""

_PAIR_DAYS_SQL = f"""{STAR_CTES},
{_TERMS_CTE},
labels AS (SELECT DISTINCT Store_ID, {label()} AS sr FROM store WHERE {label()} IS NOT NULL),
pair_days AS (
    SELECT sr, Product_ID, {parsed()} AS d, coalesce(SUM(Units_Sold), 0) AS units, MAX(Units_Sold) AS most,
           MAX(Inventory_Level) AS level
    FROM fact JOIN labels USING (Store_ID)
    WHERE Product_ID IS NOT NULL AND {parsed()} IS NOT NULL
    GROUP BY ALL
)"""

# Reserve and reorder points; agrees with the report but for the last digits of its doubles.
SAFETY_STOCK_SQL = f"""{_PAIR_DAYS_SQL},
demand AS (
    SELECT sr, Product_ID, AVG(units) AS mean, stddev_pop(units) AS s,
           ANY_VALUE(CASE WHEN lead_time_days > 0 THEN lead_time_days ELSE 3 END) AS lead
    FROM pair_days LEFT JOIN terms ON Product_ID = p
    GROUP BY sr, Product_ID
)
SELECT sr AS Store_Region_ID, Product_ID, mean AS Avg_Daily_Sales, lead AS Lead_Time_Days,
       1.645 * s * sqrt(lead) AS Safety_Stock, lead * mean + 1.645 * s * sqrt(lead) AS Reorder_Point,
       3 * mean AS Fixed_Reorder_Point
FROM demand"""

# Orders over the merged snapshots of history and increment.
REPLENISHMENT_PLAN_SQL = f"""
WITH merged AS ({UPSERT_LATEST_SNAPSHOTS_SQL}),
dated AS (SELECT *, {parsed()} AS d FROM merged WHERE {parsed()} IS NOT NULL),
terms AS (
    SELECT * FROM supply_terms WHERE product_id IS NOT NULL AND valid_from <= (SELECT MAX(d) FROM dated)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, term_id DESC) = 1
),
pairs AS (
    SELECT Store_ID, Product_ID, greatest(0, 100 * SUM(Units_Sold), SUM({cents("Demand_Forecast")}))::HUGEINT AS demand,
           100 * COUNT(DISTINCT d) AS parts, MAX({{'d': d, 'l': Inventory_Level}}) FILTER (WHERE Inventory_Level IS NOT NULL) AS latest
    FROM dated GROUP BY Store_ID, Product_ID
),
needed AS (
    SELECT p.*, latest.l AS stock, trim(supplier_code, ' ') AS supplier, unit_cost,
           CASE WHEN lead_time_days > 0 THEN lead_time_days ELSE 3 END AS lead
    FROM pairs p LEFT JOIN terms t ON p.Product_ID = t.product_id
),
orders AS (SELECT *, ((lead + 7) * demand - stock * parts + parts - 1) // parts AS units FROM needed WHERE stock * parts < lead * demand)
SELECT supplier AS Supplier_Code, Store_ID, Product_ID, stock AS Latest_Stock, lead AS Lead_Time_Days, units::BIGINT AS Order_Units,
       (units::BIGINT * unit_cost)::DECIMAL(38,2) AS Order_Cost
FROM orders"""

# Pairs in stock without a sale on their last seven reported days.
DEAD_STOCK_SQL = f"""{_PAIR_DAYS_SQL},
numbered AS (SELECT *, row_number() OVER (PARTITION BY sr, Product_ID ORDER BY d DESC) AS back FROM pair_days),
last AS (
    SELECT sr, Product_ID, arg_max(level, d) FILTER (WHERE level IS NOT NULL) AS stock, MAX(d) FILTER (WHERE most > 0) AS sale
    FROM numbered
    GROUP BY sr, Product_ID
    HAVING COUNT(*) >= 7 AND COUNT(*) FILTER (WHERE back <= 7 AND most > 0) = 0
)
SELECT sr AS Store_Region_ID, Product_ID, stock AS Latest_Stock, sale AS Last_Sale_Date,
       (stock * unit_cost)::DECIMAL(38,2) AS Stock_Cost
FROM last LEFT JOIN terms ON Product_ID = p
WHERE stock > 0"""

# Average sales on days with stock, and what days without stock fell short of them.
STOCKOUT_LOST_SALES_SQL = f"""{_PAIR_DAYS_SQL},
stocked AS (
    SELECT sr, Product_ID, SUM(units) FILTER (WHERE level > 0) AS sold, COUNT(*) FILTER (WHERE level > 0) AS n
    FROM pair_days GROUP BY sr, Product_ID
),
missed AS (
    SELECT sr, Product_ID, sold, n, COUNT(*) AS days, SUM(greatest(sold - n * units, 0)) AS lost
    FROM pair_days JOIN stocked USING (sr, Product_ID)
    WHERE level <= 0
    GROUP BY ALL
)
SELECT sr AS Store_Region_ID, Product_ID, days AS Stockout_Days, {ratio("sold", "n", 2)} AS Avg_Stocked_Sales,
       {ratio("lost", "n", 2)} AS Lost_Units
FROM missed"""

# The flags of each supplier's pairs.
SUPPLIER_PERFORMANCE_SQL = f"""WITH {_TERMS_CTE},
flags AS ({PERFORMANCE_FLAGS_SQL})
SELECT supplier AS Supplier_Code, COUNT(DISTINCT Product_ID) AS Products, COUNT(*) AS Pairs,
       COUNT(*) FILTER (WHERE Performance_Flag = '{INEFFICIENT}') AS Inefficient_Pairs,
       COUNT(*) FILTER (WHERE Performance_Flag = '{EFFICIENT}') AS Efficient_Pairs,
       COUNT(*) FILTER (WHERE Performance_Flag = '{MODERATE}') AS Moderate_Pairs,
       {ratio("SUM(round(Inventory_Age_Ratio * 10000)::HUGEINT)", "COUNT(Inventory_Age_Ratio) * 10000", 4)} AS Avg_Age_Ratio
FROM flags LEFT JOIN terms ON Product_ID = p
GROUP BY supplier"""

# Signed and absolute forecast error per store code and month.
FORECAST_BIAS_BY_STORE_SQL = f"""
WITH errors AS (
    SELECT Store_ID, date_trunc('month', {parsed()})::DATE AS Month, {cents("Demand_Forecast")} - 100 * Units_Sold AS e
    FROM inventory_forecasting
    WHERE {parsed()} IS NOT NULL AND Demand_Forecast IS NOT NULL AND Units_Sold IS NOT NULL
)
SELECT Store_ID, Month, COUNT(*) AS Snapshots, {ratio("SUM(e)", "COUNT(*) * 100", 4)} AS Bias,
       {ratio("SUM(abs(e))", "COUNT(*) * 100", 4)} AS Mean_Abs_Error
FROM errors
GROUP BY Store_ID, Month"""
