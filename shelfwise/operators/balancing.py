"""Moving surplus stock to stores that lack the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import exact_product, hundredths
from shelfwise.operators.pairs import latest_key, latest_level
from shelfwise.sources.keyed_model import LOAD_KEYED_MODEL_SQL, keyed_tables


def stock_balance(feed: DataFrame, lead_time_days: int = 3, cover_days: int = 7) -> DataFrame:
    """Units that each store lacks or can spare of each product.

    A store needs ``lead_time_days`` of the larger of daily sales and forecast,
    and can spare what goes beyond ``cover_days`` of it. Returns ``Store_ID``,
    ``Product_ID``, ``Missing`` and ``Spare``; pairs without a stock level are
    left out.
    """
    per_pair = keyed_tables(feed)["fact"].groupBy("Store_ID", "Product_ID").agg(
        F.max(latest_key(F.col("Date"), F.col("Inventory_Level"))).alias("latest"),
        F.sum("Units_Sold").alias("sold"),
        F.sum(hundredths("Demand_Forecast")).alias("forecast_c"),
        F.count("*").alias("days"),
    )
    # Both sides in hundredths of a unit, times the days.
    demand = F.greatest(F.lit(0), F.col("sold") * 100, "forecast_c")
    day = F.col("days") * 100
    stock = exact_product(latest_level(F.col("latest")), day)

    def whole(units, rest=0):
        return F.call_function("div", F.greatest(units + rest, F.lit(0)), day)

    missing = F.when(demand * lead_time_days > stock, whole(demand * lead_time_days - stock, day - 1)).otherwise(0)
    return per_pair.where("latest IS NOT NULL").select(
        "Store_ID", "Product_ID", missing.cast("long").alias("Missing"), whole(stock - demand * cover_days).alias("Spare")
    )


def stock_transfer_plan(feed: DataFrame) -> DataFrame:
    """Which store sends how many units to which; without ``From_Store_ID`` they are to be ordered.

    Spare and missing units of a product line up, largest amounts first, and
    the nth spare one goes to the nth missing one. Both lines are cut wherever
    a store's part ends in either of them. A product has one row for each store
    here, sorted by Spark, which spills long lines to disk.
    """
    balance = stock_balance(feed)
    sides = F.explode(F.array(F.struct(F.lit(True).alias("sends"), F.col("Spare").alias("units")), F.struct(F.lit(False).alias("sends"), F.col("Missing").alias("units"))))
    parts = balance.select("Store_ID", "Product_ID", sides.alias("side")).select("Store_ID", "Product_ID", "side.*").where("units > 0")
    line = Window.partitionBy("Product_ID", "sends").orderBy(F.desc("units"), "Store_ID").rowsBetween(Window.unboundedPreceding, 0)
    ends = parts.withColumn("end", F.sum("units").over(line))

    # Backwards, the last store met on each side is the one whose part holds the units before this end.
    backwards = Window.partitionBy("Product_ID").orderBy(F.desc("end"))

    def holder(sends: bool):
        return F.last(F.when(F.col("sends") == sends, F.col("Store_ID")), ignorenulls=True).over(backwards)

    cuts = ends.select(
        "Product_ID",
        holder(True).alias("From_Store_ID"),
        holder(False).alias("To_Store_ID"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("Units"),
    )
    return cuts.where(F.col("To_Store_ID").isNotNull() & (F.col("Units") > 0))


# Every spare and every missing unit as a row of its own, joined by its place in the line.
STOCK_TRANSFER_PLAN_SQL = (
    """
WITH both_feeds AS (SELECT * FROM inventory_forecasting UNION ALL SELECT * FROM feed_increment),
facts AS ("""
    + LOAD_KEYED_MODEL_SQL.replace("FROM inventory_forecasting", "FROM both_feeds")
    + """),
pairs AS (
    SELECT Store_ID, Product_ID, max({'d': Date, 'l': Inventory_Level}) FILTER (WHERE Inventory_Level IS NOT NULL).l AS stock,
           greatest(0, SUM(Units_Sold) * 100, (SUM(Demand_Forecast) * 100)::BIGINT)::HUGEINT AS demand, 100 * COUNT(*) AS day
    FROM facts GROUP BY ALL
),
balance AS (
    SELECT Store_ID, Product_ID, greatest(0, (3 * demand - stock * day + day - 1) // day) AS missing,
           greatest(0, (stock * day - 7 * demand) // day) AS spare
    FROM pairs WHERE stock IS NOT NULL
),
have AS (
    SELECT Product_ID, Store_ID, row_number() OVER (PARTITION BY Product_ID ORDER BY spare DESC, Store_ID) AS place
    FROM balance, range(spare::BIGINT) WHERE spare > 0
),
need AS (
    SELECT Product_ID, Store_ID, row_number() OVER (PARTITION BY Product_ID ORDER BY missing DESC, Store_ID) AS place
    FROM balance, range(missing::BIGINT) WHERE missing > 0
)
SELECT Product_ID, have.Store_ID AS From_Store_ID, need.Store_ID AS To_Store_ID, COUNT(*)::BIGINT AS Units
FROM need LEFT JOIN have USING (Product_ID, place) GROUP BY ALL"""
)
