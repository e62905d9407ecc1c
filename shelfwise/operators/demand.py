"""What moves demand: the weather, and lasting changes of a product's level.

Both reports use the facts of the keyed model, which has one row for each
store, product and day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import exact_product, exact_ratio
from shelfwise.functions.sqltext import ratio
from shelfwise.sources.keyed_model import LOAD_KEYED_MODEL_SQL, denormalised, keyed_tables

# A month has at most 31 rows of a pair, so this makes a whole number of every monthly mean.
_SCALE = math.lcm(*range(1, 32))


def weather_demand_effect(feed: DataFrame) -> DataFrame:
    """Units sold by category and weather against what the same products usually sell.

    The usual units of a row are the mean of its store and product in the same
    month. They are added up as whole multiples of a common fraction, so only
    the published figures are rounded.
    """
    rows = denormalised(keyed_tables(feed)).where(F.col("Units_Sold").isNotNull() & F.col("Weather_Condition").isNotNull())
    month = Window.partitionBy("Store_ID", "Product_ID", F.trunc("Date", "month"))
    parts = F.call_function("div", F.lit(_SCALE), F.count("*").over(month))
    usual = rows.select("Category", "Weather_Condition", "Units_Sold", exact_product(F.sum("Units_Sold").over(month), parts).alias("usual"))
    sums = usual.groupBy("Category", "Weather_Condition").agg(F.sum("Units_Sold").alias("Units_Sold"), F.sum("usual").alias("usual"))
    above = exact_product("Units_Sold", F.lit(_SCALE)) - F.col("usual")
    return sums.select(
        "Category",
        "Weather_Condition",
        "Units_Sold",
        exact_ratio("usual", F.lit(_SCALE), 2).alias("Usual_Units"),
        F.when(F.col("usual") > 0, exact_ratio(above * 100, "usual", 2)).alias("Effect_Pct"),
    )


def demand_shifts(feed: DataFrame, min_days: int = 14) -> DataFrame:
    """The days on which a product's daily sales moved to another level, with the mean before and after.

    A product's reported days are cut into runs of ``min_days`` or more so that
    the squared distances from each run's mean, and a price for each run, are
    least together. The price follows from how much sales vary from one day to
    the next. A product has one row a day here, so its days fit in one task.
    """
    facts = keyed_tables(feed)["fact"].where(F.col("Units_Sold").isNotNull())
    daily = facts.groupBy("Product_ID", "Date").agg(F.sum("Units_Sold").alias("units"))

    def find(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Date")
        units = days["units"].to_numpy()
        starts = level_shifts(units, min_days)
        bounds = [0, *starts, len(units)]
        means = [int(units[a:b].sum()) / (b - a) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pd.DataFrame({"Product_ID": days["Product_ID"].iloc[0], "Shift_Date": days["Date"].iloc[starts], "Units_Before": means[:-1], "Units_After": means[1:]})

    return daily.groupBy("Product_ID").applyInPandas(find, "Product_ID string, Shift_Date date, Units_Before double, Units_After double")


def level_shifts(values: np.ndarray, min_length: int) -> list[int]:
    """Where the runs after the first begin in the cheapest way to cut ``values`` into runs.

    Of equally cheap ways that with the fewest runs is taken, then the one with the earliest shift.
    """
    n = len(values)
    if n < 2 * min_length:
        return []
    steps = np.diff(values.astype(float))
    price = (steps @ steps) / (n - 1) * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred**2))
    # Sums of doubles differ in their last digits; costs closer than this are equal.
    equal = 1e-10 * (squares[-1] + price)

    # From the last run to the first: the least cost from a day on, its number of runs, and where its first run ends.
    cost, runs, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in [*range(n - min_length, min_length - 1, -1), 0]:
        ends = np.append(np.arange(start + min_length, n - min_length + 1), n)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + price + cost[ends]
        cheapest = ends[total <= total.min() + equal]
        end[start] = cheapest[np.argmin(runs[cheapest])]
        cost[start], runs[start] = total.min(), runs[end[start]] + 1
    shifts = []
    while (at := end[shifts[-1] if shifts else 0]) < n:
        shifts.append(int(at))
    return shifts


# Sales by category and weather; each row's usual units are looked up in the pair's month.
WEATHER_DEMAND_EFFECT_SQL = f"""
WITH facts AS ({LOAD_KEYED_MODEL_SQL}),
known AS (SELECT *, date_trunc('month', Date) AS m FROM facts WHERE Units_Sold IS NOT NULL AND Weather_Condition IS NOT NULL),
usual AS (SELECT Store_ID, Product_ID, m, SUM(Units_Sold)::HUGEINT * {_SCALE} // COUNT(*) AS u FROM known GROUP BY ALL),
sums AS (
    SELECT Category, Weather_Condition, SUM(Units_Sold)::BIGINT AS sold, SUM(u)::HUGEINT AS u
    FROM known JOIN usual USING (Store_ID, Product_ID, m) GROUP BY ALL
)
SELECT Category, Weather_Condition, sold AS Units_Sold, {ratio("u", str(_SCALE), 2)} AS Usual_Units,
       CASE WHEN u > 0 THEN {ratio(f"(sold::HUGEINT * {_SCALE} - u) * 100", "u", 2)} END AS Effect_Pct
FROM sums"""
