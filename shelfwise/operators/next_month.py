"""Next month's sales for every store and product, and totals that add up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.sources.keyed_model import keyed_tables

PAIR = ["Store_ID", "Product_ID"]
LEVELS = ["Region", "Store_ID", "Category", "Product_ID"]
FEATURES = ["quarter", "last_month", "year_ago", "months", "month_of_year"]


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def monthly_examples(facts: DataFrame, month: dt.date) -> DataFrame:
    """A row for each pair and month after its first one, up to ``month``, with what was known before that month.

    All figures but ``units`` (the month's own sales) are shares of ``usual``,
    the mean monthly sales of the twelve months before, so that pairs of any
    size teach the same lesson. Months without sales count as zero.
    """
    known = facts.where(F.col("Date") < F.lit(month)).select(*PAIR, _month_number(F.col("Date")).alias("at"), "Units_Sold")
    sold = known.groupBy(*PAIR, "at").agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("units"))
    until = _month_number(F.lit(month))
    every = sold.groupBy(*PAIR).agg(F.min("at").alias("since")).select(*PAIR, F.explode(F.sequence("since", until)).alias("at"), F.lit(0).alias("units"))
    months = Window.partitionBy(*PAIR).orderBy("at")

    def mean(first: int, last: int) -> Column:
        return F.avg("units").over(months.rangeBetween(first, last))

    rows = sold.unionByName(every).groupBy(*PAIR, "at").agg(F.sum("units").alias("units"))
    usual = (F.sum("units").over(months.rangeBetween(-12, -1)) / 12).alias("usual")
    rows = rows.select(*PAIR, "at", "units", usual, mean(-3, -1).alias("quarter"), mean(-1, -1).alias("last_month"), mean(-12, -12).alias("year_ago"), F.count("*").over(months.rangeBetween(-12, -1)).alias("months"))
    shares = {c: F.coalesce(F.try_divide(c, "usual"), F.lit(0.0)) for c in ("quarter", "last_month", "year_ago")}
    return rows.where("usual IS NOT NULL").withColumns(shares).withColumn("month_of_year", F.pmod("at", F.lit(12)))


def train_month_model(examples: DataFrame, trees: int = 20, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees that learn a month's sales as a multiple of the usual ones, from all months sold.

    Absolute errors count, weighted by the usual sales, as they do for planned units.
    """
    train = examples.where("usual > 0").withColumn("label", F.col("units") / F.col("usual"))
    if train.isEmpty():
        raise ValueError("the feed has no sales to learn from")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    boosted = GBTRegressor(lossType="absolute", maxIter=trees, maxDepth=3, stepSize=0.2, weightCol="usual", seed=seed)
    return Pipeline(stages=[assembler, boosted]).fit(train)


def next_month_demand(feed: DataFrame, model_path: str, month: dt.date = dt.date(2024, 12, 1), keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table) -> DataFrame:
    """Units that will be sold in ``month``, learned from earlier days only, for every level of the drill-down.

    The model is saved to ``model_path``. ``Level`` 0 is the whole chain, 1 a
    region, 2 a store, 3 its category and 4 its product; columns below a row's
    level are NULL. Pairs are forecast in hundredths of a unit, so every row is
    the exact sum of those below it. Training and forecasting read the same
    examples; ``keep`` may write them, given with a name, and return them read
    back, so that they are worked out only once.
    """
    tables = keyed_tables(feed)
    examples = keep(monthly_examples(tables["fact"], month), "examples")
    current = F.col("at") == _month_number(F.lit(month))
    train_month_model(examples.where(~current)).write().save(model_path)
    scored = PipelineModel.load(model_path).transform(examples.where(current))
    units = F.round(F.greatest(F.col("prediction") * F.greatest("usual", F.lit(0.0)), F.lit(0.0)), 2).cast("decimal(28,2)")
    pairs = scored.select(*PAIR, units.alias("units")).join(tables["store"], "Store_ID", "left").join(tables["product"], "Product_ID", "left")
    rolled = pairs.rollup(*LEVELS).agg(F.sum("units").cast("double").alias("Forecast_Units"), *(F.grouping(c).alias(f"no_{c}") for c in LEVELS))
    level = F.lit(len(LEVELS)) - sum(F.col(f"no_{c}").cast("int") for c in LEVELS)
    return rolled.where("Forecast_Units IS NOT NULL").select(level.cast("int").alias("Level"), *LEVELS, "Forecast_Units")
