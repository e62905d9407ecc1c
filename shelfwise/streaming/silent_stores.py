"""Alerts for stores that have stopped reporting.

A silence is a gap of more than ``SILENCE`` between rows of a store. No such gap
fits inside a period of that length, so the stream keeps only the first and the
last arrival of each store in each period. Late rows, repeated rows and replayed
batches can only widen these, so the order of arrival doesn't matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from shelfwise.sources.keyed_model import clean_text
from shelfwise.streaming.feed_stream import BatchLog, run_batches

SILENCE = dt.timedelta(hours=48)

_ARRIVALS = "Store_ID string, period long, first timestamp, last timestamp"


def stream_silent_stores(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep the arrivals of each store, and add the alerts standing after each batch to ``root/alerts``."""
    log, alerts = BatchLog(f"{root}/arrivals"), BatchLog(f"{root}/alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        period = F.floor(F.unix_seconds("received_at") / int(SILENCE.total_seconds()))
        arrivals = batch.groupBy(clean_text("Store_ID").alias("Store_ID"), period.alias("period"))
        log.write(arrivals.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")), batch_id)
        alerts.write(silent_stores_view(batch.sparkSession, root).where("Silent_Until IS NULL").drop("Silent_Until"), batch_id)

    return run_batches(stream, f"{root}/checkpoint", handle, once)


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised so far, also those that later rows have cleared."""
    return BatchLog(f"{root}/alerts").read(spark, "Store_ID string, Silent_From timestamp").distinct()


def silent_stores_view(spark: SparkSession, root: str) -> DataFrame:
    """All silences so far. Those that still last at the newest arrival of any row have no ``Silent_Until``."""
    arrivals = BatchLog(f"{root}/arrivals").read(spark, _ARRIVALS)
    newest = arrivals.agg(F.max("last")).scalar()
    periods = arrivals.where("Store_ID IS NOT NULL").groupBy("Store_ID", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("Store_ID").orderBy("period"))
    gaps = periods.select("Store_ID", F.col("last").alias("Silent_From"), following.alias("Silent_Until"))
    return gaps.where(F.coalesce("Silent_Until", newest) > F.col("Silent_From") + F.lit(SILENCE))


# Gaps of more than 48 hours between the rows of a store, or between its last row and the newest of all.
STREAM_SILENT_STORES_SQL = """
WITH rows_of AS (SELECT nullif(upper(trim(Store_ID, ' ')), '') AS s, received_at AS t FROM inventory_forecasting),
gaps AS (SELECT s, t, lead(t) OVER (PARTITION BY s ORDER BY t) AS u FROM rows_of WHERE s IS NOT NULL)
SELECT s AS Store_ID, t AS Silent_From, u AS Silent_Until FROM gaps
WHERE coalesce(u, (SELECT max(t) FROM rows_of)) > t + INTERVAL 48 HOURS"""
