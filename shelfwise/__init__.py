"""shelfwise: retail inventory analytics on Spark.

A flat daily feed of stock, sales, orders, forecasts and weather is split
into a star schema (``shelfwise.sources``) and answered with composable
DataFrame reports (``shelfwise.operators``): movers, reorder points and
alerts, turnover and stock age, efficiency flags, calendar and weather
demand, revenue, valuation and the dashboard's KPI tables. Jobs that load,
merge, audit and report live in ``shelfwise.plans``; continuous loads in
``shelfwise.streaming``.
"""

from shelfwise.sources.feed import read_feed
from shelfwise.sources.model import StarModel, normalize, read_model, write_model

__all__ = ["StarModel", "normalize", "read_feed", "read_model", "write_model"]
