"""Dashboard filters: every mix of lists, and the model they leave."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product
from shelfwise.plans import runs
from shelfwise.sources.feed import history
from shelfwise.sources.model import normalize
from .tables import feed_rows, write_tables

FEED = """
2023-01-10,S1,North,P1,Toys,10.00,50,4,0,1.00,Sunny,Winter
2023-01-11,S1,North,P2,Food,10.00,50,5,0,1.00,Sunny,Winter
N/A,S1,North,P2,Food,10.00,50,7,0,1.00,Sunny,Winter
2023-01-11,S2,North,P1,Toys,10.00,50,NULL,0,1.00,Sunny,Winter
2023-01-12,NULL,North,P3,NULL,10.00,50,3,0,1.00,Sunny,Winter
2023-01-12,S2,North,NULL,Toys,10.00,50,2,0,1.00,Sunny,Winter
"""


def test_drilldown_of_the_newest_filter(spark):
    saved = [(i, "made up", ["S1"], None, [kept], None, None, dt.datetime(2023, 2, day)) for i, (kept, day) in enumerate([("Toys", 1), ("Food", 3), ("Toys", 2)])]
    found = runs.newest_slice_drilldown(spark, write_tables(spark, feed_rows(FEED), slices=saved)).collect()
    assert {(r.Level, r.Product_ID, r.Total_Sales) for r in found} == {(0, None, 12), (1, None, 12), (2, None, 12), (3, None, 12), (4, "P2", 12)}
    everything = runs.newest_slice_drilldown(spark, write_tables(spark, feed_rows(FEED)))
    assert everything.where("Level = 0").first().Total_Sales == 18
