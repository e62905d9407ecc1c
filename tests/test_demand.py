"""Demand shifts against trying every way to cut the days, and alerts of silent stores over several batches."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from shelfwise.operators.demand import demand_shifts, level_shifts
from shelfwise.sources.feed import FEED_SCHEMA

from .tables import feed_rows


def best_cuts(values: list[int], least: int) -> list[int]:
    n = len(values)
    if n < 2 * least:
        return []
    variation = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))

    def cost(cuts: tuple[int, ...]) -> tuple:
        bounds = [0, *cuts, n]
        runs = [values[a:b] for a, b in zip(bounds, bounds[1:])]
        spread = sum(sum(x * x for x in run) - Fraction(sum(run) ** 2, len(run)) for run in runs)
        return round(float(spread) + 2 * float(variation) * math.log(n) * len(runs), 7), len(runs), cuts

    ways = [cuts for k in range(n // least) for cuts in combinations(range(least, n - least + 1), k) if all(b - a >= least for a, b in zip(cuts, cuts[1:]))]
    return list(min(map(cost, ways))[2])


def test_cheapest_cuts():
    pick = random.Random(2)
    series = [[pick.choice([0, 1]) + 5 * (i // pick.randint(3, 9) % 2) for i in range(pick.randint(1, 15))] for _ in range(150)]
    series += [[0, 0, 0, 0, 9, 9, 9, 9, 0, 0, 0, 0], [3] * 12, [1, 0] * 6, [0, 0, 5, 0, 0, 9, 9, 9, 9]]
    for values in series:
        assert level_shifts(np.array(values), 3) == best_cuts(values, 3), values


def test_shift_of_a_product(spark):
    first = dt.date(2024, 1, 1)
    lines = [f"{first + dt.timedelta(days=i)},S{s},North,P1,Toys,1.00,5,{2 if i < 20 else 30},0,1.00,Sunny,Winter" for i in range(45) for s in (1, 2) if i != 20]
    lines += [f"2024-01-{i:02d},S1,North,p2 ,Toys,1.00,5,4,0,1.00,Sunny,Winter" for i in range(1, 31)]
    feed = spark.createDataFrame(feed_rows("\n".join(lines)), FEED_SCHEMA)
    assert [tuple(r) for r in demand_shifts(feed.union(feed)).collect()] == [("P1", dt.date(2024, 1, 22), 4.0, 60.0)]
