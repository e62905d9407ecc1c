"""Parsing the feed's ``Date`` string and bucketing the result.

The feed sends ``Date`` as text. Most rows carry ``yyyy-MM-dd``, but the feed
also sends unpadded forms (``2023-4-5``), padded or spaced forms and junk. A
row's date *parses* when the whole string is a four-digit year, a one- or
two-digit month and a one- or two-digit day joined by ``-`` that name a real
calendar day. Everything else parses to NULL and is left out of any job that
orders, buckets or counts days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string shape of a parseable feed date: yyyy-M-d with 1-2 digit month/day, and no line break after it.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def feed_date(col: str | Column = "Date") -> Column:
    """Parse a feed date string into a ``date``; NULL when it does not parse.

    The shape test keeps the cast from accepting spaces, longer years or times
    of day; ``try_cast`` then rejects days that do not exist (``2023-02-30``)
    without failing the query. It takes far less time than a date pattern.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def month_name(d: Column) -> Column:
    """Full English month name of a date (``January``), years ignored."""
    return F.date_format(d, "MMMM")


def month_number(d: Column) -> Column:
    """Calendar month 1-12 of a date."""
    return F.month(d)


def month_start(d: Column) -> Column:
    """First day of the date's month, years kept apart."""
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")
