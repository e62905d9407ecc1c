"""Column expressions shared by every job: date parsing, exact ratios, labels."""

from shelfwise.functions.dates import (
    DATE_SHAPE,
    feed_date,
    month_name,
    month_number,
    month_start,
    week_start,
)
from shelfwise.functions.measures import (
    exact_product,
    exact_ratio,
    hundredths,
    store_region_label,
)

__all__ = [
    "DATE_SHAPE",
    "exact_product",
    "exact_ratio",
    "feed_date",
    "hundredths",
    "month_name",
    "month_number",
    "month_start",
    "store_region_label",
    "week_start",
]
