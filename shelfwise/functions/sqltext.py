"""SQL text shared by the reference SQL that states what each report returns.

Each report module carries, beside its DataFrame code, a DuckDB query that
computes the same result straight from the feed table ``inventory_forecasting``
(and ``feed_increment`` / ``report_slices`` where used). Tests run both and
compare. These helpers keep the common pieces of that SQL in one place.
"""

from __future__ import annotations

# The four star-schema tables, derived from the feed exactly as the load does.
STAR_CTES = """
WITH feed AS (SELECT * FROM inventory_forecasting),
store AS (SELECT DISTINCT Store_ID, Region FROM feed),
product AS (SELECT DISTINCT Product_ID, Category, Price FROM feed),
weather AS (SELECT DISTINCT Date, Store_ID, Weather_Condition, Seasonality FROM feed),
fact AS (
    SELECT Date, Store_ID, Product_ID, Inventory_Level, Units_Sold, Units_Ordered, Demand_Forecast
    FROM feed
)"""


def parsed(col: str = "Date") -> str:
    """SQL for a feed date that parses (yyyy-M-d, real day, no spaces), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"
    )


def ratio(num: str, den: str, places: int) -> str:
    """SQL for num/den rounded half away from zero, for integer-valued operands."""
    a = f"(({num})::HUGEINT)"
    b = f"(({den})::HUGEINT)"
    scale = 10**places
    return (
        f"(CASE WHEN {b} <> 0 THEN (sign({a}) * sign({b}) * "
        f"((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))))::DOUBLE / {scale} END)"
    )


def label(store: str = "Store_ID", region: str = "Region") -> str:
    """SQL for the logical-store label, NULL when either part is NULL."""
    return f"({store} || '-' || {region})"


def same(a: str, b: str, cols: list[str]) -> str:
    """SQL join condition equating ``cols`` of ``a`` and ``b``, NULL equal to NULL."""
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def cents(expr: str) -> str:
    """SQL for a 2-place decimal amount as an integer number of hundredths."""
    return f"(({expr}) * 100)::HUGEINT"


# One category (least non-NULL) and one price per product. The mean price is
# kept, like the DataFrame code, as hundredths-of-cents x 10^11 rounded half
# up, i.e. the mean with 13 decimals, as an integer: price13.
PRODUCT_PROFILE_CTE = """
profile AS (
    SELECT Product_ID,
           MIN(Category) AS Category,
           CASE WHEN COUNT(DISTINCT Price) > 0 THEN
               (2 * SUM(DISTINCT (Price * 100)::HUGEINT) * 100000000000 + COUNT(DISTINCT Price))
               // (2 * COUNT(DISTINCT Price))
           END AS price13
    FROM product
    GROUP BY Product_ID
)"""


def round_scaled(value: str, drop_digits: int) -> str:
    """SQL rounding a non-negative-or-negative integer half away from zero by 10^drop_digits."""
    d = 10**drop_digits
    v = f"(({value})::HUGEINT)"
    return f"(sign({v}) * ((2 * abs({v}) + {d}) // (2 * {d})))"
