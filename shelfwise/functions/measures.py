"""Exact quotients and the logical-store label.

Every ratio the reports publish is a quotient of exact sums rounded once, half
away from zero. Doubles are never rounded: ``round(201/200, 2)`` gives 1.01 or
1.00 depending on the engine. Instead both sides stay integers (decimal money
is scaled to hundredths first) and the rounding is done in integer arithmetic::

    round_half_away(a / b, k) = sign(a*b) * ((2*|a|*10^k + |b|) div (2*|b|)) / 10^k

The intermediate values live in ``decimal(38,0)``, so sums up to about 10^30
stay exact; the result becomes a ``double`` once, at the very end, which gives
the double nearest to the exact decimal answer.
"""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_col(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both arguments must hold integer values. The result is NULL when either
    side is NULL or ``den`` is zero, so no division ever raises.
    """
    scale = 10**places
    return _rounded(num, den, scale).cast("double") / F.lit(float(scale))


def exact_money(amount: str | Column, den: str | Column) -> Column:
    """``amount / den`` for an amount in hundredths, rounded half away from zero to ``decimal(38,2)``."""
    return (_rounded(amount, den, 1) * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def _rounded(num: str | Column, den: str | Column, scale: int) -> Column:
    n = _as_col(num).cast(_WIDE)
    d = _as_col(den).cast(_WIDE)
    doubled = F.abs(n) * F.lit(2 * scale).cast(_WIDE) + F.abs(d)
    magnitude = F.call_function("div", doubled, F.abs(d) * F.lit(2).cast(_WIDE))
    return F.when(d != 0, magnitude * (F.signum(n) * F.signum(d)).cast("long"))


def exact_product(*factors: str | Column) -> Column:
    """The product of integer columns, too wide to overflow however large their sums grow."""
    return reduce(operator.mul, (_as_col(x).cast(_WIDE) for x in factors))


def hundredths(x: str | Column) -> Column:
    """A ``decimal(p,2)`` amount as an exact integer count of hundredths."""
    return (_as_col(x) * 100).cast(_WIDE)


def store_region_label(store: str | Column = "Store_ID", region: str | Column = "Region") -> Column:
    """The logical-store label ``Store_ID-Region``; NULL when either part is NULL.

    A store code reported under two regions is two logical stores. ``concat``
    (not ``concat_ws``) keeps a missing region from producing a partial label.
    """
    return F.concat(_as_col(store), F.lit("-"), _as_col(region))
