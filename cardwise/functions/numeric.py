"""Exact ratios and half-even rounding.

Ratios are computed as decimals (dividend with 4 and divisor with 2 decimal places gives a
decimal(38,16) quotient), rounded half-even and only then turned into doubles, so results do
not depend on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_div(num, den) -> Column:
    """Decimal quotient; null when the divisor is 0 or null."""
    n = _col(num).cast("decimal(24,4)")
    d = _col(den).cast("decimal(20,2)")
    return F.when(d != 0, n / d)


def ratio(num, den, scale: int = 2, zero_if_undefined: bool = True) -> Column:
    """``num / den`` rounded half-even to ``scale`` places as a double; 0 (or null) if den is 0."""
    q = F.bround(exact_div(num, den), scale).cast("double")
    return F.coalesce(q, F.lit(0.0)) if zero_if_undefined else q


def pct(num, den, scale: int = 2, zero_if_undefined: bool = True) -> Column:
    """Percentage 0-100 of ``num`` over ``den``, rounded half-even."""
    return ratio(_col(num) * F.lit(100), den, scale, zero_if_undefined)


def round_money(c, scale: int = 2) -> Column:
    """Round a decimal or double half-even to ``scale`` places and return a double."""
    x = _col(c)
    return F.bround(x.cast("decimal(38,10)"), scale).cast("double")


def money(c) -> Column:
    """Sum of money as decimal(18,2)."""
    return _col(c).cast("decimal(18,2)")


def rate_decimal(rate) -> Column:
    """An interchange rate as an exact decimal, so money times rate rounds exactly."""
    return _col(rate).cast("decimal(12,8)")


def times_rate(amount, rate, scale: int = 2) -> Column:
    """Money times a rate, rounded half-even to ``scale`` places, as a double."""
    product = _col(amount).cast("decimal(28,4)") * rate_decimal(rate)
    return F.bround(product, scale).cast("double")


def mean_money(c) -> Column:
    """Mean of a money column over the group rows, rounded half-even to 2 dp, as a double."""
    return round_money(F.avg(_col(c)))


def sum_money(c) -> Column:
    """Sum of a money column rounded to 2 dp, as a double; 0 for an empty group."""
    return F.coalesce(round_money(F.sum(_col(c))), F.lit(0.0))
