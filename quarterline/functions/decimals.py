"""Exact decimal arithmetic for money columns.

Spark sizes decimal results by fixed rules and rounds whatever does not fit, so
a chain of products and quotients can lose digits or round twice. Here the
result is first computed that way, which is right to within one unit of the last
decimal, and then set right by an exact remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(30,15)"
# Types of factors: shares below 10 with fifteen decimals, exchange rates below 1,000,000 with six.
SHARE, EXCHANGE = "decimal(16,15)", "decimal(12,6)"


def scaled_money(amount: Column, rate: Column | None = None, times: int = 1, over: Column | None = None,
                 rate_type: str = SHARE) -> Column:
    """``amount * rate * times / over``, rounded once, half away from zero, to fifteen decimals.

    ``times`` is below 100, ``over`` a positive integer of at most six digits. Any
    NULL gives NULL.
    """
    a = amount.cast(MONEY)
    rate = (F.lit(1) if rate is None else rate).cast(rate_type)
    factor = rate * F.lit(times).cast("decimal(2,0)")
    divisor = (F.lit(1) if over is None else over).cast("decimal(6,0)")

    # The whole and the fractional part of the amount are multiplied apart, so each product keeps all its digits.
    whole = F.floor(a)
    of_whole, of_rest = (whole * factor).cast("decimal(32,15)"), (a - whole).cast("decimal(15,15)") * factor
    near = F.round((of_whole + of_rest.cast("decimal(27,18)")) / divisor, 15).cast(MONEY)
    rest = (of_whole - near * divisor).cast("decimal(22,15)") + of_rest
    beyond = F.when(a < 0, -rest).otherwise(rest)
    half = divisor * F.lit(Decimal("5E-16")).cast("decimal(16,16)")
    unit = F.lit(Decimal("1E-15")).cast("decimal(15,15)")
    step = F.when(a < 0, -unit).otherwise(unit)
    return F.when(beyond >= half, near + step).when(beyond < -half, near - step).otherwise(near).cast(MONEY)
