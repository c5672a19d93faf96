"""Money arithmetic against Python's exact fractions, on made-up amounts."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from quarterline.functions.decimals import EXCHANGE, scaled_money

UNIT = 10**15


def rounded(x: Fraction) -> Decimal:
    """``x`` at fifteen decimals, half away from zero."""
    units = (2 * abs(x) * UNIT + 1) // 2
    return Decimal(int(units) * (1 if x >= 0 else -1)).scaleb(-15)


def test_amounts_times_shares_over_months(spark):
    rng = random.Random(3)
    rows = [(Decimal("666.841594"), Decimal("0.796921663190138"), 24), (Decimal("710.700378"), Decimal("0.310396608282253"), 13),
            (Decimal("685.113833"), Decimal("0.599611309519533"), 48), (Decimal("-0.000000000000001"), Decimal("0.5"), 12),
            (Decimal("0.000000000000003"), Decimal("0.5"), 12), (Decimal("-0.000000000000002"), Decimal("1"), 16)]
    for _ in range(600):
        decimals, size = rng.choice([2, 6, 15]), rng.choice([3, 9, 12])
        rows.append((Decimal(rng.randint(-10**(size + decimals), 10**(size + decimals))).scaleb(-decimals),
                     Decimal(rng.randint(0, UNIT)).scaleb(-15), rng.randint(1, 120)))
    df = spark.createDataFrame(rows, "a decimal(30,15), r decimal(30,15), m int")
    got = df.select("a", "r", "m", scaled_money(F.col("a"), F.col("r"), 12, F.col("m")).alias("scaled"),
                    scaled_money(F.col("a"), F.col("r")).alias("share"), scaled_money(F.col("a"), over=F.col("m")).alias("part")).collect()
    for r in got:
        a, rate = Fraction(r.a), Fraction(r.r)
        assert (r.scaled, r.share, r.part) == (rounded(a * rate * 12 / r.m), rounded(a * rate), rounded(a / r.m)), r


def test_exchange_rates_and_missing_values(spark):
    df = spark.createDataFrame([(Decimal("-1000"), Decimal("1.1")), (Decimal("123456789.123456789012345"), Decimal("64250.123457")),
                                (None, Decimal("1")), (Decimal("1"), None)], "a decimal(30,15), r decimal(18,6)")
    got = [r[0] for r in df.select(scaled_money(F.col("a"), F.col("r"), rate_type=EXCHANGE)).collect()]
    assert got == [Decimal("-1100"), rounded(Fraction("123456789.123456789012345") * Fraction("64250.123457")), None, None]
