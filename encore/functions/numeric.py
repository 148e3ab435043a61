"""Exact arithmetic for minutes and percentages.

Durations stay integer milliseconds until the last step, so sums are exact and rounding is
half away from zero on the exact quotient, not on a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60000


def minutes(ms: Column) -> Column:
    """Milliseconds to minutes as a double; NULL stays NULL."""
    return ms.cast("double") / F.lit(float(MS_PER_MINUTE))


def round_div(n: Column, d: Column) -> Column:
    """n / d rounded half away from zero to an integer, for integer n and d; NULL when d is 0 or NULL."""
    an, ad = F.abs(n), F.abs(d)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    a = (F.lit(2) * an + ad).cast("bigint")
    b = (F.lit(2) * ad).cast("bigint")
    # a - pmod(a, b) is an exact multiple of b, so the decimal quotient is an exact integer.
    q = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    return F.when(d != 0, sign * q)
