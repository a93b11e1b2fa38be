"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, scale: int = 2, precision: int = 10) -> Column:
    """``total / count`` rounded to ``scale`` decimals, half away from zero, as DECIMAL.

    ``total`` must be an exact sum whose scale is at most ``scale`` (e.g. the SUM of a
    DECIMAL(6,2) column). The division is done in integers, so the result is the correctly
    rounded mean for any group size; ``F.round(F.avg(x), 2)`` rounds twice (once to the
    average's own scale, then to two places) and can be one unit off for large groups.
    Null when ``count`` is zero or null.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    twice_n = n * F.lit(2)
    numerator = F.abs(units) * F.lit(2) + n
    quotient = ((numerator - F.pmod(numerator, twice_n)) / twice_n).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(count > 0, value)


def exact_mean_double(total: Column, count: Column) -> Column:
    """Mean as DOUBLE from an exact sum, so it does not depend on summation order."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
