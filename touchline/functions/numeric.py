"""Exact ratios rounded half up.

Shares and per-game figures are computed in decimal arithmetic and only turned into doubles
after rounding, so 23 / 80 * 100 gives 28.8 rather than the 28.7 that binary floating point
would produce. A zero or NULL divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: Column, denominator: Column, places: int, percent: bool = False) -> Column:
    """``round(numerator / denominator [* 100], places)`` computed exactly, as a double."""
    num = numerator.cast("decimal(20,0)")
    if percent:
        num = num * F.lit(100).cast("decimal(3,0)")
    den = F.when(denominator != 0, denominator).cast("decimal(20,0)")
    return F.round(num / den, places).cast("double")
