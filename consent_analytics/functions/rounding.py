"""Exact half-up rounding of a ratio of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``digits`` decimals, as a double.

    Works on the exact quotient of two non-negative integers, so 41 / 40
    gives 1.03, where rounding the double 1.025 may give 1.02. With
    ``x = n * 2 * 10**digits + d`` the rounded value is ``floor(x / 2d)``
    hundredths, computed in long arithmetic. Null when the denominator is 0.
    """
    scale = 10**digits
    n = numerator.cast("long")
    d = denominator.cast("long")
    x = n * (2 * scale) + d
    y = d * 2
    safe_y = F.when(y > 0, y)
    hundredths = (x - x % safe_y) / safe_y
    return (hundredths / F.lit(float(scale))).cast("double")
