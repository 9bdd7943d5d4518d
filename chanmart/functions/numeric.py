"""Exact decimal rounding of ratios.

A ratio of two integers rounded through a double can land on the wrong side of a half
(29/200 is 0.14499999... in binary). These helpers round the exact rational value, half away
from zero, using only integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, places: int = 2, scale: int = 1) -> Column:
    """Round ``scale * numerator / denominator`` to ``places`` decimals, half away from zero.

    Both inputs are integers and the denominator must be positive; otherwise the result is
    NULL. ``scale`` multiplies the ratio first, e.g. 100 for a percentage.
    """
    unit = 10**places
    n = numerator.cast("long")
    d = denominator.cast("long")
    # floor((2 * |n| * scale * unit + d) / (2 * d)) is |ratio| * unit rounded half up.
    magnitude = F.floor((F.abs(n) * (2 * scale * unit) + d) / (d * 2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed / F.lit(float(unit))).cast("double")


def guarded_ratio(numerator: Column, denominator: Column, places: int = 2, scale: int = 1) -> Column:
    """As ``round_ratio``, but 0 instead of NULL when the denominator is not positive."""
    return F.coalesce(round_ratio(numerator, denominator, places, scale), F.lit(0.0))
