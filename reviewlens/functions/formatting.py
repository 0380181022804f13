"""Text rendering of numbers for the written tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column, settle_decimals: int = 9) -> Column:
    """Exactly two decimals, rounding half up on the shortest decimal form.

    Java's formatter rounds the shortest decimal representation of a double, so
    4.125 gives ``4.13`` and 2.675 gives ``2.68``. The value is first rounded to
    ``settle_decimals`` places, so a mean of exactly 3.375 that summation order
    turned into 3.3749999999999996 still gives ``3.38``.
    """
    return F.format_string("%.2f", F.round(value, settle_decimals))
