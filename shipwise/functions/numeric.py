"""Numeric helpers with the rounding and missing-value rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, decimals: int) -> Column:
    """Round binary doubles as ``rint(x * 10^d) / 10^d``: halves go to the even neighbour.

    Spark's ``round``/``bround`` round the decimal text of the double instead, which gives
    1.02 for 1.015; scaling first and rounding the scaled double gives 1.01.
    """
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column) -> Column:
    """Floating NaN becomes NULL, so aggregates skip it as a missing value."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)
