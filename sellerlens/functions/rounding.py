"""Rounding used for every reported figure: half to even (banker's rounding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a numeric column half to even to ``places`` decimals, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c.cast("double"), places)


def round_exact(col: Column | str, places: int) -> Column:
    """Round a double of moderate size by its exact binary value; only true ties go to even.

    ``round_half_even`` rounds the decimal text of a double, so 0.8095 counts
    as a tie. The number stored for it lies just below, and rounds to 0.809.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    scale = F.lit(10.0**places)
    low = F.floor(c * scale).cast("double")
    # A fused multiply-add doesn't round the product, so its sign tells on which side of the half the value lies.
    past_half = F.try_reflect(F.lit("java.lang.Math"), F.lit("fma"), c, scale, -(low + 0.5)).cast("double")
    up = (past_half > 0) | ((past_half == 0) & (low % 2 != 0))
    return F.when(c.isNotNull(), (low + up.cast("double")) / scale)
