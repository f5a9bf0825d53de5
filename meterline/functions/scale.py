"""Arithmetic used to place the yearly series on a chart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed base year of the baseline series: the baseline age is years elapsed since it.
BASE_YEAR = 1974


def years_since(year: Column, base_year: int = BASE_YEAR) -> Column:
    """Years elapsed since `base_year` (negative before it; null for null).

    Null, not an error, when the difference does not fit an INT.
    """
    return F.try_subtract(year.cast("int"), F.lit(base_year))


def linear_rescale(value: Column, lo, hi, r0: float, r1: float) -> Column:
    """Map `value` from the domain [lo, hi] onto the range [r0, r1], without clamping.

    `lo` and `hi` may be literals or columns (a measured extent). A degenerate domain
    (lo == hi) maps every value to the middle of the range. The range may be reversed.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    # Differences are taken in DOUBLE: integer inputs far apart cannot overflow.
    span = hi_c.cast("double") - lo_c.cast("double")
    scaled = F.lit(float(r0)) + (value.cast("double") - lo_c.cast("double")) / span * F.lit(float(r1 - r0))
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        span == 0, F.lit((r0 + r1) / 2.0)
    ).otherwise(scaled)
