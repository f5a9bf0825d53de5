"""Table operators that prepare a yearly series for a scatter chart.

Input is the series as text cells (`line_no, year, name, age`). The chart shows, per
line, the observed age and a baseline (years since a base year), with years placed on
the horizontal axis by their measured extent and ages on the vertical axis by a fixed
domain. Drawing is left to the chart; these operators produce its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.scale import BASE_YEAR, linear_rescale, years_since
from meterline.functions.text import parse_int
from meterline.operators.ranking import global_row_number

# Chart geometry: horizontal range in pixels, vertical age domain and its pixel range.
X_RANGE = (0.0, 730.0)
AGE_DOMAIN = (17, 46)
Y_RANGE = (550.0, 0.0)


def typed_series(text: DataFrame) -> DataFrame:
    """Convert year and age text to INT (bad cells become null); keep line_no and name as stored."""
    return text.select(
        "line_no",
        parse_int(F.col("year")).alias("year"),
        "name",
        parse_int(F.col("age")).alias("age"),
    )


def year_extent(typed: DataFrame) -> DataFrame:
    """One row: smallest and largest non-null year (both null when there is none)."""
    return typed.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))


def name_domain(typed: DataFrame) -> DataFrame:
    """Distinct non-null names in order of first appearance: first_seen line and position from 1."""
    first = (
        typed.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("line_no").alias("first_seen"))
    )
    return global_row_number(first, "first_seen", "position").select("name", "first_seen", "position")


def baseline_age(typed: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Years elapsed since the base year for each line (null when the year is)."""
    return typed.select("line_no", "year", years_since(F.col("year"), base_year).alias("baseline_age"))


def overlay_series(typed: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Two rows per line: series 'observed' (the age) and 'baseline' (years since the base year)."""
    both = typed.select(
        "line_no",
        "year",
        "name",
        F.col("age").alias("observed"),
        years_since(F.col("year"), base_year).alias("baseline"),
    )
    return both.unpivot(
        ["line_no", "year", "name"], ["observed", "baseline"], "series", "age"
    ).select("line_no", "series", "year", "name", F.col("age").cast("int"))


def _x(typed: DataFrame):
    # The extent enters as two scalar subqueries: computed once, no join needed.
    lo = typed.agg(F.min("year")).scalar()
    hi = typed.agg(F.max("year")).scalar()
    return linear_rescale(F.col("year"), lo, hi, *X_RANGE)


def _y(age_col: str = "age"):
    return linear_rescale(F.col(age_col), AGE_DOMAIN[0], AGE_DOMAIN[1], *Y_RANGE)


def rescale_series(typed: DataFrame) -> DataFrame:
    """Screen coordinates per line: x from the year's measured extent, y from the fixed age domain."""
    return typed.select("line_no", _x(typed).alias("x"), _y().alias("y"))


def chart_points(typed: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Both series with screen coordinates: one row per line and series."""
    points = overlay_series(typed, base_year)
    return points.select("line_no", "series", "year", "name", "age", _x(typed).alias("x"), _y().alias("y"))
