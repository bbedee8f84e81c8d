"""Ratios and percentages of counts, with division-by-zero guards and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, greatest, lit, when

from tallyhouse.functions.columns import ColumnOrName, as_column, reusable

# Month-over-month growth percentages outside this range are treated as data errors.
PLAUSIBLE_GROWTH_RANGE = (-100, 1000)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the unrounded percentage if `whole` is positive, otherwise null."""
    whole = as_column(whole)
    return when(whole > 0, as_column(part) * 100.0 / whole)


@reusable
def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers and round to 2 decimals. Return null unless `denominator` is positive.

    Ties round away from zero (HALF_UP). Rounding uses integer arithmetic because a double cannot
    exactly represent a midpoint such as 0.575.
    """
    numerator = as_column(numerator).cast("long")
    denominator = as_column(denominator).cast("long")
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    hundredths = call_function(
        "div", numerator * 200 + rounding_offset, denominator * 2
    )
    return when(denominator > 0, hundredths / 100)


@reusable
def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the percentage rounded to 2 decimals if `whole` is positive, otherwise 0."""
    return zero_if_null(rounded_ratio(as_column(part).cast("long") * 100, whole))


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change rounded to 2 decimals if `previous` is positive, otherwise null."""
    change = as_column(current).cast("long") - as_column(previous)
    return rounded_ratio(change * 100, previous)


def implausible_growth(growth: ColumnOrName) -> Column:
    """Check whether a growth percentage is outside the plausible range. Null yields false."""
    return coalesce(~as_column(growth).between(*PLAUSIBLE_GROWTH_RANGE), lit(False))
