"""Operations on time series with at most one row per key and calendar period.

Window sizes are bounded by the number of periods, regardless of the underlying event volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import month_boundaries, month_start


def explode_months(
    rows: DataFrame, first: ColumnOrName, last: ColumnOrName, name: str = "month"
) -> DataFrame:
    """Explode to one row per calendar month from `first` through `last`, dropping empty ranges."""
    span = month_boundaries(first, last)
    offsets = explode(when(span >= 0, sequence(lit(0), span)))
    month = add_months(month_start(first), "_step")
    return rows.withColumn("_step", offsets).withColumn(name, month).drop("_step")


def explode_days(
    rows: DataFrame, first: ColumnOrName, last: ColumnOrName, name: str = "date"
) -> DataFrame:
    """Explode to one row per day from `first` through `last`, dropping empty ranges."""
    span = datediff(last, first)
    offsets = explode(when(span >= 0, sequence(lit(0), span)))
    day = date_add(first, "_step")
    return rows.withColumn("_step", offsets).withColumn(name, day).drop("_step")


def fill_months(
    counts: DataFrame, through: date, keys: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing months between each key's first `month` and `through`."""
    ranges = counts.withColumn("_until", _day_before_next("month", through, keys))
    return _zero_fill_added_rows(
        explode_months(ranges, "month", "_until", "_period"), counts, "month", keys
    )


def fill_days(counts: DataFrame, through: date, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill missing days between each key's first `date` and `through`."""
    ranges = counts.withColumn("_until", _day_before_next("date", through, keys))
    return _zero_fill_added_rows(
        explode_days(ranges, "date", "_until", "_period"), counts, "date", keys
    )


def collect_distinct_dates(rows: DataFrame, column: str = "date") -> list[date]:
    """Collect the distinct dates in `rows` to the driver, for use in pruning later scans."""
    return [day for (day,) in rows.select(column).distinct().collect()]


def assign_spell_ids(
    df: DataFrame, key: str, period_col: str, state_col: str
) -> DataFrame:
    """Add a `spell` column numbering each key's runs of the same state (gaps and islands).

    States are compared with null-safe equality.
    """
    window = Window.partitionBy(key).orderBy(period_col)
    state_changed = ~col(state_col).eqNullSafe(lag(state_col).over(window))
    return (
        df.withColumn("_changed", state_changed)
        .withColumn("spell", count_if("_changed").over(window))
        .drop("_changed")
    )


def _day_before_next(period_col: str, through: date, keys: Sequence[str]) -> Column:
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return coalesce(date_sub(next_period, 1), lit(through))


def _zero_fill_added_rows(
    exploded_df: DataFrame, original_df: DataFrame, period_col: str, keys: Sequence[str]
) -> DataFrame:
    is_original = col("_period") == col(period_col)
    measures = (
        column for column in original_df.columns if column not in (*keys, period_col)
    )
    return exploded_df.select(
        *keys,
        col("_period").alias(period_col),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )
