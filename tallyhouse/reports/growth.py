"""Growth and active user and firm counts over time. Periods without events are zero-filled."""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    stack,
    try_divide,
    when,
)

from tallyhouse.functions.arithmetic import (
    growth_percent,
    implausible_growth,
    sum_where,
)
from tallyhouse.functions.dates import date_text, month_end
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import firm_events, clean_platform_events
from tallyhouse.operators.periods import fill_days, fill_months


def monthly_platform_growth(
    events: DataFrame, run_date: date, since: date
) -> DataFrame:
    """Compute monthly platform totals and growth, flagging implausible user or firm growth."""
    usage = activity.summarize(
        clean_platform_events(events, run_date), "month", "user_id", "firm_id"
    )
    totals = usage.groupBy("month").agg(
        count_distinct("user_id").alias("unique_users"),
        count_distinct("firm_id").alias("unique_firms"),
        F.sum("total_queries").alias("total_events"),
    )
    checked_rates = {
        "unique_users": "user_growth_rate_percent",
        "unique_firms": "firm_growth_rate_percent",
    }
    rates = {**checked_rates, "total_events": "event_growth_rate_percent"}
    return _with_growth(fill_months(totals, run_date), rates).select(
        "month",
        month_end("month").alias("month_end"),
        date_text("month").alias("month_text"),
        *rates,
        *rates.values(),
        _is_out_of_bounds(checked_rates, since).alias("out_of_bounds"),
    )


def monthly_firm_growth(events: DataFrame, run_date: date, since: date) -> DataFrame:
    """Compute each firm's monthly users, queries and growth rates, flagging implausible growth."""
    users = activity.summarize(
        firm_events(events, run_date), "firm_id", "month", "user_id"
    )
    totals = users.groupBy("firm_id", "month").agg(
        count("user_id").alias("active_users"),
        F.sum("total_queries").alias("total_queries"),
    )
    rates = {
        "active_users": "user_growth_percent",
        "total_queries": "query_growth_percent",
    }
    firm_months = _with_growth(
        fill_months(totals, run_date, ["firm_id"]), rates, ["firm_id"]
    )
    return firm_months.withColumn("out_of_bounds", _is_out_of_bounds(rates, since))


def rolling_active_counts(events: DataFrame, run_date: date) -> DataFrame:
    """Compute exact distinct user and firm counts over trailing windows for every calendar date.

    Each count is a running sum of deltas, which avoids exploding rows for every day of a window.
    An ID adds 1 when it enters the window and subtracts 1 when its latest activity falls out of it.
    """
    windows = {
        "user_id": {"users_1d": 1, "users_7d": 7, "users_30d": 30},
        "firm_id": {"firms_1d": 1, "firms_30d": 30},
    }
    count_columns = [name for window_sizes in windows.values() for name in window_sizes]
    usage = activity.summarize(
        clean_platform_events(events, run_date), *windows, "month"
    )
    daily_deltas = (
        reduce(
            DataFrame.union,
            (_window_count_deltas(usage, *item) for item in windows.items()),
        )
        .filter(col("date") <= run_date)
        .groupBy("date")
        .agg(
            *(
                sum_where(col("count") == name, "change").alias(name)
                for name in count_columns
            )
        )
    )
    cumulative_window = Window.orderBy("date")
    return (
        fill_days(daily_deltas, run_date)
        .select(
            "date",
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in count_columns
            ),
        )
        .withColumn("stickiness", try_divide("users_1d", "users_30d"))
    )


def _window_count_deltas(
    usage: DataFrame, key: str, window_sizes: Mapping[str, int]
) -> DataFrame:
    # Repartition before exploding the days to shuffle one row per month instead of one per day.
    monthly_activity = activity.merge(usage, key, "month").repartition(key)
    window = Window.partitionBy(key).orderBy("date")
    gaps = activity.explode_active_days(monthly_activity).select(
        "date",
        datediff("date", lag("date").over(window)).alias("before"),
        datediff(lead("date").over(window), "date").alias("after"),
    )
    exprs = []
    for name, size in window_sizes.items():
        entry_delta = when(col("before") <= size, 0).otherwise(1)
        exit_delta = when(col("after") <= size, 0).otherwise(-1)
        exprs += (
            lit(name),
            col("date"),
            entry_delta,
            lit(name),
            date_add("date", size),
            exit_delta,
        )
    deltas = gaps.select(
        stack(lit(2 * len(window_sizes)), *exprs).alias("count", "date", "change")
    )
    return deltas.filter(col("change") != 0)


def _with_growth(
    monthly_totals: DataFrame,
    rates: Mapping[str, str],
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("month")
    return monthly_totals.withColumns(
        {
            rate: growth_percent(metric, lag(metric).over(window))
            for metric, rate in rates.items()
        }
    )


def _is_out_of_bounds(rates: Mapping[str, str], since: date) -> Column:
    is_implausible = reduce(operator.or_, map(implausible_growth, rates.values()))
    return (col("month") >= since) & is_implausible
