"""Replay the scheduler log to determine whether and when each event was loaded.

An event is visible to a run if it was received by the run's start time and is dated on or before
its run date. Instead of matching individual events to runs, events are pre-aggregated by date and
`ready_at`. These determine the first run that can see them, which is looked up once per group.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    dense_rank,
    get,
    isnotnull,
    isnull,
    lag,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.arithmetic import clamp_non_negative, percent, sum_where
from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators import cleaning
from tallyhouse.sources.scratch import materialize

SECONDS_PER_HOUR = 3600


def processing_lag(events: DataFrame, runs: DataFrame, run_date: date) -> DataFrame:
    """Return late arrival counts and the lag in hours to a successful run, per event date."""
    runs = _filter_successful_runs(runs)
    wait_seconds = seconds_between("created", "ready_at")
    event_groups = (
        _with_ready_time(cleaning.clean_events(events, run_date), runs)
        .groupBy("date", "ready_at")
        .agg(
            count("*").alias("rows"),
            count_if(cleaning.is_late_arrival()).alias("late"),
            F.sum(wait_seconds).alias("total_wait"),
            F.max(wait_seconds).alias("longest_wait"),
        )
    )
    seconds_until_run = seconds_between("ready_at", "first_run.started_at")
    total_lag = F.sum(col("total_wait") + col("rows") * seconds_until_run).cast(
        "double"
    )
    max_lag = F.max(col("longest_wait") + seconds_until_run).cast("double")
    processed_count = sum_where(isnotnull("first_run"), "rows")
    return (
        _with_first_run(event_groups, runs)
        .groupBy("date")
        .agg(
            F.sum("rows").alias("events"),
            F.sum("late").alias("late_events"),
            sum_where(isnull("first_run"), "rows").alias("pending_events"),
            (try_divide(total_lag, processed_count) / SECONDS_PER_HOUR).alias(
                "avg_lag_hours"
            ),
            (max_lag / SECONDS_PER_HOUR).alias("max_lag_hours"),
        )
    )


def watermark_losses(events: DataFrame, runs: DataFrame, run_date: date) -> DataFrame:
    """Count loaded, lost and pending firm events per event date under a high-watermark refresh.

    A date is closed by the first run that sees a later date and advances the watermark past it. An
    event is lost if it only becomes visible after that run.
    """
    runs = _filter_successful_runs(runs)
    arrival_counts = materialize(
        _with_ready_time(cleaning.firm_events(events, run_date), runs)
        .groupBy("date", "ready_at", "firm_id")
        .agg(count("*").alias("rows")),
        "arrivals",
    )
    event_groups = _with_first_run(
        arrival_counts.select("date", "ready_at").distinct(), runs
    )
    later_dates_window = Window.orderBy(unix_date("date").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    load_status = (
        when(isnull("first_run"), "pending")
        .when(col("first_run") > F.min("first_run").over(later_dates_window), "lost")
        .otherwise("loaded")
    )
    group_statuses = event_groups.select("date", "ready_at", load_status.alias("fate"))
    status_names = ("loaded", "lost", "pending")
    firm_counts = (
        arrival_counts.join(group_statuses, ["date", "ready_at"])
        .groupBy("date", "firm_id")
        .agg(
            F.sum("rows").alias("events"),
            *(
                sum_where(col("fate") == name, "rows").alias(name)
                for name in status_names
            ),
        )
    )
    return firm_counts.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in ("events", *status_names)),
        count_if(col("lost") > 0).alias("firms_affected"),
    )


def lookback_coverage(events: DataFrame, runs: DataFrame, run_date: date) -> DataFrame:
    """Count firm events by the number of lookback days required to load them.

    The required lookback is how far an event was behind the watermark in the first run that saw
    it. `covered_percent` is the cumulative percentage of visible events loaded with that lookback.
    """
    runs = _filter_successful_runs(runs)
    event_groups = (
        _with_ready_time(cleaning.firm_events(events, run_date), runs)
        .groupBy("date", "ready_at")
        .agg(count("*").alias("rows"))
    )
    run_number = dense_rank().over(Window.orderBy(asc_nulls_last("first_run")))
    earlier_runs_window = Window.orderBy("run_number").rangeBetween(
        Window.unboundedPreceding, -1
    )
    lookback_days = clamp_non_negative(
        datediff(F.max("date").over(earlier_runs_window), "date")
    )
    cumulative_events = F.sum("events").over(Window.orderBy("lookback_days"))
    return (
        _with_first_run(event_groups, runs)
        .withColumn("run_number", run_number)
        .withColumn("lookback_days", lookback_days)
        .filter(isnotnull("first_run"))
        .groupBy("lookback_days")
        .agg(F.sum("rows").alias("events"))
        .withColumn(
            "covered_percent",
            percent(cumulative_events, F.sum("events").over(Window.partitionBy())),
        )
    )


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("outcome") == "succeeded")


def _with_ready_time(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `ready_at`: `received_at` rounded up to that day's next run start, or else to midnight.

    No run starts in between, so rounding does not change which runs can see the event.
    """
    day_window = Window.partitionBy("_day").orderBy("_start")
    run_starts = (
        runs.select(col("started_at").alias("_start"))
        .withColumn("_day", col("_start").cast("date"))
        .withColumn("_previous", lag("_start").over(day_window))
    )
    received_at = col("received_at")
    is_next_start = (
        (received_at.cast("date") == col("_day"))
        & (received_at <= col("_start"))
        & (isnull("_previous") | (received_at > col("_previous")))
    )
    next_midnight = date_add(received_at.cast("date"), 1).cast("timestamp_ntz")
    return events.join(run_starts, is_next_start, "left").select(
        *events.columns, coalesce("_start", next_midnight).alias("ready_at")
    )


def _with_first_run(event_groups: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `first_run`, the earliest run that can see each group, or null if there is none.

    The struct sorts in run order. The run log is small enough to search as a single array because
    it grows by one row per night, regardless of data volume.
    """
    run_log = runs.agg(
        sort_array(collect_list(struct("started_at", "run_id", "run_date")))
    )
    eligible_runs = F.filter(
        "_log",
        lambda run: (run.started_at >= col("ready_at")) & (run.run_date >= col("date")),
    )
    groups_with_log = event_groups.withColumn("_log", run_log.scalar())
    return groups_with_log.withColumn("first_run", get(eligible_runs, 0)).drop("_log")
