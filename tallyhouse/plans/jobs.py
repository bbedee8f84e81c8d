"""Jobs that build and refresh tables from the feeds in `input_dir`, in a scratch warehouse.

Each job returns the data it wrote. Jobs with a `first_run_date` execute two runs: the first reads
only the feed rows received by that date, and the second reads all rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.defaults import (
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    CATCH_UP_DATE,
    FIRST_RUN_DATE,
    ROLLOVER_DATES,
    RUN_DATE,
)
from tallyhouse.ingest.event_store import EventStore
from tallyhouse.models import firm_usage
from tallyhouse.models.dimensions import FIRM, USER, Dimension
from tallyhouse.models.views import LazyViews
from tallyhouse.plans import refresh, totals
from tallyhouse.plans.dimensions import HistoryPlan, LatestSnapshotPlan, SnapshotPlan
from tallyhouse.plans.facts import FirmUsagePlan, UserEngagementPlan
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.table_plan import Mode
from tallyhouse.sources.feeds import FEED_LINES, FIRMS, USERS
from tallyhouse.sources.runs import Run, drop_audit_columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


class SimulatedFailure(RuntimeError):
    """Raised to simulate a failed refresh."""


def dim_user_build(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the SCD Type 2 user dimension, with one version per user and snapshot date."""
    runs = _iter_runs(spark, input_dir, run_date)
    return drop_audit_columns(
        _refresh_dimension(spark, HistoryPlan, USER, runs, Mode.FULL)
    )


def dim_firm_build(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the SCD Type 2 firm dimension, with one version per firm and snapshot date."""
    runs = _iter_runs(spark, input_dir, run_date)
    return drop_audit_columns(
        _refresh_dimension(spark, HistoryPlan, FIRM, runs, Mode.FULL)
    )


def dim_user_merge(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Merge new and late-arriving user snapshots into the existing history."""
    runs = _iter_runs(spark, input_dir, run_date, first_run_date)
    return drop_audit_columns(_refresh_dimension(spark, HistoryPlan, USER, runs))


def dim_firm_merge(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Merge new and late-arriving firm snapshots into the existing history."""
    runs = _iter_runs(spark, input_dir, run_date, first_run_date)
    return drop_audit_columns(_refresh_dimension(spark, HistoryPlan, FIRM, runs))


def dim_user_latest_upsert(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Keep only each user's latest snapshot, upserting those dated on or after the watermark."""
    runs = _iter_runs(spark, input_dir, run_date, first_run_date)
    return drop_audit_columns(
        _with_written_on(_refresh_dimension(spark, LatestSnapshotPlan, USER, runs))
    )


def dim_firm_latest_upsert(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Keep only each firm's latest snapshot, upserting those dated on or after the watermark."""
    runs = _iter_runs(spark, input_dir, run_date, first_run_date)
    return drop_audit_columns(
        _with_written_on(_refresh_dimension(spark, LatestSnapshotPlan, FIRM, runs))
    )


def user_engagement_build(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the monthly user engagement table, with roles as of event time."""
    table = _create_scratch_warehouse(spark).user_engagement
    _user_engagement_plan(table, Inputs(spark, input_dir), Run(run_date)).execute(
        Mode.FULL
    )
    return drop_audit_columns(table.read())


def user_engagement_month_refresh(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Overwrite the current month of user engagement, leaving earlier months unchanged."""
    table = _create_scratch_warehouse(spark).user_engagement
    for inputs, run in _iter_runs_with_event_store(
        spark, input_dir, run_date, first_run_date
    ):
        _user_engagement_plan(table, inputs, run).execute(Mode.DAILY)
    return _with_written_on(table.read()).select(
        "user_id",
        "firm_id",
        "month",
        "user_created_date",
        "total_queries",
        "power_user_score",
        "_data_status",
        "written_on",
    )


def firm_usage_build(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the daily firm usage table, with firm attributes as of each date."""
    table = _create_scratch_warehouse(spark).firm_usage
    _firm_usage_plan(table, Inputs(spark, input_dir), Run(run_date)).execute(Mode.FULL)
    return drop_audit_columns(table.read())


def firm_usage_incremental(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Recompute firm usage from its watermark onward, leaving earlier dates unchanged."""
    table = _create_scratch_warehouse(spark).firm_usage
    for inputs, run in _iter_runs_with_event_store(
        spark, input_dir, run_date, first_run_date
    ):
        _firm_usage_plan(table, inputs, run).execute(Mode.DAILY)
    columns = (
        "total_queries",
        "active_users",
        "firm_size",
        "daily_adoption_rate",
        "written_on",
    )
    return _with_written_on(table.read()).select(*firm_usage.KEY, *columns)


def firm_usage_late_repair(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Repair firm usage for late-arriving data; label each row inserted, updated or unchanged."""
    table = _create_scratch_warehouse(spark).firm_usage
    build_args, repair_args = _iter_runs_with_event_store(
        spark, input_dir, run_date, first_run_date
    )
    columns = ("total_queries", "active_users", "firm_size", "arr_in_thousands")
    _firm_usage_plan(table, *build_args).execute(Mode.FULL)
    before_df = table.read().select(*firm_usage.KEY, struct(*columns).alias("before"))
    before_df = materialize(before_df, "before-repair")
    _firm_usage_plan(table, *repair_args).execute(Mode.REPAIR)
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") == struct(*columns), "unchanged")
        .otherwise("updated")
    )
    joined_df = table.read().join(before_df, list(firm_usage.KEY), "left")
    return joined_df.select(*firm_usage.KEY, *columns, change_type.alias("repair"))


def platform_dashboard_build(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the daily dashboard from the events and the two fact models."""
    table = _create_scratch_warehouse(spark).platform_dashboard
    views = LazyViews(spark, input_dir, run_date, one_scan=True)
    table.replace(views.platform_dashboard, Run(run_date))
    return drop_audit_columns(table.read())


def platform_dashboard_incremental(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Refresh the fact tables, then recompute the dashboard from its watermark onward."""
    output_dir = create_scratch_folder(spark, "warehouse")
    refresh.daily_run(
        spark, input_dir, output_dir, first_run_date, as_received=True, test=False
    )
    warehouse = refresh.daily_run(spark, input_dir, output_dir, run_date, test=False)
    return _with_written_on(warehouse.platform_dashboard.read()).select(
        "date",
        "total_events",
        "unique_users",
        "unique_firms",
        "total_documents",
        "overall_avg_feedback",
        "written_on",
    )


def warehouse_full_refresh(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build, write and test all five tables; return row counts, date ranges and event counts."""
    # Skip the event store: this scratch warehouse has no later run that would read it.
    output_dir = create_scratch_folder(spark, "warehouse")
    warehouse = refresh.full_refresh(
        spark, input_dir, output_dir, run_date, store_events=False
    )
    return warehouse.inventory().drop("attempt")


def warehouse_daily_run(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Run two daily refreshes on a new warehouse; return row counts before and after the second."""
    output_dir = create_scratch_folder(spark, "warehouse")
    warehouse = refresh.daily_run(
        spark, input_dir, output_dir, first_run_date, as_received=True
    )
    before_df = _row_counts(warehouse)
    return _compare_row_counts(
        before_df, refresh.daily_run(spark, input_dir, output_dir, run_date)
    )


def warehouse_month_rollover(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    earlier_dates: Sequence[date] = ROLLOVER_DATES,
    lookback_days: int = 1,
) -> DataFrame:
    """Run daily refreshes across a month boundary; return the monthly totals after each run."""
    output_dir = create_scratch_folder(spark, "warehouse")
    reports = []
    for day in (*earlier_dates, run_date):
        warehouse = refresh.daily_run(
            spark,
            input_dir,
            output_dir,
            day,
            as_received=True,
            lookback_days=lookback_days,
            test=False,
        )
        totals_df = totals.get_monthly_totals(warehouse).select(
            lit(day).alias("run_date"), "*"
        )
        reports.append(materialize(totals_df, "month-totals"))
    return reduce(DataFrame.union, reports)


def warehouse_backfill(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date = FIRST_RUN_DATE,
    start_date: date = BACKFILL_FIRST_DAY,
    end_date: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Build, then backfill a date range; return each partition's totals and last run date."""
    output_dir = create_scratch_folder(spark, "warehouse")
    refresh.full_refresh(
        spark, input_dir, output_dir, first_run_date, as_received=True, test=False
    )
    warehouse = refresh.backfill(
        spark, input_dir, output_dir, run_date, start_date, end_date, test=False
    )
    return totals.get_partition_totals(warehouse)


def warehouse_file_catch_up(
    spark: SparkSession,
    input_dir: str,
    run_date: date = CATCH_UP_DATE,
    first_run_date: date = RUN_DATE,
) -> DataFrame:
    """Build from the typed feeds, then ingest pending files; return row counts before and after."""
    output_dir = create_scratch_folder(spark, "warehouse")
    before_df = _row_counts(
        refresh.full_refresh(spark, input_dir, output_dir, first_run_date, test=False)
    )
    lines_df = FEED_LINES.read(spark, input_dir)
    return _compare_row_counts(
        before_df,
        refresh.catch_up(spark, input_dir, output_dir, run_date, lines_df, test=False),
    )


def warehouse_resume(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    fail_at: str = "firm_usage",
) -> DataFrame:
    """Simulate a failure just before table `fail_at` is published, then resume the refresh.

    Returns each table's row count, event count and the attempt that completed it.
    """

    def inject_failure(table_name: str) -> None:
        if table_name == fail_at:
            raise SimulatedFailure(table_name)

    output_dir = create_scratch_folder(spark, "warehouse")
    request = refresh.Request(Mode.FULL, input_dir, Run(run_date), test=False)
    with suppress(SimulatedFailure):
        refresh.execute(spark, output_dir, request, before_publish=inject_failure)
    return refresh.resume(spark, output_dir).inventory().drop("first_date", "last_date")


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _iter_runs(
    spark: SparkSession,
    input_dir: str,
    run_date: date,
    first_run_date: date | None = None,
) -> Iterator[tuple[Inputs, Run]]:
    if first_run_date:
        yield Inputs(spark, input_dir, received_through=first_run_date), Run(
            first_run_date
        )
    yield Inputs(spark, input_dir), Run(run_date)


def _iter_runs_with_event_store(
    spark: SparkSession, input_dir: str, run_date: date, first_run_date: date
) -> Iterator[tuple[Inputs, Run]]:
    store = EventStore(spark, create_scratch_folder(spark, "events"))
    for inputs, run in _iter_runs(spark, input_dir, run_date, first_run_date):
        store.sync(input_dir, run)
        yield replace(inputs, store=store), run


def _refresh_dimension(
    spark: SparkSession,
    plan_cls: type[SnapshotPlan],
    dimension: Dimension,
    runs: Iterator[tuple[Inputs, Run]],
    mode: Mode = Mode.DAILY,
) -> DataFrame:
    table = _create_scratch_warehouse(spark).tables[dimension.name]
    for inputs, run in runs:
        plan_cls(table, inputs, run, dimension).execute(mode)
    return table.read()


def _user_engagement_plan(table: Table, inputs: Inputs, run: Run) -> UserEngagementPlan:
    return UserEngagementPlan(
        table, inputs, run, USER.build(inputs.read(USERS), run.run_date)
    )


def _firm_usage_plan(table: Table, inputs: Inputs, run: Run) -> FirmUsagePlan:
    return FirmUsagePlan(
        table, inputs, run, FIRM.build(inputs.read(FIRMS), run.run_date)
    )


def _with_written_on(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("_run_date", "written_on")


def _row_counts(warehouse: Warehouse) -> DataFrame:
    counts_df = warehouse.inventory().select(
        "table_name", col("row_count").alias("rows_before")
    )
    return materialize(counts_df, "row-counts")


def _compare_row_counts(before_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    after_df = warehouse.inventory().withColumnRenamed("row_count", "rows_after")
    joined_df = after_df.join(before_df, "table_name")
    return joined_df.select("table_name", "rows_before", "rows_after", "events")
