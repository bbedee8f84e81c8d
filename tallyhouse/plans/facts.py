"""Refresh plans for the fact tables and the dashboard."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from tallyhouse.functions.dates import expand_to_full_months
from tallyhouse.models import dashboard, firm_usage, user_engagement
from tallyhouse.models.dimensions import END, FIRM, START_DATE_COLUMN, USER, Dimension
from tallyhouse.models.usage import Usage
from tallyhouse.operators.cleaning import clean_events
from tallyhouse.operators.periods import (
    collect_distinct_dates,
    explode_days,
    explode_months,
)
from tallyhouse.plans.table_plan import TablePlan, get_last_completion
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Table

ETL_STRATEGY = "daily_incremental"

DataFrameTransform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def get_incremental_start_date(
    table: Table, last_run_date: date, lookback_days: int
) -> date | None:
    """Return the watermark (latest partition date) minus the lookback, or None for an empty table.

    Partitions after `last_run_date` are ignored because a failed run may have written them.
    """
    watermark = max(
        (day for day in table.partitions() if day <= last_run_date), default=None
    )
    return watermark and watermark - timedelta(days=lookback_days)


@dataclass
class FactPlan(TablePlan):
    """Base plan for facts aggregated by ID and `period` and joined to dimension `versions`."""

    dimension: ClassVar[Dimension]
    period: ClassVar[str]

    versions: DataFrame
    _stale: tuple[DataFrame, list[date]] | None = field(default=None, init=False)

    @abstractmethod
    def rows(
        self, usage: Usage, apply_layout: DataFrameTransform = _identity
    ) -> DataFrame:
        """Build fact rows for the periods in `usage`, applying the layout while rows are narrow."""

    def rebuild(self) -> None:
        fact_df = self.rows(self.inputs.usage(self.run_date), self.table.layout.arrange)
        self.table.replace(fact_df, self.run, arranged=True)

    def repair(self, exact: Run) -> None:
        with Scratch(self.table.spark, "repair") as scratch:
            keys_df, days = self._stale or self._find_stale(exact, scratch)
            affected_usage = self.inputs.usage_on(days, self.run_date).matching(keys_df)
            self.table.upsert(self.rows(affected_usage), self.run, keys_df.columns)

    def days_to_repair(self, scratch: Scratch) -> list[date]:
        """Precompute the event dates that `repair` needs so multiple plans can share one scan."""
        completion = get_last_completion(self.table)
        if completion is None or completion.is_by(self.run):
            return []
        self._stale = _, days = self._find_stale(completion.exact_run, scratch)
        return days

    def backfill(self, days: Sequence[date], previous_run: Run) -> None:
        days = self._whole_periods(days)
        fact_df = self.rows(
            self.inputs.usage_on(days, self.run_date), self.table.layout.arrange
        )
        self.table.replace_partitions(
            fact_df, self.run, days, exact=False, advances=False, arranged=True
        )

    def _find_stale(self, exact: Run, scratch: Scratch) -> tuple[DataFrame, list[date]]:
        keys_df = scratch.store(self.affected_keys(exact).distinct())
        return keys_df, self._whole_periods(
            collect_distinct_dates(keys_df, self.period)
        )

    def _whole_periods(self, days: Sequence[date]) -> list[date]:
        return expand_to_full_months(days) if self.period == "month" else list(days)

    def affected_keys(self, exact: Run) -> DataFrame:
        """Return (ID, period) keys affected by events or snapshots not processed by run `exact`.

        A snapshot affects the stored periods that overlap its version's validity range.
        """
        key = self.dimension.key
        new_events_df = self.inputs.unused_events(exact, self.run_date)
        event_keys_df = clean_events(new_events_df, self.run_date, ids=[key])

        processed_df, new_df = (
            self.dimension.snapshots(feed_df, self.run_date)
            for feed_df in self.inputs.split(self.dimension.feed, exact)
        )
        effective_df = self.dimension.effective(processed_df, new_df)
        changed_df = self.versions.join(
            effective_df, [key, START_DATE_COLUMN], "left_semi"
        )
        start = greatest(
            START_DATE_COLUMN, lit(min(self.table.partitions(), default=self.run_date))
        )
        explode_periods = explode_months if self.period == "month" else explode_days
        snapshot_keys_df = explode_periods(
            changed_df, start, least(END, lit(self.run_date))
        )

        return event_keys_df.select(key, self.period).union(
            snapshot_keys_df.select(key, self.period)
        )


@dataclass
class UserEngagementPlan(FactPlan):
    """Monthly user engagement plan. Daily runs also overwrite from the month of `redo_from` on."""

    dimension = USER
    period = "month"

    redo_from: date = date.max

    def rows(
        self, usage: Usage, apply_layout: DataFrameTransform = _identity
    ) -> DataFrame:
        is_current = col("month") == self.run_date.replace(day=1)
        status = when(is_current, "current_month").otherwise("historical_month")
        fact_df = user_engagement.build(usage, self.versions, apply_layout)
        return fact_df.withColumns(
            {"_etl_strategy": lit(ETL_STRATEGY), "_data_status": status}
        )

    def extend(self, previous_run: Run) -> None:
        """Overwrite the current month. A month's first run also finalizes earlier open months."""
        start_date = min(previous_run.run_date, self.redo_from).replace(day=1)
        open_months = [
            month for month in self.table.partitions() if month >= start_date
        ]
        fact_df = self.rows(
            self.inputs.usage(self.run_date, start_date), self.table.layout.arrange
        )
        self.table.replace_partitions(
            fact_df, self.run, open_months, exact=False, arranged=True
        )

    def repair(self, exact: Run) -> None:
        self._close_ended_months()
        super().repair(exact)

    def _close_ended_months(self) -> None:
        """Mark past months as historical, preserving their metrics and run audit columns."""
        start_month = self.table.completion().reached.replace(day=1)
        run_month = self.run_date.replace(day=1)
        if ended := [
            month
            for month in self.table.partitions()
            if start_month <= month < run_month
        ]:
            closed_df = self.table.read(ended).withColumn(
                "_data_status", lit("historical_month")
            )
            self.table.rewrite(closed_df, [f"month={month}" for month in ended])


@dataclass
class FirmUsagePlan(FactPlan):
    dimension = FIRM
    period = "date"

    lookback_days: int = 0

    def rows(
        self, usage: Usage, apply_layout: DataFrameTransform = _identity
    ) -> DataFrame:
        fact_df = firm_usage.build(usage, self.versions, apply_layout)
        return fact_df.withColumn("_etl_strategy", lit(ETL_STRATEGY))

    def extend(self, previous_run: Run) -> None:
        start_date = get_incremental_start_date(
            self.table, previous_run.run_date, self.lookback_days
        )
        fact_df = self.rows(self.inputs.usage(self.run_date, start_date))
        self.table.upsert(fact_df, self.run, firm_usage.KEY, exact=False)


@dataclass
class DashboardPlan(TablePlan):
    """Daily dashboard plan. Both fact tables must be refreshed first."""

    user_engagement: Table
    firm_usage: Table
    lookback_days: int = 0

    def rebuild(self) -> None:
        fact_dfs = self.user_engagement.read(), self.firm_usage.read()
        self.table.replace(
            dashboard.build(self.inputs.usage(self.run_date), *fact_dfs), self.run
        )

    def extend(self, previous_run: Run) -> None:
        start_date = get_incremental_start_date(
            self.table, previous_run.run_date, self.lookback_days
        )
        engagement_df = self.user_engagement.read_since(
            start_date and start_date.replace(day=1)
        )
        usage = self.inputs.usage(self.run_date, start_date)
        dashboard_df = dashboard.build(
            usage, engagement_df, self.firm_usage.read_since(start_date)
        )
        self.table.replace_partitions(dashboard_df, self.run, exact=False)

    def repair(self, exact: Run) -> None:
        """Recompute the dates that depend on fact rows written after run `exact`.

        A user's monthly score affects only the dates on which that user was active.
        """
        keys_df = exact.written_after(self.user_engagement.read()).select(
            "user_id", "month"
        )
        usage = self.inputs.usage_on(
            expand_to_full_months(collect_distinct_dates(keys_df, "month")),
            self.run_date,
        )
        user_days_df = (
            usage.matching(keys_df)
            .per("date", having=dashboard.ID_COLUMNS)
            .select("date")
        )
        firm_days_df = exact.written_after(self.firm_usage.read()).select("date")
        days = collect_distinct_dates(user_days_df.union(firm_days_df))
        self.table.replace_partitions(self._rows_of(days), self.run)

    def backfill(self, days: Sequence[date], previous_run: Run) -> None:
        dashboard_df = self._rows_of(days)
        self.table.replace_partitions(
            dashboard_df, self.run, days, exact=False, advances=False
        )

    def _rows_of(self, days: Sequence[date]) -> DataFrame:
        months = {day.replace(day=1) for day in days}
        fact_dfs = self.user_engagement.read(months), self.firm_usage.read(days)
        return dashboard.build(self.inputs.usage_on(days, self.run_date), *fact_dfs)
