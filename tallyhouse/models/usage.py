"""Shared input for the three event models."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import is_in_dates, month_start
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import clean_events
from tallyhouse.sources.scratch import Scratch

# The coarsest grain from which every model can still be derived exactly.
DAILY_GRAIN = ("user_id", "firm_id", "date", "other_type")

# A task can join and merge this many summaries in a few hundred megabytes, without spilling.
SUMMARIES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Usage:
    """Cleaned events from `since` to `through` (inclusive), or their daily summaries.

    For a single model, aggregating the events directly to its grain is most efficient. For several
    models, `stored` scans the events once and materializes summaries that they all share.
    If `days` is set, only those dates are covered. Events clustered by day (`by_day`) are
    aggregated without a shuffle, which can leave several partial summaries per `DAILY_GRAIN` key
    to merge. `all_summaries` is the materialized table that `rows` is selected from, if any.
    """

    rows: DataFrame
    through: date
    since: date | None = None
    is_summarized: bool = False
    days: frozenset[date] | None = None
    by_day: bool = False
    all_summaries: DataFrame | None = None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        through: date,
        since: date | None = None,
        by_day: bool = False,
    ) -> "Usage":
        df = clean_events(events, through, since).withColumn(
            "other_type", activity.other_type()
        )
        return cls(df, through, since, by_day=by_day)

    def per(self, *keys: str, having: Sequence[str] = ()) -> DataFrame:
        """Aggregate by `keys`, excluding rows with a null in any of the `having` ID columns."""
        df = self.rows
        for column in having:
            df = df.filter(isnotnull(column))
        if not self.is_summarized:
            return activity.summarize(df, *keys)
        return df if keys == DAILY_GRAIN else activity.merge(df, *keys)

    def daily(self, having: Sequence[str] = ()) -> DataFrame:
        """Return summaries at `DAILY_GRAIN`, with a `month` column."""
        df = self.per(*DAILY_GRAIN, having=having)
        return df if self.is_summarized else df.withColumn("month", month_start("date"))

    def grouped_by(self, *keys: str) -> "Usage":
        """Repartition summaries so that all grains that include `keys` share one shuffle.

        Raw events are not repartitioned, since partial aggregation greatly reduces them before
        their first shuffle.
        """
        return replace(self, rows=self.spread(self.rows, *keys))

    def spread(self, df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Repartition summaries or their rollups by `keys`, scaling with the summary count.

        Adaptive execution coalesces small partitions of an aggregation but never splits large ones.
        Data derived from raw events is returned unchanged because its row count is unknown.
        """
        if not self.is_summarized:
            return df
        if self._tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            return df.repartition(self._tasks, *keys)
        return df.repartition(*keys)

    @cached_property
    def _tasks(self) -> int:
        summaries = self.rows if self.all_summaries is None else self.all_summaries
        return ceil(summaries.count() / SUMMARIES_PER_TASK)

    def stored(self, scratch: Scratch) -> "Usage":
        if self.is_summarized:
            return self
        events = activity.mark_clustered_by_day(self.rows) if self.by_day else self.rows
        summaries = scratch.store(activity.summarize(events, *DAILY_GRAIN))
        summaries = summaries.withColumn("month", month_start("date"))
        return replace(
            self, rows=summaries, is_summarized=True, all_summaries=summaries
        )

    def reaches_back_to(self, start_date: date | None) -> bool:
        return self.days is None and (self.since or date.min) <= (
            start_date or date.min
        )

    def covers(self, days: Collection[date]) -> bool:
        if self.days is None:
            return self.reaches_back_to(min(days, default=self.through))
        return self.days.issuperset(days)

    def first_day(self) -> date | None:
        """Return a lower bound on the event dates, or None if unknown.

        Without `since`, summaries are queried for their minimum date. Raw events are not worth
        the extra scan.
        """
        if self.since or not self.is_summarized:
            return self.since
        return self.rows.agg(F.min("date")).first()[0]

    def starting(self, start_date: date | None) -> "Usage":
        if start_date is None:
            return self
        return replace(
            self, rows=self.rows.filter(col("date") >= start_date), since=start_date
        )

    def on(self, days: Collection[date]) -> "Usage":
        df = self.rows.filter(is_in_dates("date", days))
        since = min(days, default=self.through)
        return replace(self, rows=df, since=since, days=frozenset(days))

    def matching(self, keys_df: DataFrame) -> "Usage":
        return replace(self, rows=self.rows.join(keys_df, keys_df.columns, "left_semi"))
