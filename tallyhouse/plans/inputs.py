"""Read a run's input feeds and identify the rows that an earlier run has not processed."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import is_in_dates, timestamp_ntz_literal, on_or_before
from tallyhouse.ingest.deliveries import DeliveryStore
from tallyhouse.ingest.event_store import EventStore
from tallyhouse.models.usage import Usage
from tallyhouse.sources.feeds import DATE_PARTITION, EVENTS, Feed
from tallyhouse.sources.runs import Run


@dataclass(frozen=True)
class Inputs:
    """Reader for the typed feeds in `folder`, unioned with rows loaded from CSV `deliveries`.

    `received_through` excludes feed rows received after that date, for point-in-time reruns.
    `shared_usage` is a materialized aggregate that is reused instead of rescanning the events.
    If `store` is set, events are read from it, pruned to the requested date partitions.
    """

    spark: SparkSession
    folder: str
    received_through: date | None = None
    deliveries: Sequence[DeliveryStore] = ()
    shared_usage: Usage | None = None
    store: EventStore | None = None

    def read(self, feed: Feed) -> DataFrame:
        return _union_loaded_rows(self._typed(feed), self._loaded(feed))

    def usage(self, end_date: date, start_date: date | None = None) -> Usage:
        shared, start_date = self.shared_usage, (
            None if start_date == date.min else start_date
        )
        if shared and shared.through == end_date and shared.reaches_back_to(start_date):
            return shared.starting(start_date)
        if self.store:
            days = [
                day
                for day in self.store.dates()
                if (start_date or date.min) <= day <= end_date
            ]
            return Usage.of(self._events_on(days), end_date, start_date, by_day=True)
        return Usage.of(self.read(EVENTS), end_date, start_date)

    def usage_on(self, days: Collection[date], end_date: date) -> Usage:
        shared, days = self.shared_usage, [day for day in days if day <= end_date]
        if shared and shared.through == end_date and shared.covers(days):
            return shared.on(days)
        return Usage.of(self._events_on(days), end_date, by_day=bool(self.store)).on(
            days
        )

    def unused_events(self, run: Run, end_date: date) -> DataFrame:
        """Return a superset of the events through `end_date` that `run` has not processed."""
        if self.store:
            return self.store.unused_by(run, end_date, self.received_through)
        return self.split(EVENTS, run)[1]

    def split(self, feed: Feed, run: Run) -> tuple[DataFrame, DataFrame]:
        """Split `feed` into rows processed by `run` and potentially unprocessed rows.

        Unprocessed rows arrived after that run or were future-dated at the time. Ambiguous rows
        are treated as unprocessed because reprocessing is idempotent.
        """
        is_processed = on_or_before("created", run.run_date)
        is_processed &= col("received_at") <= timestamp_ntz_literal(run.started_at)
        is_received_by_run_date = on_or_before("received_at", run.run_date)
        flagged_df = _union_loaded_rows(
            self._typed(feed).withColumn(
                "_used", is_processed & is_received_by_run_date
            ),
            [df.withColumn("_used", is_processed) for df in self._loaded(feed)],
        )
        return flagged_df.filter("_used").drop("_used"), flagged_df.filter(
            "NOT _used"
        ).drop("_used")

    def _events_on(self, days: Collection[date]) -> DataFrame:
        if self.store:
            return self.store.read(days, self.received_through)
        events_df = self.read(EVENTS)
        is_partitioned = DATE_PARTITION in events_df.columns
        return (
            events_df.filter(is_in_dates(DATE_PARTITION, days))
            if is_partitioned
            else events_df
        )

    def _typed(self, feed: Feed) -> DataFrame:
        df = feed.read(self.spark, self.folder)
        if self.received_through:
            df = df.filter(on_or_before("received_at", self.received_through))
        return df

    def _loaded(self, feed: Feed) -> list[DataFrame]:
        """Return the accepted CSV rows for `feed`, using their load time as `received_at`."""
        created_date = col("created").cast("date")
        return [
            store.accepted().withColumns(
                {"received_at": col("_loaded_at"), DATE_PARTITION: created_date}
            )
            for store in self.deliveries
            if store.format.feed is feed and store.has_loads()
        ]


def _union_loaded_rows(
    typed_df: DataFrame, loaded_dfs: Sequence[DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union, (df.select(*typed_df.columns) for df in loaded_dfs), typed_df
    )
