"""Streaming sinks that incrementally maintain aggregate tables from the event stream."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from tallyhouse.functions.dates import OPEN_END_DATE, hour_start
from tallyhouse.functions.labels import alert_level
from tallyhouse.models import dashboard, firm_usage, user_engagement
from tallyhouse.models.dimensions import FIRM
from tallyhouse.operators import activity, cleaning
from tallyhouse.operators.periods import collect_distinct_dates
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.revisions import MergeOnReadTable
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Layout, WriteDistribution, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batch_log import BatchLog
from tallyhouse.streaming.loaders import DimensionHistoryLoader
from tallyhouse.streaming.sink import DatedSink, Sink


class ExactRollupSink(DatedSink):
    """Base class for rollups with exact distinct counts that accept arbitrarily late events.

    Each micro-batch is stored as partial aggregates at `grain`, partitioned by period. The affected
    rows are then recomputed from the partial aggregates of those periods and upserted. State is
    therefore kept in files, and executors hold no state that grows with the history.
    """

    keys: tuple[str, ...]
    grain: tuple[str, ...]  # Key columns plus any columns that need distinct counts.
    period = "date"

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        super().__init__(spark, output_dir, run_date)
        layout = Layout((self.period, "_slot"))
        self.summaries = BatchLog(spark, output_dir, f"{self.name}_summaries", layout)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run = self.new_run()
        with Scratch(self.spark, "batch") as scratch:
            batch_summaries_df = scratch.store(
                activity.summarize(batch_df, *self.grain)
            )
            periods = collect_distinct_dates(batch_summaries_df, self.period)
            self.summaries.add(
                batch_summaries_df, batch_id, run, periods, self._condense
            )
        history_df = self.summaries.read(periods)
        all_keys_changed = batch_id == 0 or self.keys == (self.period,)
        if not all_keys_changed:
            changed_keys_df = (
                history_df.filter(col("_batch") == batch_id)
                .select(*self.keys)
                .distinct()
            )
            history_df = join_skewed_aggregate(
                history_df, changed_keys_df, self.keys, "left_semi"
            )
        self.table.upsert(self.finish(history_df, periods), run, self.keys)

    def _condense(self, summaries_df: DataFrame) -> DataFrame:
        metadata_aggs = {
            name: F.max(name) for name in summaries_df.columns if name.startswith("_")
        }
        return activity.merge(summaries_df, *self.grain, **metadata_aggs)

    @abstractmethod
    def finish(self, summaries_df: DataFrame, periods: list[date]) -> DataFrame:
        """Compute the output rows from all partial aggregates of the affected keys in `periods`."""


class DailyUsageSink(ExactRollupSink):
    """Maintains daily platform totals for events that arrived within the allowed lateness."""

    name = "live_daily_usage"
    layout = Layout(("date",), spread=WriteDistribution.EVENLY)
    keys = ("date",)
    grain = ("date", "user_id", "firm_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.clean_platform_events(stream_df, run_date=None).filter(
            ~cleaning.is_late_arrival()
        )

    def finish(self, summaries_df: DataFrame, periods: list[date]) -> DataFrame:
        daily_df = activity.merge(
            summaries_df,
            "date",
            unique_users=count_distinct("user_id"),
            unique_firms=count_distinct("firm_id"),
        )
        return daily_df.select(
            "date", "unique_users", "unique_firms", *dashboard.event_totals()
        )


class PowerScoresSink(ExactRollupSink):
    """Maintains each user's monthly power score and tier."""

    name = "live_power_scores"
    layout = Layout(("month",), sort_by=("user_id",))
    table_type = MergeOnReadTable
    keys = ("user_id", "month")
    grain = (*keys, "other_type")
    period = "month"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = cleaning.user_events(stream_df, run_date=None)
        return events_df.withColumn("other_type", activity.other_type())

    def finish(self, summaries_df: DataFrame, periods: list[date]) -> DataFrame:
        by_type_df = activity.merge(summaries_df, *self.keys, "other_type")
        return user_engagement.score(by_type_df, *self.keys).select(
            *self.keys,
            "total_queries",
            "active_days",
            "power_user_score",
            "power_user_tier",
        )


class FirmUsageSink(ExactRollupSink):
    """Maintains firm usage, enriching each batch with the stored and streamed snapshots so far."""

    name = "live_firm_usage"
    layout = Layout(("date",), sort_by=("firm_id",))
    keys = firm_usage.KEY
    grain = (*keys, "user_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        super().__init__(spark, output_dir, run_date)
        self.dim_firm = Warehouse(spark, output_dir).dim_firm
        self.live_dim_firm = DimensionHistoryLoader(spark, output_dir, FIRM).table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.firm_events(stream_df, run_date=None)

    def finish(self, summaries_df: DataFrame, periods: list[date]) -> DataFrame:
        daily_df = firm_usage.aggregate_firm_days(
            activity.merge(summaries_df, *self.keys, "user_id")
        )
        start_date = min(periods, default=OPEN_END_DATE)
        end_date = max(periods, default=OPEN_END_DATE)
        return firm_usage.enrich_firm_days(
            daily_df, self._versions(), end_date, start_date
        )

    def _versions(self) -> DataFrame:
        if not self.live_dim_firm.exists():
            return self.dim_firm.read()
        live_df = self.live_dim_firm.read()
        return (
            FIRM.versions(live_df.union(self.dim_firm.read()))
            if self.dim_firm.exists()
            else live_df
        )


class HourlyQualitySink(Sink):
    """Maintains invalid event counts and the current alert level for each arrival hour.

    The counts live in Spark's state store, which grows by one small row per hour, so this sink
    runs best with few shuffle partitions. The alert level resets to null if later rows clear it.
    """

    name = "live_hourly_quality"
    layout = Layout(
        ("_month",), derive="trunc(date(hour_start), 'month')", sort_by=("hour_start",)
    )
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        super().__init__(spark, output_dir, run_date)
        self.table = Table(spark, output_dir, self.name, self.layout)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = stream_df.groupBy(
            hour_start("received_at").alias("hour_start")
        ).agg(
            count("*").alias("records"),
            count_if(cleaning.has_missing_id()).alias("null_id_records"),
            count_if(cleaning.has_invalid_score()).alias("invalid_score_records"),
        )
        level = alert_level("records", "null_id_records", "invalid_score_records")
        return hourly_df.withColumn("alert_level", level)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, self.new_run(), ["hour_start"])

    def advance(self, empty_df: DataFrame) -> None:
        if not self.table.exists():
            self.table.replace(empty_df, self.new_run())

    def alerts(self) -> DataFrame:
        return self.table.read().filter(isnotnull("alert_level"))
