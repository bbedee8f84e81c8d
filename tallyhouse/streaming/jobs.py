"""Jobs that replay the feeds in `input_dir` through a streaming job and return its final table.

Each delivers three batches, stopping and restarting the query between them: the history up to ten
days before the run date, the next five days, and the rest.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from tallyhouse.defaults import CATCH_UP_DATE, RUN_DATE
from tallyhouse.ingest.csv_format import EVENT_FILES, FORMATS
from tallyhouse.models.dimensions import FIRM, USER
from tallyhouse.plans import refresh
from tallyhouse.sources.feeds import EVENTS, FEED_LINES, FIRMS, USERS
from tallyhouse.sources.runs import Run, drop_audit_columns
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.streaming.loaders import (
    CsvFileLoader,
    DimensionHistoryLoader,
    DedupEventLoader,
)
from tallyhouse.streaming.replay import replay_feed, replay_files
from tallyhouse.streaming.rollups import (
    DailyUsageSink,
    FirmUsageSink,
    HourlyQualitySink,
    PowerScoresSink,
)
from tallyhouse.streaming.warehouse import WarehouseRefreshSink


def stream_daily_usage(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the event stream into daily platform usage, excluding events over 24 hours late."""
    sink = DailyUsageSink(spark, create_scratch_folder(spark, "stream"), run_date)
    replay_feed(sink, EVENTS, input_dir, _batch_cutoff_dates(run_date))
    return sink.table.read().select(
        "date",
        "total_events",
        "unique_users",
        "unique_firms",
        "assistant_events",
        "vault_events",
        "workflow_events",
        "total_documents",
        "overall_avg_feedback",
    )


def stream_power_scores(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Update each user's monthly score and tier as events arrive, with no lateness limit."""
    sink = PowerScoresSink(spark, create_scratch_folder(spark, "stream"), run_date)
    replay_feed(sink, EVENTS, input_dir, _batch_cutoff_dates(run_date))
    return drop_audit_columns(sink.table.read())


def stream_firm_usage(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily firm usage and adoption from the stream, with point-in-time attributes."""
    sink = FirmUsageSink(spark, create_scratch_folder(spark, "stream"), run_date)
    sink.dim_firm.replace(
        FIRM.build(FIRMS.read(spark, input_dir), run_date), Run(run_date)
    )
    replay_feed(sink, EVENTS, input_dir, _batch_cutoff_dates(run_date))
    return sink.table.read().select(
        "firm_id",
        "date",
        "total_queries",
        "active_users",
        "firm_size",
        "arr_in_thousands",
        "avg_feedback_score",
        "daily_adoption_rate",
    )


def stream_event_dedup(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate the event stream, dropping late arrivals."""
    sink = DedupEventLoader(spark, create_scratch_folder(spark, "stream"), run_date)
    replay_feed(sink, EVENTS, input_dir, _batch_cutoff_dates(run_date))
    return drop_audit_columns(sink.table.read())


def stream_quality_alerts(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the hours in which too many received events had a missing id or an invalid score."""
    sink = HourlyQualitySink(spark, create_scratch_folder(spark, "stream"))
    replay_feed(sink, EVENTS, input_dir, _batch_cutoff_dates(run_date))
    return drop_audit_columns(sink.alerts())


def stream_dim_user(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the SCD Type 2 user dimension by merging each micro-batch of snapshots."""
    sink = DimensionHistoryLoader(
        spark, create_scratch_folder(spark, "stream"), USER, run_date
    )
    replay_feed(sink, USERS, input_dir, _batch_cutoff_dates(run_date))
    return drop_audit_columns(sink.table.read())


def stream_dim_firm(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the SCD Type 2 firm dimension by merging each micro-batch of snapshots."""
    sink = DimensionHistoryLoader(
        spark, create_scratch_folder(spark, "stream"), FIRM, run_date
    )
    replay_feed(sink, FIRMS, input_dir, _batch_cutoff_dates(run_date))
    return drop_audit_columns(sink.table.read())


def stream_csv_ingest(
    spark: SparkSession, input_dir: str, run_date: date = CATCH_UP_DATE
) -> DataFrame:
    """Ingest event files as they land; summarize accepted and rejected lines per file date."""
    sink = CsvFileLoader(spark, create_scratch_folder(spark, "stream"), run_date)
    replay_files(
        sink,
        FEED_LINES.read(spark, input_dir),
        [EVENT_FILES],
        _batch_cutoff_dates(run_date),
    )
    events = sink.intake.deliveries[EVENT_FILES.name]
    accepted_df = events.accepted().withColumn("accepted", lit(True))
    lines_df = accepted_df.unionByName(events.rejected(), allowMissingColumns=True)
    return lines_df.groupBy("file_date").agg(
        count("accepted").alias("accepted_lines"),
        count_if(isnull("accepted")).alias("rejected_lines"),
        F.sum("num_docs").alias("total_documents"),
        F.max("created").alias("latest_created"),
    )


def stream_warehouse_refresh(
    spark: SparkSession,
    input_dir: str,
    run_date: date = CATCH_UP_DATE,
    first_run_date: date = RUN_DATE,
) -> DataFrame:
    """Build all five tables, refresh them incrementally as files land, and return the dashboard."""
    sink = WarehouseRefreshSink(
        spark, input_dir, create_scratch_folder(spark, "warehouse"), run_date
    )
    refresh.full_refresh(spark, input_dir, sink.output_dir, first_run_date, test=False)
    cutoff_dates = [max(day, first_run_date) for day in _batch_cutoff_dates(run_date)]
    replay_files(sink, FEED_LINES.read(spark, input_dir), FORMATS, cutoff_dates)
    return sink.warehouse.platform_dashboard.read().select(
        "date",
        "total_events",
        "unique_users",
        "unique_firms",
        "total_documents",
        "power_users",
        "avg_power_score",
        "new_users_cohort",
        "returning_users_cohort",
        "active_firms",
        "total_firm_queries",
        "avg_firm_adoption_rate",
    )


def _batch_cutoff_dates(run_date: date) -> list[date]:
    return [run_date - timedelta(days=10), run_date - timedelta(days=5)]
