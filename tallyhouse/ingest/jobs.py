"""Ingestion jobs. Each reads the feeds in `input_dir` and writes its tables to a scratch folder."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallyhouse.defaults import CATCH_UP_DATE, RUN_DATE
from tallyhouse.ingest import events
from tallyhouse.ingest.csv_format import (
    EVENT_FILES,
    FIRM_FILES,
    FORMATS,
    USER_FILES,
    CsvFormat,
    rejected_lines,
)
from tallyhouse.ingest.deliveries import DeliveryStore
from tallyhouse.ingest.event_store import EventStore
from tallyhouse.operators.cleaning import has_invalid_score
from tallyhouse.sources.feeds import DATE_PARTITION, EVENTS, FEED_LINES
from tallyhouse.sources.runs import Run, drop_audit_columns
from tallyhouse.sources.scratch import create_scratch_folder


def firm_csv_load(
    spark: SparkSession, input_dir: str, run_date: date = CATCH_UP_DATE
) -> DataFrame:
    """Load the firm CSV files and return each line's validation result and stored values."""
    return _load(spark, input_dir, run_date, FIRM_FILES).drop("file_date")


def user_csv_load(
    spark: SparkSession, input_dir: str, run_date: date = CATCH_UP_DATE
) -> DataFrame:
    """Load the user CSV files and return each line's validation result and stored values."""
    return _load(spark, input_dir, run_date, USER_FILES).drop("file_date")


def event_csv_load(
    spark: SparkSession, input_dir: str, run_date: date = CATCH_UP_DATE
) -> DataFrame:
    """Load the event CSV files and return each line's file date, validation result and values."""
    return _load(spark, input_dir, run_date, EVENT_FILES)


def event_store_load(
    spark: SparkSession,
    input_dir: str,
    run_date: date = CATCH_UP_DATE,
    first_run_date: date = RUN_DATE,
) -> DataFrame:
    """Load typed events, then CSV events, into the date-partitioned store; return daily metrics."""
    store = EventStore(spark, create_scratch_folder(spark, "warehouse"))
    store.sync(input_dir, Run(first_run_date))
    second_run = Run(run_date)
    store.deliveries.load(FEED_LINES.read(spark, input_dir), second_run)
    store.sync(input_dir, second_run)
    stored_events = store.read()
    totals = stored_events.groupBy(DATE_PARTITION).agg(
        count("*").alias("events"),
        count_if(~col("_from_feed")).alias("added_events"),
        count_if(has_invalid_score()).alias("invalid_scores"),
        F.sum("num_docs").alias("total_documents"),
        F.max("received_at").cast("date").alias("last_delivery"),
    )
    # Count distinct IDs separately to keep the other totals out of their shuffles and hash tables.
    for key, name in (("user_id", "unique_users"), ("firm_id", "unique_firms")):
        id_counts = stored_events.groupBy(DATE_PARTITION).agg(
            count_distinct(key).alias(name)
        )
        totals = totals.unionByName(id_counts, allowMissingColumns=True)
    counts = (
        "events",
        "added_events",
        "invalid_scores",
        "unique_users",
        "unique_firms",
    )
    metrics = (
        F.max(name).alias(name)
        for name in (*counts, "total_documents", "last_delivery")
    )
    return totals.groupBy(DATE_PARTITION).agg(*metrics)


def csv_rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rejected line count and first rejected line number per file and reason."""
    lines = FEED_LINES.read(spark, input_dir)
    rejected = reduce(
        DataFrame.union, (rejected_lines(fmt.parse(lines)) for fmt in FORMATS)
    )
    return rejected.groupBy("file_name", "file_date", "problem").agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )


def event_validation(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split events into clean and quarantine tables; return all with model eligibility flags."""
    output_dir = create_scratch_folder(spark, "validation")
    clean, quarantine = events.store_validated(
        spark, input_dir, output_dir, Run(run_date)
    )
    return drop_audit_columns(clean.read().unionByName(quarantine.read())).drop(
        "received_at"
    )


def event_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate events, keeping the earliest received record and the number of copies."""
    return events.deduplicate(EVENTS.read(spark, input_dir))


def _load(
    spark: SparkSession, input_dir: str, run_date: date, csv_format: CsvFormat
) -> DataFrame:
    deliveries = DeliveryStore(
        spark, create_scratch_folder(spark, "deliveries"), csv_format
    )
    deliveries.load(FEED_LINES.read(spark, input_dir), Run(run_date))
    accepted = deliveries.accepted().withColumn("accepted", lit(True))
    rejected = deliveries.rejected().withColumn("accepted", lit(False))
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "file_date", "accepted", *csv_format.columns)
