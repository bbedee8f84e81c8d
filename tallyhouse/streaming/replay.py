"""Replay archived data through a streaming job in arrival order, for backfills and test runs.

The archive is split into deliveries at the given cutoff dates. Deliveries land one at a time, and
the job is restarted for each, so it has to resume from its checkpoint.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import on_or_before
from tallyhouse.ingest import landing
from tallyhouse.ingest.csv_format import CsvFormat
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.streaming.loaders import CsvFileLoader
from tallyhouse.streaming.sink import Sink


def replay_feed(
    sink: Sink, feed: Feed, input_dir: str, cutoff_dates: Sequence[date]
) -> None:
    """Stream a typed feed into `sink`, split into deliveries at the inclusive `cutoff_dates`."""
    spark = sink.spark
    staging_dir = Location(spark, create_scratch_folder(spark, "packed"))
    landing_dir = Location(spark, create_scratch_folder(spark, "landing"))
    archive_df = feed.read(spark, input_dir).withColumn(
        "delivery", _delivery_index("received_at", cutoff_dates)
    )
    archive_df.write.mode("append").partitionBy("delivery").parquet(staging_dir.path)
    stream_df = feed.stream(spark, landing_dir.path)
    for index in range(len(cutoff_dates) + 1):
        _move_delivery_if_exists(
            staging_dir / f"delivery={index}", landing_dir / str(index)
        )
        sink.run(stream_df)


def replay_files(
    sink: CsvFileLoader,
    lines_df: DataFrame,
    formats: Sequence[CsvFormat],
    cutoff_dates: Sequence[date],
) -> None:
    """Stream archived CSV lines into `sink` as files, split into deliveries as in `replay_feed`.

    The sink's `run_date` is set to each cutoff date in turn and restored for the final delivery.
    """
    spark = sink.spark
    staging_dir = Location(spark, create_scratch_folder(spark, "packed"))
    landing_dir = Location(spark, create_scratch_folder(spark, "landing"))
    archive_df = lines_df.withColumn(
        "delivery", _delivery_index("file_date", cutoff_dates)
    )
    export_tasks = (
        partial(
            landing.export_files,
            archive_df,
            fmt,
            (staging_dir / fmt.name).path,
            ["delivery"],
        )
        for fmt in formats
    )
    run_concurrently(spark, *export_tasks)
    stream_df = landing.scan_files(spark, spark.readStream, landing_dir.path)
    for index, run_date in enumerate([*cutoff_dates, sink.run_date]):
        for fmt in formats:
            _move_delivery_if_exists(
                staging_dir / f"{fmt.name}/delivery={index}",
                landing_dir / f"{fmt.name}/{index}",
            )
        sink.run_date = run_date
        sink.run(stream_df)


def _move_delivery_if_exists(delivery_dir: Location, target_dir: Location) -> None:
    if delivery_dir.exists():
        delivery_dir.move_to(target_dir)


def _delivery_index(arrival_column: str, cutoff_dates: Sequence[date]) -> Column:
    return sum(
        (
            (~on_or_before(arrival_column, cutoff)).cast("int")
            for cutoff in cutoff_dates
        ),
        lit(0),
    )
