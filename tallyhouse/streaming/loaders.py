"""Streaming sinks that load rows without aggregating them."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest.intake import FileIngestor
from tallyhouse.models.dimensions import START_DATE_COLUMN, Dimension
from tallyhouse.operators.cleaning import is_late_arrival
from tallyhouse.plans.dimensions import merge_snapshots
from tallyhouse.sources.pieces import SPLIT_COLUMN, repartition_into_splits
from tallyhouse.sources.revisions import MergeOnReadTable
from tallyhouse.sources.tables import Layout
from tallyhouse.sources.warehouse import dimension_layout
from tallyhouse.streaming.batch_log import BatchLog
from tallyhouse.streaming.sink import DatedSink, Sink


class DedupEventLoader(DatedSink):
    """Appends each event once, provided that at least one copy arrived within the allowed lateness.

    The target table serves as the deduplication state. A batch is compared only with existing
    events for the same dates, excluding any written by a failed attempt at the same batch.
    """

    name = "live_events"
    layout = Layout(("_date", "_slot"))
    table_type = BatchLog
    date_column = "_date"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = stream_df.filter(~is_late_arrival())
        return on_time_df.drop("received_at").withColumn(
            "_date", col("created").cast("date")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        row_counts = dict(batch_df.groupBy("_date").count().collect())
        new_df, dates = batch_df, list(row_counts)
        if self.table.exists():
            existing_df = self.table.read(dates).filter(col("_batch") < batch_id)
            join_conditions = (
                new_df[column].eqNullSafe(existing_df[column])
                for column in batch_df.columns
            )
            new_df = new_df.join(
                existing_df, reduce(operator.and_, join_conditions), "left_anti"
            )
        # A single shuffle both colocates duplicates and groups rows by output file.
        new_df = (
            repartition_into_splits(new_df, "_date", row_counts)
            .distinct()
            .drop(SPLIT_COLUMN)
        )
        new_df = new_df.sortWithinPartitions("_date")
        self.table.add(new_df, batch_id, self.new_run(), dates, arranged=True)


class DimensionHistoryLoader(DatedSink):
    """Merges snapshots into an SCD Type 2 dimension, handling duplicates and any late arrivals."""

    table_type = MergeOnReadTable
    date_column = START_DATE_COLUMN

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        dimension: Dimension,
        run_date: date | None = None,
    ):
        self.name = f"live_{dimension.name}"
        self.layout = dimension_layout(dimension.key)
        self.dimension = dimension
        super().__init__(spark, output_dir, run_date)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.dimension.snapshots(stream_df, run_date=None)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_snapshots(self.table, self.dimension, batch_df, self.new_run())


class CsvFileLoader(Sink):
    """Loads files from a `landing.scan_files` stream with the same `FileIngestor` as batch runs.

    Their rows are therefore available to every later warehouse refresh.
    """

    name = "live_files"

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        super().__init__(spark, output_dir, run_date)
        self.intake = FileIngestor(spark, output_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.intake.take(batch_df, self.new_run())

    def advance(self, empty_df: DataFrame) -> None:
        """Create the tables from an empty batch if no file has triggered a batch yet."""
        if not self.intake.record.exists():
            self.intake.take(empty_df, self.new_run())
