"""Base streaming sinks with checkpointing, idempotent batch writes and business date handling."""

import threading
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.streaming.batch_log import BatchLog

# How often a running stream checks for a date rollover.
TICK_SECONDS = 60


class Sink(ABC):
    """Maintains tables in `output_dir` from a stream.

    After a failure, Spark retries the unfinished micro-batch with the same batch ID, so
    `write_batch` must be idempotent. No sink sets an event-time watermark: one client with an
    incorrect clock could advance it by years and cause all subsequent events to be dropped.

    The business date is `run_date`, defaulting to the current UTC date.
    """

    name: str
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.run_date = run_date
        self._writing = threading.Lock()

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the query and await termination, applying date rollovers even without new data."""
        query = self.start(stream_df, interval)
        terminated = False
        empty_df = self.spark.createDataFrame([], self.prepare(stream_df).schema).limit(
            0
        )
        try:
            while not terminated:
                terminated = query.awaitTermination(TICK_SECONDS)
                with self._writing:
                    self.advance(empty_df)
        finally:
            query.stop()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If unset, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._writing:
                self.take(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def today(self) -> date:
        return self.run_date or datetime.now(timezone.utc).date()

    def new_run(self) -> Run:
        return Run(self.today())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from `foreachBatch`."""
        self.write_batch(batch_df, batch_id)

    def advance(self, empty_df: DataFrame) -> None:
        """Apply updates that became due since the last batch. `empty_df` is an empty batch."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the output tables."""


@dataclass(frozen=True)
class _Step:
    """Progress record for one `write_batch` call, triggered by a micro-batch or a date rollover.

    It is persisted before the write, so a retry releases the same date range whenever it runs.
    """

    number: int = -1
    last_batch_id: int = -1
    has_batch: bool = False
    since: str = str(date.min)
    through: str = str(date.min)
    done: bool = True

    def successor(self, today: date, batch_id: int | None = None) -> "_Step":
        has_batch = batch_id is not None
        last_batch_id = batch_id if has_batch else self.last_batch_id
        end_date = max(self.through, str(today))
        return _Step(
            self.number + 1, last_batch_id, has_batch, self.through, end_date, False
        )


class DatedSink(Sink):
    """Maintains the table `name`, buffering future-dated rows in `<name>_held` until due."""

    layout: Layout
    table_type = Table
    date_column = "date"

    def __init__(
        self, spark: SparkSession, output_dir: str, run_date: date | None = None
    ):
        super().__init__(spark, output_dir, run_date)
        self.table = self.table_type(spark, output_dir, self.name, self.layout)
        self.held = BatchLog(spark, output_dir, f"{self.name}_held", Layout(("_slot",)))
        self._progress = Location(spark, f"{output_dir}/_checkpoints/{self.name}.json")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        last_step = self._last_step(batch_df.limit(0))
        if last_step.last_batch_id != batch_id:
            self._apply(last_step.successor(self.today(), batch_id), batch_df)
        elif not last_step.done:
            self._apply(last_step, batch_df)

    def advance(self, empty_df: DataFrame) -> None:
        last_step = self._last_step(empty_df)
        if last_step.done and last_step.through < str(self.today()):
            self._apply(last_step.successor(self.today()), empty_df)

    def _last_step(self, empty_df: DataFrame) -> _Step:
        """Return the last step, first completing an interrupted rollover that Spark won't retry."""
        last_step = _Step(**(self._progress.read_json() or {}))
        return (
            last_step
            if last_step.done or last_step.has_batch
            else self._apply(last_step, empty_df)
        )

    def _apply(self, step: _Step, batch_df: DataFrame) -> _Step:
        self._progress.write_json(asdict(step))
        row_date = col(self.date_column)
        run = self.new_run()
        was_pending = row_date > lit(step.since).cast("date")
        is_due = row_date <= lit(step.through).cast("date")
        due_df = batch_df.filter(is_due)
        future_df = batch_df.filter(~is_due)

        def buffer_future_rows() -> None:
            self.held.add(
                future_df, step.number, run, condense=lambda df: df.filter(was_pending)
            )

        if step.since < step.through and self.held.exists():
            buffer_future_rows()
            released_df = (
                self.held.read().filter(was_pending & is_due).select(batch_df.columns)
            )
            self.write_batch(due_df.union(released_df), step.number)
        else:
            run_concurrently(
                self.spark,
                buffer_future_rows,
                lambda: self.write_batch(due_df, step.number),
            )
        completed_step = replace(step, done=True)
        self._progress.write_json(asdict(completed_step))
        return completed_step
