"""Classify the files in the landing folder, load the valid ones and record each file's status."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.ingest import landing
from tallyhouse.ingest.csv_format import FORMATS
from tallyhouse.ingest.deliveries import LOAD_PARTITION_LAYOUT, FILE_KEY, DeliveryStore
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Table

# A file that matches a recorded file on these columns is already processed and is not reopened.
FILE_IDENTITY_COLUMNS = ["file_name", "size", "modified"]

LINE_COUNT_COLUMNS = ("accepted_lines", "rejected_lines")


class FileIngestor:
    """Assigns each landed file the first matching status and records it in `landing_files`.

    - `unrecognised`: neither the file nor any of its parent folders is named after a feed.
    - `bad_header`: the first line does not list the feed's columns in order (case-insensitive).
    - `duplicate`: a file with the same name and content has already been loaded.
    - `loaded`: its lines were written to the feed's typed table or quarantine table.

    Lines from `unrecognised` and `bad_header` files are written to `landing_quarantine`. Landed
    files are never moved.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deliveries = {fmt.name: DeliveryStore(spark, root, fmt) for fmt in FORMATS}
        self.record = Table(spark, root, "landing_files", LOAD_PARTITION_LAYOUT)
        self.quarantine = Table(
            spark, root, "landing_quarantine", LOAD_PARTITION_LAYOUT
        )

    def take(self, files: DataFrame, run: Run) -> None:
        """Ingest the files listed by `landing.scan_files`, in path order.

        `landing_files` is written last, so a retry after a failure reprocesses the same files.
        Each feed uses its own ledger to skip the files it has already loaded.
        """
        if self.record.exists():
            files = files.join(self.record.read(), FILE_IDENTITY_COLUMNS, "left_anti")
        load_id = max(self.record.partitions(), default=0) + 1

        def write_partition(table: Table, df: DataFrame) -> None:
            table.replace_partitions(
                df.withColumn("_load", lit(load_id)), run, [load_id]
            )

        with Scratch(self.spark, "intake") as scratch:
            files = scratch.store(files)
            lines = landing.read_scanned_lines(files, scratch)
            classified = scratch.store(self._judge(files, lines))
            statuses = classified.select("file_name", FILE_KEY, "status")
            lines = lines.join(broadcast(statuses), "file_name")
            is_loaded = col("status") == "loaded"
            feeds_to_load = (
                classified.filter(is_loaded).agg(collect_set("feed")).first()[0]
            )
            rejected = lines.filter(col("status").isin("unrecognised", "bad_header"))
            rejected = rejected.select("file_name", "status", "line_no", "line_text")
            load_tasks = (
                partial(store.load, lines.filter(is_loaded).drop("status"), run)
                for feed, store in self.deliveries.items()
                if feed in feeds_to_load or not store.ledger.exists()
            )
            run_concurrently(
                self.spark,
                partial(write_partition, self.quarantine, rejected),
                *load_tasks,
            )
            ledgers = (store.ledger.read() for store in self.deliveries.values())
            line_counts = reduce(DataFrame.union, ledgers).select(
                FILE_KEY, *LINE_COUNT_COLUMNS
            )
            count_columns = {
                name: zero_if_null(when(is_loaded, col(name)))
                for name in LINE_COUNT_COLUMNS
            }
            write_partition(
                self.record,
                classified.join(line_counts, FILE_KEY, "left").withColumns(
                    count_columns
                ),
            )

    def refused(self) -> DataFrame:
        """Return the rejected files that need manual review."""
        return self.record.read().filter(
            col("status").isin("unrecognised", "bad_header")
        )

    def _judge(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        # Two 64-bit XOR checksums of the numbered lines hash a file without moving it to one task.
        digests = (
            F.hex(bit_xor(xxhash64(lit(salt), "line_no", "line_text")))
            for salt in (0, 1)
        )
        file_summaries = lines.groupBy("file_name").agg(
            concat_ws("-", *digests).alias("digest"),
            bool_or((col("line_no") == 1) & _is_header()).alias("has_header"),
        )
        keyed_files = files.join(file_summaries, "file_name", "left").withColumn(
            FILE_KEY, concat_ws("/", "name", "size", "digest")
        )
        dedup_window = Window.partitionBy(FILE_KEY).orderBy("file_name")
        is_duplicate = row_number().over(dedup_window) > 1
        if self.record.exists():
            loaded_files = self.record.read().filter(col("status") == "loaded")
            keyed_files = keyed_files.join(
                loaded_files.select(FILE_KEY, "_load"), FILE_KEY, "left"
            )
            is_duplicate |= isnotnull("_load")
        status = (
            when(isnull("feed"), "unrecognised")
            .when(~col("has_header").eqNullSafe(True), "bad_header")
            .when(is_duplicate, "duplicate")
            .otherwise("loaded")
        )
        return keyed_files.select(
            *FILE_IDENTITY_COLUMNS,
            "feed",
            "file_date",
            FILE_KEY,
            status.alias("status"),
        )


def _is_header() -> Column:
    """Check whether a line is its feed's header. The reader has already stripped any BOM."""
    matches = (
        when(
            col("feed") == fmt.name, col("line_text").rlike(rf"(?i)\A{fmt.header}\r?\z")
        )
        for fmt in FORMATS
    )
    return coalesce(*matches)
