"""Exactly-once loading of delivered CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.ingest.csv_format import CsvFormat, accepted_rows, rejected_lines
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Layout, WriteDistribution, Table

# Column that uniquely identifies a file. If absent, it is derived from the delivery date and name.
FILE_KEY = "file_key"

LOAD_PARTITION_LAYOUT = Layout(partition_by=("_load",), spread=WriteDistribution.AS_IS)


class DeliveryStore:
    """Storage for one feed's typed rows, quarantined lines and ledger of processed files.

    All three tables are partitioned by a sequential load id. The ledger is written last to commit
    the load, and only committed loads are read. Partial output from a failed load is therefore
    invisible, and the next load reuses its id and overwrites it.
    """

    def __init__(self, spark: SparkSession, root: str, csv_format: CsvFormat):
        self.format = csv_format
        self.typed = Table(
            spark, root, f"{csv_format.name}_loaded", LOAD_PARTITION_LAYOUT
        )
        self.quarantine = Table(
            spark, root, f"{csv_format.name}_quarantine", LOAD_PARTITION_LAYOUT
        )
        self.ledger = Table(
            spark, root, f"{csv_format.name}_files", LOAD_PARTITION_LAYOUT
        )

    def load(self, lines_df: DataFrame, run: Run) -> None:
        """Load this feed's files from `lines_df`, skipping those already in the ledger."""
        if FILE_KEY not in lines_df.columns:
            lines_df = lines_df.withColumn(
                FILE_KEY, concat_ws("/", "file_date", "file_name")
            )
        committed_ids = self.ledger.partitions()
        if committed_ids:
            lines_df = lines_df.join(self.ledger.read(), FILE_KEY, "left_anti")
        load_id = max(committed_ids, default=0) + 1

        def write_partition(table: Table, df: DataFrame) -> None:
            table.replace_partitions(
                df.withColumn("_load", lit(load_id)), run, [load_id]
            )

        with cached(self.format.parse(lines_df)) as parsed_df:
            run_concurrently(
                lines_df.sparkSession,
                lambda: write_partition(self.typed, accepted_rows(parsed_df)),
                lambda: write_partition(self.quarantine, rejected_lines(parsed_df)),
            )
            file_stats_df = parsed_df.groupBy(FILE_KEY, "file_name", "file_date").agg(
                count_if("accepted").alias("accepted_lines"),
                count_if(~col("accepted")).alias("rejected_lines"),
            )
            write_partition(self.ledger, file_stats_df)

    def has_loads(self) -> bool:
        return bool(self.ledger.partitions())

    def accepted(self) -> DataFrame:
        return self.typed.read(self.ledger.partitions())

    def rejected(self) -> DataFrame:
        return self.quarantine.read(self.ledger.partitions())
