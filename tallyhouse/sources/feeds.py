"""Raw input feeds and their declared schemas. Each is stored at `<folder>/<name>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Optional partition column of a typed feed, holding the date of `created`. It enables partition
# pruning for jobs that need only some dates, such as the daily refresh.
DATE_PARTITION = "created_date"


class SchemaMismatchError(ValueError):
    """A declared column is missing from an input or has a different data type."""


@dataclass(frozen=True, eq=False)
class Feed:
    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(self.path(folder))
        known_columns = [
            name for name in (*self.columns, DATE_PARTITION) if name in df.columns
        ]
        return df if df.columns == known_columns else df.select(*known_columns)

    def stream(self, spark: SparkSession, landing_folder: str) -> DataFrame:
        """Stream the Parquet files that arrive in `landing_folder` or its subfolders."""
        reader = spark.readStream.schema(self.schema)
        return reader.parquet(landing_folder, recursiveFileLookup=True)

    def verify(self, spark: SparkSession, folder: str) -> None:
        """Validate the feed's schema, since `read` would fill missing columns with nulls.

        As usual for Parquet folders, the schema is inferred from a single file.
        """
        actual_types = dict(spark.read.parquet(self.path(folder)).dtypes)
        mismatches = [
            f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


EVENTS = Feed(
    "usage_events",
    {
        "user_id": "bigint",
        "firm_id": "bigint",
        "event_type": "string",
        "num_docs": "int",
        "feedback_score": "int",
        "created": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

USERS = Feed(
    "user_feed",
    {
        "id": "bigint",
        "title": "string",
        "created": "date",
        "received_at": "timestamp_ntz",
    },
)

FIRMS = Feed(
    "firm_feed",
    {
        "id": "bigint",
        "created": "date",
        "firm_size": "int",
        "arr_in_thousands": "int",
        "received_at": "timestamp_ntz",
    },
)

TYPED_FEEDS = (EVENTS, USERS, FIRMS)

# The delivered CSV files, one row per line.
FEED_LINES = Feed(
    "feed_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "file_date": "date",
        "line_no": "int",
        "line_text": "string",
    },
)

# Scheduler log for the nightly refresh, one row per attempt.
SCHEDULER_RUNS = Feed(
    "scheduler_runs",
    {
        "run_id": "string",
        "run_date": "date",
        "started_at": "timestamp_ntz",
        "outcome": "string",
    },
)

# Manually defined data quality rules for the typed feeds.
CHECK_RULES = Feed(
    "check_rules",
    {
        "rule_id": "bigint",
        "table_name": "string",
        "column_names": "array<string>",
        "rule_kind": "string",
        "min_value": "bigint",
        "max_value": "bigint",
        "accepted": "array<string>",
        "parent_table": "string",
        "since_date": "date",
        "severity": "string",
    },
)
