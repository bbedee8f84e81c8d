"""Helpers to build small input directories from rows defined inline in tests."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import (
    CHECK_RULES,
    FEED_LINES,
    SCHEDULER_RUNS,
    TYPED_FEEDS,
)

INPUTS = (*TYPED_FEEDS, FEED_LINES, SCHEDULER_RUNS, CHECK_RULES)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

day = date.fromisoformat
time = datetime.fromisoformat


def to_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_feeds(input_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every input table from the rows passed under its name, defaulting to an empty table."""
    input_dir.mkdir(exist_ok=True)
    for feed in INPUTS:
        pq.write_table(
            to_arrow_table(feed.schema, rows.get(feed.name, [])),
            feed.path(str(input_dir)),
        )
    return str(input_dir)


def make_event(
    created, user=1, firm=10, kind="ASSISTANT", docs=1, score=5, received=None
) -> tuple:
    return user, firm, kind, docs, score, time(created), time(received or created)


def make_user_snapshot(created, title, user=1, received=None) -> tuple:
    return user, title, day(created), time(received or created)


def make_firm_snapshot(created, size, arr=120, firm=10, received=None) -> tuple:
    return firm, day(created), size, arr, time(received or created)


def make_feed_lines(
    feed: str, file_date: str, lines: Sequence, id_offset: int = 0
) -> list[tuple]:
    """Build the `feed_lines` rows for one file containing a header followed by `lines`."""
    file_name = f"{feed}_{file_date}.csv"
    numbered_lines = enumerate(["HEADER", *lines], start=1)
    return [
        (id_offset + line_no, feed, file_name, day(file_date), line_no, text)
        for line_no, text in numbered_lines
    ]
