"""Test helpers to inspect Spark results and compare them with DuckDB output on the same files."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.feeds import INPUTS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in INPUTS:
            connection.read_parquet(feed.path(input_dir)).create_view(feed.name)
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples sorted in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def scanned_rows(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the row count of each non-empty scan of `column`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield row_counts
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)", str(status_store.executionMetrics(execution_id))
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and re.search(
                rf"\b{column}#", node.desc()
            ):
                metric_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                total = metric_values.get(str(metric_ids["number of output rows"]), "0")
                row_counts.extend(filter(None, [int(total.replace(",", ""))]))


@dataclass
class ShuffleStats:
    """Row counts of executed shuffles and column names of planned shuffles."""

    rows: list[int] = field(default_factory=list)
    columns: list[set[str]] = field(default_factory=list)

    def with_at_least(self, min_rows: int) -> int:
        return sum(count >= min_rows for count in self.rows)

    def carry(self, *columns: str) -> bool:
        return any(
            shuffled_columns.issuperset(columns) for shuffled_columns in self.columns
        )


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleStats]:
    """Yield a `ShuffleStats` that is filled on exit from all queries run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    stats = ShuffleStats()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            entry.executionId(): entry
            for entry in as_java(status_store.executionsList())
        }

    previous_ids = set(get_executions())
    yield stats
    for execution_id, execution in get_executions().items():
        if execution_id in previous_ids:
            continue
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)", str(status_store.executionMetrics(execution_id))
            )
        )
        metric_ids = {
            str(metric.accumulatorId())
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name() == "Exchange"
            for metric in as_java(node.metrics())
            if metric.name() == "shuffle records written"
        }
        stats.rows += [
            int(metric_values.get(metric_id, "0").replace(",", ""))
            for metric_id in metric_ids
        ]
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", execution.physicalPlanDescription()
        )
        stats.columns += [
            set(re.findall(r"(\w+)#", names)) for names in exchange_inputs
        ]


def list_data_files(table_dir: str) -> set[str]:
    """Return the relative paths of a table's Parquet files. Every write produces new file names."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("*.parquet")
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} of {expected.num_rows} rows"
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            diff_rows = [
                table.slice(row_index, 1).to_pylist()[0] for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs:\n  got    {diff_rows[0]}\n  wanted {diff_rows[1]}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
