"""Tests for table storage and scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.sources import scratch
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import (
    CorruptTableError,
    Layout,
    MissingTableError,
    Table,
)
from tests.comparison import list_data_files, values
from tests.feeds import day, create_df

MONDAY, TUESDAY, WEDNESDAY = map(day, ("2024-01-01", "2024-01-02", "2024-01-03"))
SCHEMA = "id int, date date, value string"
FIRST = Run(TUESDAY, "first")
SECOND = Run(WEDNESDAY, "second")


@pytest.fixture
def table(spark, tmp_path):
    fact_table = Table(
        spark, str(tmp_path), "facts", Layout(("date",), sort_by=("id",))
    )
    rows = [(1, MONDAY, "a"), (1, TUESDAY, "b"), (2, TUESDAY, "c")]
    fact_table.replace(create_df(spark, SCHEMA, rows), FIRST)
    return fact_table


def test_table_is_plain_partitioned_parquet_with_audit_columns(spark, table):
    assert table.partitions() == [MONDAY, TUESDAY]
    assert table.read().columns == [
        "id",
        "date",
        "value",
        "_loaded_at",
        "_run_id",
        "_run_date",
    ]
    audit_values = values(
        spark.read.parquet(table.path), "_loaded_at", "_run_id", "_run_date"
    )
    assert audit_values == [(FIRST.started_at, "first", TUESDAY)] * 3


def test_upsert_preserves_other_rows_and_partitions(spark, table):
    monday_files = list_data_files(f"{table.path}/date={MONDAY}")
    updates_df = create_df(spark, SCHEMA, [(2, TUESDAY, "new"), (3, WEDNESDAY, "d")])
    table.upsert(updates_df, SECOND, ["id", "date"], exact=False)
    assert values(table.read(), "value", "_run_id") == [
        ("a", "first"),
        ("b", "first"),
        ("d", "second"),
        ("new", "second"),
    ]
    assert list_data_files(f"{table.path}/date={MONDAY}") == monday_files
    assert (table.completion().run, table.completion().exact_run) == (SECOND, FIRST)


def test_replace_partitions_clears_covered_partitions_without_new_rows(spark, table):
    replacement_df = create_df(spark, SCHEMA, [(3, WEDNESDAY, "d")])
    table.replace_partitions(replacement_df, SECOND, covering=[TUESDAY, WEDNESDAY])
    assert values(table.read(), "value") == [("a",), ("d",)]
    assert values(table.read_since(TUESDAY), "value") == [("d",)]


@pytest.mark.parametrize(
    "write",
    [
        Table.replace,
        Table.replace_partitions,
        lambda *args: Table.upsert(*args, ["id", "date"]),
    ],
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    original_rows = values(table.read())
    failing_df = table.read().withColumn(
        "value", when(col("id") == 2, raise_error("no luck"))
    )
    with pytest.raises(Exception, match="no luck"):
        write(
            table, failing_df.withColumn("value", col("value").cast("string")), SECOND
        )
    assert values(table.read()) == original_rows
    assert table.completion().run == FIRST


def test_read_detects_partition_lost_during_overwrite(spark, table, monkeypatch):
    def fail_during_overwrite(df):
        shutil.rmtree(f"{table.path}/date={TUESDAY}")
        raise InterruptedError

    monkeypatch.setattr(table, "_overwrite_partitions", fail_during_overwrite)
    with pytest.raises(InterruptedError):
        table.upsert(
            create_df(spark, SCHEMA, [(2, TUESDAY, "new")]), SECOND, ["id", "date"]
        )
    with pytest.raises(CorruptTableError, match=str(TUESDAY)):
        table.read()


def test_completion_record_falls_back_to_draft_only_if_fully_written(table):
    draft_path = Path(table.path, "_completed.json").rename(
        Path(table.path, "_completed.json.draft")
    )
    assert table.completion().run == FIRST
    draft_path.write_text(draft_path.read_text()[:20])
    assert not table.exists()


def test_read_reflects_changes_from_another_writer(spark, table, tmp_path):
    assert table.read().count() == 3
    Table(spark, str(tmp_path), "facts", table.layout).replace(
        create_df(spark, SCHEMA, []), FIRST
    )
    assert table.partitions() == []
    assert table.read().count() == table.read([MONDAY]).count() == 0


def test_replace_backs_up_directory_without_completion_record(spark, tmp_path):
    untracked_table = Table(spark, str(tmp_path), "foreign")
    spark.range(3).write.parquet(untracked_table.path)
    with pytest.raises(MissingTableError):
        untracked_table.read()
    untracked_table.replace(spark.range(1), FIRST)
    (backup_dir,) = (tmp_path / "_replaced" / "foreign").iterdir()
    assert (
        untracked_table.read().count(),
        spark.read.parquet(str(backup_dir)).count(),
    ) == (1, 3)


def test_materialize_writes_to_shared_folder(spark):
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        Path(scratch.get_shared_folder(spark)).name in path for path in files
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch.Scratch(spark, "test") as scratch_tables:
        path = Path(urlparse(scratch_tables.store(spark.range(3)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists() and Path(scratch.get_shared_folder(spark)).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_cluster_session(**{"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session())
