"""Test that dimension merges write only the histories of changed keys."""

from tallyhouse.models.dimensions import USER
from tallyhouse.plans.dimensions import merge_snapshots
from tallyhouse.sources import revisions
from tallyhouse.sources.feeds import USERS
from tallyhouse.sources.runs import Run, drop_audit_columns
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, list_data_files
from tests.feeds import day, create_df, make_user_snapshot

TODAY = day("2024-12-31")
SIGNUPS = [make_user_snapshot("2024-01-01", "Trainee", user) for user in range(1000)]


def merge(table, snapshots):
    snapshots_df = USER.snapshots(
        create_df(table.spark, USERS.schema, snapshots), TODAY
    )
    merge_snapshots(table, USER, snapshots_df, Run(TODAY))


def test_merge_writes_only_histories_of_changed_keys(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).dim_user
    merge(table, SIGNUPS)
    initial_files = list_data_files(table.path)
    merge(
        table, [make_user_snapshot("2024-02-01", "Counsel", user) for user in range(10)]
    )
    new_files = [
        f"{table.path}/{name}" for name in list_data_files(table.path) - initial_files
    ]
    assert (
        initial_files < list_data_files(table.path)
        and spark.read.parquet(*new_files).count() == 20
    )
    assert table.read().count() == 1010


def test_revisions_are_compacted_and_reads_match_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "MOST_REVISIONS", 3)
    table = Warehouse(spark, str(tmp_path)).dim_user
    snapshots = SIGNUPS[:20]
    merge(table, snapshots)
    for month in (9, 5, 7, 3, 6):
        changes = [
            make_user_snapshot(f"2024-0{month}-01", f"Role {month}", user)
            for user in (0, month)
        ]
        merge(table, changes)
        snapshots += changes
        expected_df = USER.build(create_df(spark, USERS.schema, snapshots), TODAY)
        assert_same_rows(drop_audit_columns(table.read()), expected_df)
    assert table.completion().revisions == 2

    before_compaction = table.read().toArrow()
    table.fold()
    assert_same_rows(
        spark.read.parquet(table.path).select(before_compaction.column_names),
        before_compaction,
    )
