"""Tests for incremental loading, idempotency and partition pruning in the event store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.ingest.event_store import EventStore
from tallyhouse.plans import refresh
from tallyhouse.sources.feeds import EVENTS, FEED_LINES
from tallyhouse.sources.runs import Run
from tests.comparison import list_data_files, scanned_rows, values
from tests.feeds import (
    to_arrow_table,
    day,
    make_feed_lines,
    make_event,
    create_df,
    time,
    write_feeds,
)
from tests.test_refresh import assert_equals_rebuild

TODAY = day("2024-10-02")
HISTORY = [
    make_event(f"2024-{month:02}-01", user=user_id)
    for month in range(1, 11)
    for user_id in range(20)
]


def write_events_file(feeds, file_name, events):
    pq.write_table(
        to_arrow_table(EVENTS.schema, events), Path(EVENTS.path(feeds), file_name)
    )


@pytest.fixture
def feeds(tmp_path):
    """Create feeds with events stored as a directory so that tests can add files."""
    feeds_dir = write_feeds(tmp_path / "feeds")
    Path(EVENTS.path(feeds_dir)).unlink()
    Path(EVENTS.path(feeds_dir)).mkdir()
    write_events_file(feeds_dir, "history [1].parquet", HISTORY)
    return feeds_dir


@pytest.fixture
def store(spark, feeds, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.sync(feeds, Run(TODAY))
    return store


def test_load_appends_only_to_affected_partitions_and_is_idempotent(
    spark, feeds, store
):
    files_before = list_data_files(store.path)
    write_events_file(
        feeds,
        "late.parquet",
        [make_event("2024-03-01"), (*[None] * 6, time("2024-10-02"))],
    )
    lines = make_feed_lines(
        "events", "2024-10-02", ["1,10,VAULT,1,5,2099-01-01 00:00:00"]
    )
    for _ in range(2):
        store.deliveries.load(create_df(spark, FEED_LINES.schema, lines), Run(TODAY))
        store.sync(feeds, Run(TODAY))
        assert store.read().count() == len(HISTORY) + 3
    added_counts = [
        load["events"] for load_id, load in store.loads().items() if load_id > 1
    ]
    assert added_counts == [{"2024-03-01": 1, "undated": 1}, {"2099-01-01": 1}]
    assert (
        files_before < list_data_files(store.path)
        and len(list_data_files(store.path) - files_before) == 3
    )


def test_read_excludes_rows_from_failed_load(feeds, store, monkeypatch):
    write_events_file(feeds, "late.parquet", [make_event("2024-03-01")])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(store, "_record", lambda load_id: None)
        store.sync(feeds, Run(TODAY))
    assert store.read().count() == len(HISTORY)
    store.sync(feeds, Run(TODAY))
    assert store.read([day("2024-03-01")]).count() == 21


def test_overwritten_feed_is_reloaded(feeds, store):
    write_events_file(feeds, "history [1].parquet", HISTORY[:5])
    store.sync(feeds, Run(TODAY))
    assert store.read().count() == 5 and store.dates() == [day("2024-01-01")]


def test_incremental_runs_scan_only_required_partitions(spark, feeds, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    refresh.daily_run(spark, feeds, output_dir, TODAY, test=False)
    with scanned_rows(spark, "feedback_score") as daily_row_counts:
        refresh.daily_run(spark, feeds, output_dir, day("2024-10-03"), test=False)
    assert daily_row_counts == [20]

    refresh.repair(spark, feeds, output_dir, day("2024-10-03"), test=False)
    write_events_file(feeds, "late.parquet", [make_event("2024-03-05")])
    with scanned_rows(spark, "created") as repair_row_counts:
        warehouse = refresh.repair(
            spark, feeds, output_dir, day("2024-10-03"), test=False
        )
    # The new row is stored, counted and read for both fact tables. Its month is aggregated once.
    assert sorted(repair_row_counts) == [1, 1, 1, 1, 21]
    assert_equals_rebuild(warehouse, feeds, day("2024-10-03"))
    assert values(warehouse.firm_usage.read([day("2024-03-05")]), "total_queries") == [
        (1,)
    ]
