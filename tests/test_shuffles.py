"""Tests for shuffle counts and shuffled columns during a refresh, with broadcast joins disabled."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.ingest import landing
from tallyhouse.ingest.csv_format import EVENT_FILES
from tallyhouse.ingest.event_store import EventStore
from tallyhouse.ingest.intake import FileIngestor
from tallyhouse.ingest.jobs import event_store_load
from tallyhouse.models.usage import DAILY_GRAIN, Usage
from tallyhouse.models.views import LazyViews
from tallyhouse.operators import activity
from tallyhouse.plans import refresh
from tallyhouse.plans.jobs import SimulatedFailure
from tallyhouse.plans.table_plan import Mode
from tallyhouse.sources.feeds import EVENTS
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.streaming.jobs import stream_event_dedup
from tests.comparison import assert_same_rows, shuffles, values
from tests.feeds import day, make_event, create_df, time, write_feeds

TODAY = day("2024-10-02")
USERS = 300
USER_DAYS = 2 * USERS


@pytest.fixture(autouse=True)
def without_broadcasts(session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def feeds(tmp_path):
    """Write feeds with two identical events per user on each of two days."""
    days = ("2024-10-01", "2024-10-02")
    events = [
        make_event(created, user, user % 10)
        for created in days
        for user in range(USERS)
    ]
    return write_feeds(tmp_path / "feeds", usage_events=events * 2)


@pytest.fixture
def small_pieces(monkeypatch, session_setting):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr("tallyhouse.sources.pieces.FIELDS_PER_PIECE", 900)
    monkeypatch.setattr("tallyhouse.sources.pieces.ROWS_PER_BUNDLE", 20)
    monkeypatch.setattr("tallyhouse.sources.pieces.CHUNK_BYTES", 10_000)


def test_events_are_shuffled_in_batches_and_stored_unchanged(
    spark, tmp_path, small_pieces
):
    events = [
        make_event("2024-10-01 10:00:00.000001", 2**62 + user) for user in range(1000)
    ]
    events += [
        make_event("9999-12-31", kind=""),
        *[(*[None] * 6, time("2024-10-02"))] * 200,
    ]
    feeds = write_feeds(tmp_path / "feeds", usage_events=events)
    store = EventStore(spark, str(tmp_path))
    with shuffles(spark) as stats:
        store.sync(feeds, Run(TODAY))
    assert 0 < sum(stats.rows) < len(events) / 10
    assert_same_rows(store.read().select(*EVENTS.columns), EVENTS.read(spark, feeds))
    assert store.read().filter("_available_at = received_at").count() == len(events)
    assert len(store.read([day("2024-10-01")]).inputFiles()) > 1


@pytest.mark.parametrize("chunk_bytes", [1, 2**30])
def test_merged_map_side_aggregates_match_shuffled_aggregates(
    spark, odd_feeds, monkeypatch, small_pieces, chunk_bytes
):
    monkeypatch.setattr(activity, "CHUNK_BYTES", chunk_bytes)
    usage = Usage.of(EVENTS.read(spark, odd_feeds), TODAY, by_day=True)
    with Scratch(spark, "usage") as scratch:
        with shuffles(spark) as stats:
            stored_usage = usage.stored(scratch)
        assert stats.rows == []
        assert_same_rows(
            activity.merge(stored_usage.rows, *DAILY_GRAIN), usage.per(*DAILY_GRAIN)
        )


def test_landing_file_ingestion_does_not_shuffle_lines(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    lines = [f"{user},10,VAULT,1,5,2024-10-01 00:00:00" for user in range(USERS)]
    (landing_dir / "events.csv").write_text("\n".join([EVENT_FILES.header, *lines]))
    ingestor = FileIngestor(spark, str(tmp_path / "warehouse"))
    with shuffles(spark) as stats:
        ingestor.take(
            landing.scan_files(spark, spark.read, str(landing_dir)), Run(TODAY)
        )
    assert stats.with_at_least(USERS) == 0
    assert (
        ingestor.deliveries["events"].accepted().agg(F.max("line_no")).first()[0]
        == USERS + 1
    )


def test_resumed_build_does_not_shuffle_user_sums_or_firm_labels(
    spark, feeds, tmp_path
):
    def fail_on_firm_usage(table_name):
        if table_name == "firm_usage":
            raise SimulatedFailure

    output_dir = str(tmp_path / "warehouse")
    with pytest.raises(SimulatedFailure):
        request = refresh.Request(Mode.FULL, feeds, Run(TODAY), test=False)
        refresh.execute(spark, output_dir, request, fail_on_firm_usage)
    with shuffles(spark) as stats:
        warehouse = refresh.resume(spark, output_dir)
    assert stats.carry("user_id", "total_queries") and not stats.carry(
        "user_id", "date", "sum"
    )
    assert stats.carry("firm_size", "active_users")
    assert not stats.carry("arr_tier") and not stats.carry("firm_health_status")
    assert (
        values(warehouse.firm_usage.read(), "active_users", "total_queries")
        == [(30, 60)] * 20
    )


def test_upsert_shuffles_existing_rows_once_and_splits_large_partition(
    spark, tmp_path, small_pieces
):
    schema = "id bigint, date date, state string"
    table = Table(spark, str(tmp_path), "facts", Layout(("date",), sort_by=("id",)))
    unchanged_rows = [(key, TODAY, "kept") for key in (None, *range(10, 1000))]
    stale_rows = [(key, TODAY, "stale") for key in range(10)] * 2
    new_rows = [(key, TODAY, "fresh") for key in (None, 0, *range(-5, 10))]
    table.replace(create_df(spark, schema, unchanged_rows + stale_rows), Run(TODAY))
    with shuffles(spark) as stats:
        table.upsert(create_df(spark, schema, new_rows), Run(TODAY), ["id", "date"])
    assert stats.with_at_least(len(unchanged_rows)) == 1
    assert_same_rows(
        table.read().select("id", "date", "state"),
        create_df(spark, schema, unchanged_rows + new_rows),
    )
    assert len(table.read().inputFiles()) > 1


def test_event_store_distinct_counts_shuffle_user_and_firm_ids_separately(spark, feeds):
    daily_df = event_store_load(spark, feeds)
    with shuffles(spark) as stats:
        assert (
            values(daily_df, "events", "unique_users", "unique_firms")
            == [(600, USERS, 10)] * 2
        )
    assert stats.with_at_least(USER_DAYS) == 1
    assert {"created_date", "user_id"} in stats.columns and not stats.carry(
        "user_id", "firm_id"
    )


def test_runs_across_month_end_do_not_shuffle_weights_or_usage_patterns(
    spark, feeds, tmp_path
):
    output_dir = str(tmp_path / "warehouse")
    with shuffles(spark) as stats:
        for run_date in (TODAY, day("2024-11-01")):
            warehouse = refresh.daily_run(
                spark, feeds, output_dir, run_date, lookback_days=1, test=False
            )
    assert not stats.carry("usage_pattern") and not stats.carry("active_days_weight")
    stored_rows = values(
        warehouse.user_engagement.read(), "total_queries", "_data_status"
    )
    assert stored_rows == [(4, "historical_month")] * USERS


def test_backfill_adds_labels_after_last_shuffle(spark, feeds, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    refresh.full_refresh(spark, feeds, output_dir, TODAY, test=False)
    with shuffles(spark) as stats:
        warehouse = refresh.backfill(
            spark, feeds, output_dir, day("2024-10-03"), TODAY, TODAY, test=False
        )
    assert not stats.carry("usage_pattern") and not stats.carry("arr_tier")
    stored_rows = values(
        warehouse.firm_usage.read([TODAY]), "total_queries", "_run_date"
    )
    assert stored_rows == [(60, day("2024-10-03"))] * 10


def test_daily_run_does_not_shuffle_event_audit_columns_or_user_day_sums(
    spark, feeds, tmp_path
):
    output_dir = str(tmp_path / "warehouse")
    with shuffles(spark) as stats:
        warehouse = refresh.daily_run(spark, feeds, output_dir, TODAY)
    assert stats.carry("user_id", "date") and not stats.carry("user_id", "date", "sum")
    assert not stats.carry("created", "_run_id")
    assert warehouse.test_reports.read().select("table_name").distinct().count() == 5


def test_dashboard_does_not_shuffle_per_firm_event_totals(spark, feeds):
    dashboard_df = LazyViews(spark, feeds, TODAY, one_scan=True).platform_dashboard
    with shuffles(spark) as stats:
        assert (
            values(dashboard_df, "high_satisfaction_events", "unique_firms")
            == [(600, 10)] * 2
        )
    assert stats.carry("firm_id", "month") and not stats.carry("firm_id", "date")


def test_event_batch_is_deduplicated_and_partitioned_in_one_shuffle(
    spark, feeds, small_pieces
):
    with shuffles(spark) as stats:
        deduped_df = stream_event_dedup(spark, feeds)
    assert stats.with_at_least(USER_DAYS) == 1
    assert_same_rows(
        deduped_df, EVENTS.read(spark, feeds).drop("received_at").distinct()
    )
    assert len(deduped_df.inputFiles()) > 2


@pytest.mark.parametrize("model", ["user_engagement", "firm_usage"])
def test_fact_build_partition_count_scales_with_summary_count(
    spark, feeds, monkeypatch, model
):
    monkeypatch.setattr("tallyhouse.models.usage.SUMMARIES_PER_TASK", 20)
    fact_df = getattr(LazyViews(spark, feeds, TODAY, one_scan=True), model)
    with shuffles(spark) as stats:
        actual = fact_df.toArrow()
    assert stats.with_at_least(USER_DAYS) == 1
    assert fact_df.rdd.getNumPartitions() == USER_DAYS // 20
    assert_same_rows(actual, getattr(LazyViews(spark, feeds, TODAY), model))


def test_summaries_with_equal_measures_are_stored_contiguously(spark, tmp_path):
    events = [
        make_event("2024-10-01", user)
        for user in range(USERS)
        for _ in range(1 + user % 3)
    ]
    feeds = write_feeds(tmp_path / "feeds", usage_events=events)
    usage = Usage.of(EVENTS.read(spark, feeds), TODAY, by_day=True)
    with Scratch(spark, "usage") as scratch:
        query_counts = [
            row.total_queries for row in usage.stored(scratch).rows.collect()
        ]
    run_lengths = [(count, len(list(group))) for count, group in groupby(query_counts)]
    assert run_lengths == [(count, USERS // 3) for count in (1, 2, 3)]
