"""Tests that streaming output is independent of row order, batch boundaries and crashes."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.defaults import RUN_DATE
from tallyhouse.ingest import landing
from tallyhouse.ingest.csv_format import EVENT_FILES, FIRM_FILES
from tallyhouse.models.dimensions import USER
from tallyhouse.models.views import LazyViews
from tallyhouse.quality import checks, suites
from tallyhouse.sources.feeds import EVENTS, USERS
from tallyhouse.streaming import batch_log, loaders, rollups, sql
from tallyhouse.streaming.warehouse import WarehouseRefreshSink
from tests.comparison import assert_same_rows, list_data_files, run_sql, values
from tests.feeds import to_arrow_table, day, make_event

UserHistory = partial(loaders.DimensionHistoryLoader, dimension=USER)


def crash_after_writing(sink, stream, monkeypatch):
    """Fail a micro-batch after its writes complete, so that Spark replays it on restart."""
    write_batch = sink.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sink, "write_batch", write_and_crash)
        sink.start(stream).awaitTermination()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    "make_sink, feed, expected_sql",
    [
        pytest.param(
            rollups.DailyUsageSink, EVENTS, sql.STREAM_DAILY_USAGE, id="daily"
        ),
        pytest.param(
            rollups.PowerScoresSink, EVENTS, sql.STREAM_POWER_SCORES, id="scores"
        ),
        pytest.param(rollups.FirmUsageSink, EVENTS, sql.STREAM_FIRM_USAGE, id="firms"),
        pytest.param(
            rollups.HourlyQualitySink, EVENTS, sql.STREAM_QUALITY_ALERTS, id="alerts"
        ),
        pytest.param(
            loaders.DedupEventLoader, EVENTS, sql.STREAM_EVENT_DEDUP, id="distinct"
        ),
        pytest.param(UserHistory, USERS, sql.STREAM_DIM_USER, id="users"),
    ],
)
def test_out_of_order_rows_and_replayed_batch_produce_same_table(
    spark, odd_feeds, tmp_path, inbox, monkeypatch, make_sink, feed, expected_sql
):
    source_table = pq.read_table(feed.path(odd_feeds))
    row_order = random.Random(11).sample(range(len(source_table)), len(source_table))
    sink = make_sink(spark, str(tmp_path), run_date=RUN_DATE)
    if make_sink is rollups.FirmUsageSink:
        sink.dim_firm.replace(
            LazyViews(spark, odd_feeds, RUN_DATE).dim_firm, sink.new_run()
        )
    stream = feed.stream(spark, str(inbox))
    for batch_index in range(3):
        pq.write_table(
            source_table.take(row_order[batch_index::3]),
            inbox / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            crash_after_writing(sink, stream, monkeypatch)
        sink.start(stream).awaitTermination()
        if feed is USERS:
            report = checks.run_checks(sink.table.read(), suites.dimension_checks(USER))
            assert set(values(report, "passed")) == {(True,)}

    actual_df = (
        sink.alerts() if make_sink is rollups.HourlyQualitySink else sink.table.read()
    )
    expected = run_sql(expected_sql, odd_feeds)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_batch_rewrites_only_affected_rows_and_partitions(spark, tmp_path, inbox):
    sink = rollups.PowerScoresSink(spark, str(tmp_path))

    def ingest_events(filename, *events):
        pq.write_table(to_arrow_table(EVENTS.schema, events), inbox / filename)
        sink.start(EVENTS.stream(spark, str(inbox))).awaitTermination()
        return sink.table.completion().run.run_id

    first_run_id = ingest_events(
        "a",
        make_event("2024-01-05"),
        make_event("2024-01-05", user=2),
        make_event("2024-02-05"),
    )
    february_files = list_data_files(f"{sink.table.path}/month=2024-02-01")
    second_run_id = ingest_events("b", make_event("2024-01-06"))

    january_df = sink.table.read([day("2024-01-01")])
    assert values(january_df, "user_id", "active_days", "_run_id") == [
        (1, 2, second_run_id),
        (2, 1, first_run_id),
    ]
    assert (
        february_files
        and list_data_files(f"{sink.table.path}/month=2024-02-01") == february_files
    )


def test_running_stream_clears_alert_resolved_by_later_rows(spark, tmp_path, inbox):
    sink = rollups.HourlyQualitySink(spark, str(tmp_path))
    query = sink.start(EVENTS.stream(spark, str(inbox)), interval="1 second")

    def ingest_and_get_alerts(filename, events):
        pq.write_table(to_arrow_table(EVENTS.schema, events), tmp_path / filename)
        (tmp_path / filename).rename(inbox / filename)
        query.processAllAvailable()
        return values(sink.alerts(), "records", "alert_level")

    try:
        assert ingest_and_get_alerts(
            "a", [make_event("2024-01-05 09:00", user=None)]
        ) == [(1, "Critical")]
        assert ingest_and_get_alerts("b", [make_event("2024-01-05 09:59")] * 49) == []
    finally:
        query.stop()


def test_no_file_is_loaded_twice_after_a_crash(spark, tmp_path, inbox, monkeypatch):
    sink = loaders.CsvFileLoader(spark, str(tmp_path))
    stream = landing.scan_files(spark, spark.readStream, str(inbox))
    # "oops" is a synthetic malformed line.
    (inbox / "users_2024-10-24.csv").write_text(
        "ID,TITLE,CREATED\n1,Partner,2024-10-24\noops\n"
    )
    crash_after_writing(sink, stream, monkeypatch)
    (inbox / "users_2024-10-25.csv").write_text(
        "ID,TITLE,CREATED\n2,Counsel,2024-10-25\n"
    )
    (inbox / "firms_2024-10-25.csv").write_text(
        "ID,CREATED,FIRM_SIZE,ARR_IN_THOUSANDS\n3,,,\n"
    )
    sink.start(stream).awaitTermination()
    users, firms = (sink.intake.deliveries[feed] for feed in ("users", "firms"))
    assert values(users.accepted(), "id", "_load") == [(1, 1), (2, 2)]
    assert values(users.rejected(), "line_no", "line_text") == [(3, "oops")]
    assert values(firms.accepted(), "id") == [(3,)]


@pytest.mark.parametrize(
    "make_sink", [rollups.DailyUsageSink, loaders.DedupEventLoader]
)
def test_small_batches_keep_file_count_bounded_and_late_row_rewrites_only_its_partition(
    spark, tmp_path, inbox, monkeypatch, make_sink
):
    monkeypatch.setattr(batch_log, "SLOTS", 2)
    output_dir = str(tmp_path / "tables")
    sink = make_sink(spark, output_dir, RUN_DATE)
    stream = EVENTS.stream(spark, str(inbox))
    for user in range(5):
        events = [
            make_event(created, user)
            for created in ("2024-01-05", "2024-01-06", "2024-12-24")
        ]
        pq.write_table(to_arrow_table(EVENTS.schema, events), inbox / str(user))
        if user == 3:
            crash_after_writing(sink, stream, monkeypatch)
        sink.run(stream)
    files = list_data_files(output_dir)
    # Two batch log slots and at most one result file for each of the two processed dates, plus
    # two slots of deferred future-dated rows.
    assert len(files) <= 8

    pq.write_table(
        to_arrow_table(EVENTS.schema, [make_event("2024-01-05", user=5)]),
        inbox / "late",
    )
    sink.run(stream)
    changed_dirs = {
        Path(path).parts[1]
        for path in list_data_files(output_dir) ^ files
        if "_held" not in path
    }
    assert {dir_name.partition("=")[2] for dir_name in changed_dirs} == {"2024-01-05"}

    sink.run_date = day("2024-12-24")
    sink.run(stream)
    stored_df = sink.table.read()
    is_rollup = make_sink is rollups.DailyUsageSink
    user_counts_df = (
        stored_df.select("date", "unique_users")
        if is_rollup
        else stored_df.groupBy("_date").count()
    )
    assert [count for _, count in values(user_counts_df)] == [6, 5, 5]


def test_deferred_rows_are_applied_exactly_once_after_failure(
    spark, tmp_path, inbox, monkeypatch
):
    sink = rollups.PowerScoresSink(spark, str(tmp_path), day("2024-01-05"))
    stream = EVENTS.stream(spark, str(inbox))
    pq.write_table(
        to_arrow_table(
            EVENTS.schema, [make_event("2024-01-05"), make_event("2024-01-06")]
        ),
        inbox / "a",
    )
    sink.run(stream)
    assert values(sink.table.read(), "total_queries") == [(1,)]

    sink.run_date = day("2024-01-06")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(sink.table, "upsert", None)
        sink.run(stream)
    pq.write_table(
        to_arrow_table(EVENTS.schema, [make_event("2024-01-06")]), inbox / "b"
    )
    sink.run(stream)
    assert values(sink.table.read(), "total_queries", "active_days") == [(3, 2)]


def test_warehouse_refreshes_on_new_landing_files_and_run_date_change(
    spark, empty_feeds, tmp_path, inbox, monkeypatch
):
    sink = WarehouseRefreshSink(
        spark, empty_feeds, str(tmp_path / "warehouse"), day("2024-03-01")
    )
    stream = landing.scan_files(spark, spark.readStream, str(inbox))
    csv_rows = "".join(f"1,10,VAULT,3,4,2024-03-0{n} 09:00:00\n" for n in (1, 2))
    (inbox / "events.csv").write_text(f"{EVENT_FILES.header}\n{csv_rows}")
    crash_after_writing(sink, stream, monkeypatch)
    (inbox / "firms.csv").write_text(f"{FIRM_FILES.header}\n10,2024-01-01,4,100\n")
    sink.run(stream)
    columns = ("date", "total_queries", "firm_size")
    assert values(sink.warehouse.firm_usage.read(), *columns) == [
        (day("2024-03-01"), 1, 4)
    ]

    sink.run_date = day("2024-03-02")
    sink.run(stream)
    assert values(sink.warehouse.platform_dashboard.read(), "total_events") == [
        (1,),
        (1,),
    ]
