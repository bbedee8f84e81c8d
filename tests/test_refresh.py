"""Test which partitions each refresh mode rewrites or preserves, and failure recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tallyhouse.models.dashboard import TIER_COUNT_COLUMNS
from tallyhouse.models.dimensions import USER
from tallyhouse.models.usage import DAILY_GRAIN
from tallyhouse.models.views import LazyViews
from tallyhouse.operators import activity
from tallyhouse.plans import refresh, totals
from tallyhouse.plans.dimensions import LatestSnapshotPlan
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.table_plan import Mode
from tallyhouse.sources.feeds import EVENTS, FEED_LINES
from tallyhouse.sources.files import Location
from tallyhouse.sources.runs import Run, drop_audit_columns
from tallyhouse.sources.tables import MissingTableError
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, list_data_files, values
from tests.feeds import (
    day,
    make_feed_lines,
    make_event,
    make_firm_snapshot,
    create_df,
    make_user_snapshot,
    write_feeds,
)

FIRST_DAY = day("2024-10-02")
SECOND_DAY = day("2024-10-10")

EVENTS_FILE = "usage_events.parquet"

FEEDS = {
    "user_feed": [
        make_user_snapshot("2024-06-01", "Trainee"),
        make_user_snapshot("2024-09-20", "Counsel"),
        make_user_snapshot("2024-09-01", "Associate", received="2024-10-05"),
        make_user_snapshot("2024-06-01", "Partner", user=2),
        make_user_snapshot("2024-06-01", "Partner", user=2, received="2024-10-05"),
        make_user_snapshot("2024-06-01", "Associate", user=2, received="2024-10-06"),
        make_user_snapshot("2024-10-08", "Trainee", user=3, received="2024-09-25"),
    ],
    "firm_feed": [
        make_firm_snapshot("2024-06-01", 10),
        make_firm_snapshot("2024-06-01", 20, firm=11),
        make_firm_snapshot("2024-08-01", 40, firm=11, received="2024-10-07"),
    ],
    "usage_events": [
        make_event("2024-07-10"),
        make_event("2024-08-10"),
        make_event("2024-08-10", user=2, firm=11),
        make_event("2024-09-10"),
        make_event("2024-09-10", user=2),
        make_event("2024-09-30"),
        make_event("2024-09-30", kind="VAULT", received="2024-10-03"),
        make_event("2024-10-01"),
        make_event("2024-10-01", user=2, received="2024-10-03"),
        make_event("2024-10-09", user=3, received="2024-10-01"),
    ],
}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("feeds"), **FEEDS)


@pytest.fixture(scope="module")
def first_build(spark, feeds, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("first"))
    return refresh.daily_run(spark, feeds, warehouse_dir, FIRST_DAY, as_received=True)


@pytest.fixture
def folder(first_build, tmp_path):
    """Return the path to a copy of the warehouse after the initial load."""
    return str(shutil.copytree(first_build.root, tmp_path / "warehouse"))


def rewritten(warehouse, first_build, table_name):
    """Return the table's partition values whose data files differ from the initial load."""
    changed_files = list_data_files(
        warehouse.tables[table_name].path
    ) ^ list_data_files(first_build.tables[table_name].path)
    return sorted({Path(path).parent.name.partition("=")[2] for path in changed_files})


def assert_equals_rebuild(warehouse, feeds, run_date):
    expected_views = LazyViews(warehouse.spark, feeds, run_date)
    for name, table in warehouse.tables.items():
        assert_same_rows(
            drop_audit_columns(table.read()), getattr(expected_views, name)
        )


def test_run_writes_consistent_audit_columns_and_quality_report(first_build):
    tables = (*first_build.tables.values(), first_build.test_reports)
    audit_values = {
        row for table in tables for row in values(table.read(), "_run_id", "_loaded_at")
    }
    assert len(audit_values) == 1
    report_df = first_build.test_reports.read()
    assert {name for (name,) in values(report_df, "table_name")} == set(
        first_build.tables
    )
    assert set(values(report_df, "severity")) == {("error",), ("warn",)}
    assert values(
        report_df.filter("NOT passed"), "table_name", "test_name", "violations"
    ) == [("user_engagement", "date_order", 1)]


def test_daily_run_rewrites_only_latest_partitions_and_is_idempotent(
    spark, feeds, folder, first_build
):
    warehouse = refresh.daily_run(spark, feeds, folder, SECOND_DAY, tested_days=1)
    assert rewritten(warehouse, first_build, "user_engagement") == ["2024-10-01"]
    for name in ("firm_usage", "platform_dashboard"):
        assert rewritten(warehouse, first_build, name) == ["2024-10-01", "2024-10-09"]
    recent_df = warehouse.platform_dashboard.read_since(day("2024-09-30"))
    assert [
        event_count for _, event_count in values(recent_df, "date", "total_events")
    ] == [1, 2, 1]
    assert values(
        warehouse.dim_user.read(), "user_dim_key", "user_role", "_run_date"
    ) == [
        ("1_1", "Trainee", SECOND_DAY),
        ("1_2", "Associate", SECOND_DAY),
        ("1_3", "Counsel", SECOND_DAY),
        ("2_1", "Partner", FIRST_DAY),
        ("3_1", "Trainee", SECOND_DAY),
    ]
    report_df = warehouse.test_reports.read().filter(
        "table_name = 'platform_dashboard'"
    )
    assert set(values(report_df, "_run_date", "rows_checked")) == {
        (FIRST_DAY, 5),
        (SECOND_DAY, 1),
    }

    before_rerun = {
        name: drop_audit_columns(table.read()).toArrow()
        for name, table in warehouse.tables.items()
    }
    refresh.daily_run(spark, feeds, folder, SECOND_DAY, test=False)
    for name, table in warehouse.tables.items():
        assert_same_rows(drop_audit_columns(table.read()), before_rerun[name])


@pytest.mark.parametrize("entry_point", [refresh.daily_run, refresh.full_refresh])
def test_refresh_reads_events_once(spark, feeds, folder, monkeypatch, entry_point):
    grains = []
    original_summarize = activity.summarize

    def summarize_spy(events_df, *keys):
        grains.append(keys)
        return original_summarize(events_df, *keys)

    monkeypatch.setattr(activity, "summarize", summarize_spy)
    entry_point(spark, feeds, folder, SECOND_DAY, lookback_days=3, test=False)
    assert grains == [DAILY_GRAIN]


def test_lookback_loads_late_events_behind_watermark(spark, feeds, folder):
    warehouse = refresh.daily_run(
        spark, feeds, folder, SECOND_DAY, lookback_days=1, test=False
    )
    assert (
        warehouse.platform_dashboard.read([day("2024-09-30")]).first().total_events == 2
    )


def test_lookback_across_month_boundary_keeps_tables_consistent(spark, tmp_path):
    late_event = make_event("2024-09-30", user=2, received="2024-10-02")
    events = [make_event("2024-09-30"), make_event("2024-10-01"), late_event]
    feeds = write_feeds(
        tmp_path / "feeds", usage_events=[make_event("2024-08-01"), *events]
    )
    for run_date in (day("2024-10-01"), FIRST_DAY):
        warehouse = refresh.daily_run(
            spark,
            feeds,
            str(tmp_path),
            run_date,
            as_received=True,
            lookback_days=1,
            test=False,
        )
    user_counts_df = warehouse.platform_dashboard.read().selectExpr(
        "unique_users", "+".join(TIER_COUNT_COLUMNS)
    )
    assert sorted(map(tuple, user_counts_df.collect())) == [(1, 1), (1, 1), (2, 2)]
    columns = ("month", "written_on", "user_events", "firm_events", "dashboard_events")
    assert [
        row[1:] for row in values(totals.get_monthly_totals(warehouse), *columns)
    ] == [
        (day("2024-10-01"), 1, 1, 1),
        (FIRST_DAY, 2, 2, 2),
        (FIRST_DAY, 1, 1, 1),
    ]


def test_backfill_rewrites_date_range_without_advancing_watermark(
    spark, feeds, folder, first_build
):
    run_date = day("2024-11-05")
    date_range = (day("2024-09-20"), day("2024-09-30"))
    warehouse = refresh.backfill(
        spark, feeds, folder, run_date, *date_range, test=False
    )
    assert rewritten(warehouse, first_build, "user_engagement") == ["2024-09-01"]
    for name in ("firm_usage", "platform_dashboard"):
        assert rewritten(warehouse, first_build, name) == ["2024-09-30"]
    assert warehouse.platform_dashboard.read([date_range[1]]).first().total_events == 2

    refresh.daily_run(spark, feeds, folder, run_date, test=False)
    october_df = warehouse.user_engagement.read([day("2024-10-01")])
    assert values(october_df, "_data_status") == [("historical_month",)] * 3
    with pytest.raises(ValueError, match="cannot backfill"):
        refresh.backfill(spark, feeds, folder, run_date, *reversed(date_range))


def test_catch_up_skips_dashboard_partitions_of_unaffected_users(spark, tmp_path):
    events = [
        make_event("2024-07-01"),
        *(make_event(d, 2, 11) for d in ("2024-07-15", "2024-10-05")),
    ]
    feeds = write_feeds(tmp_path / "feeds", usage_events=events)
    warehouse_dir = str(tmp_path / "warehouse")
    baseline = refresh.full_refresh(spark, feeds, warehouse_dir, SECOND_DAY, test=False)
    baseline = Warehouse(
        spark, str(shutil.copytree(baseline.root, tmp_path / "before"))
    )
    late_lines = make_feed_lines(
        "events", "2024-11-01", ["1,10,VAULT,1,5,2024-07-31 10:00:00"]
    )
    lines_df = create_df(spark, FEED_LINES.schema, late_lines)

    warehouse = refresh.catch_up(
        spark, feeds, warehouse_dir, day("2024-11-01"), lines_df, test=False
    )

    assert rewritten(warehouse, baseline, "platform_dashboard") == [
        "2024-07-01",
        "2024-07-31",
    ]
    assert set(values(warehouse.user_engagement.read(), "_data_status")) == {
        ("historical_month",)
    }


def test_daily_run_rebuilds_only_missing_table(spark, feeds, folder, first_build):
    Path(folder, "firm_usage", "_completed.json").unlink()
    warehouse = refresh.daily_run(spark, feeds, folder, SECOND_DAY, test=False)
    assert len(rewritten(warehouse, first_build, "firm_usage")) == 6
    assert rewritten(warehouse, first_build, "user_engagement") == ["2024-10-01"]


def test_daily_run_rebuilds_table_with_missing_partition(spark, feeds, folder):
    dim_user = Warehouse(spark, folder).dim_user
    bucket = f"_bucket={dim_user.partitions()[0]}"
    replace(dim_user.completion(), swapping=(bucket,)).save(
        Location(spark, dim_user.path)
    )
    shutil.rmtree(Path(dim_user.path, bucket))
    refresh.daily_run(spark, feeds, folder, SECOND_DAY, test=False)
    assert_same_rows(
        drop_audit_columns(dim_user.read()),
        LazyViews(spark, feeds, SECOND_DAY).dim_user,
    )


def test_first_run_of_month_closes_previous_month(spark, feeds, folder):
    warehouse = refresh.daily_run(spark, feeds, folder, day("2024-11-02"), test=False)
    october_df = warehouse.user_engagement.read([day("2024-10-01")])
    expected = [(user, "historical_month") for user in (1, 2, 3)]
    assert values(october_df, "user_id", "_data_status") == expected


def test_earlier_run_date_requires_full_refresh(spark, feeds, folder):
    earlier_date = day("2024-08-31")
    with pytest.raises(ValueError, match="full refresh"):
        refresh.daily_run(spark, feeds, folder, earlier_date)
    assert refresh.Request.load(Location(spark, folder)).run.run_date == FIRST_DAY
    warehouse = refresh.full_refresh(spark, feeds, folder, earlier_date, test=False)
    assert_equals_rebuild(warehouse, feeds, earlier_date)


@pytest.mark.parametrize("after_daily_run", [False, True])
def test_repair_matches_rebuild_and_preserves_unaffected_rows(
    spark, feeds, folder, first_build, after_daily_run
):
    if after_daily_run:
        refresh.daily_run(spark, feeds, folder, SECOND_DAY, test=False)
    warehouse = refresh.repair(spark, feeds, folder, SECOND_DAY, test=False)
    assert_equals_rebuild(warehouse, feeds, SECOND_DAY)
    assert rewritten(warehouse, first_build, "user_engagement") == [
        "2024-09-01",
        "2024-10-01",
    ]
    assert "2024-07-10" not in rewritten(warehouse, first_build, "platform_dashboard")
    august_df = warehouse.firm_usage.read([day("2024-08-10")])
    assert values(august_df, "firm_size", "_run_date") == [
        (10, FIRST_DAY),
        (40, SECOND_DAY),
    ]


def test_catch_up_loads_each_file_once_and_matches_rebuild(
    spark, feeds, folder, tmp_path
):
    run_date = day("2024-11-06")
    # The line "broken" is a synthetic malformed record.
    lines = [
        *make_feed_lines(
            "events", "2024-11-01", ["2,11,VAULT,7,2,2024-07-11 10:00:00", "broken"]
        ),
        *make_feed_lines(
            "events", "2024-11-02", ["1,10,ASSISTANT,1,5,2024-11-02 00:00:00"], 10
        ),
        *make_feed_lines("users", "2024-11-01", ["2,Counsel,2024-08-05"], 20),
    ]
    for _ in range(2):
        lines_df = create_df(spark, FEED_LINES.schema, lines)
        warehouse = refresh.catch_up(
            spark, feeds, folder, run_date, lines_df, test=False
        )

    delivered_events = [
        make_event("2024-07-11 10:00", 2, 11, "VAULT", 7, 2),
        make_event("2024-11-02"),
    ]
    combined_feeds = write_feeds(
        tmp_path / "complete",
        usage_events=FEEDS["usage_events"] + delivered_events,
        user_feed=FEEDS["user_feed"]
        + [make_user_snapshot("2024-08-05", "Counsel", user=2)],
        firm_feed=FEEDS["firm_feed"],
    )
    assert_equals_rebuild(warehouse, combined_feeds, run_date)
    current_month_df = warehouse.user_engagement.read().filter(
        "_data_status = 'current_month'"
    )
    assert values(current_month_df, "month") == [(day("2024-11-01"),)]


def test_daily_run_prunes_feed_date_partitions(spark, feeds, folder, tmp_path):
    partitioned_feeds = str(
        shutil.copytree(feeds, tmp_path / "feeds", ignore=lambda *_: [EVENTS_FILE])
    )
    events_df = EVENTS.read(spark, feeds).selectExpr(
        "*", "date(created) AS created_date"
    )
    events_df.write.partitionBy("created_date").parquet(EVENTS.path(partitioned_feeds))
    # Add a deliberately corrupt file so the run fails if it reads the August partition.
    Path(
        partitioned_feeds, EVENTS_FILE, "created_date=2024-08-10", "bad.parquet"
    ).write_text("garbage")

    refresh.daily_run(spark, partitioned_feeds, folder, SECOND_DAY, test=False)

    recent_df = Warehouse(spark, folder).platform_dashboard.read_since(
        day("2024-10-01")
    )
    assert values(recent_df, "total_events") == [(1,), (2,)]


def test_resume_completes_only_unfinished_tables(spark, feeds, tmp_path):
    def interrupt_at_firm_usage(table_name):
        if table_name == "firm_usage":
            raise InterruptedError

    request = refresh.Request(Mode.FULL, feeds, Run(SECOND_DAY), test=False)
    with pytest.raises(InterruptedError):
        refresh.execute(spark, str(tmp_path), request, interrupt_at_firm_usage)
    partial_warehouse = Warehouse(spark, str(tmp_path))
    assert list_data_files(f"{tmp_path}/_staging/firm_usage")
    with pytest.raises(MissingTableError):
        partial_warehouse.firm_usage.read()
    committed_files = {
        table.path: list_data_files(table.path)
        for table in partial_warehouse.tables.values()
    }

    warehouse = refresh.resume(spark, str(tmp_path))

    assert_equals_rebuild(warehouse, feeds, SECOND_DAY)
    assert all(
        list_data_files(path) == files
        for path, files in committed_files.items()
        if files
    )
    runs = [table.completion().run for table in warehouse.tables.values()]
    assert [run.attempt for run in runs] == [1, 1, 1, 2, 2]
    assert {run.run_id for run in runs} == {request.run.run_id}


def test_latest_only_dimension_misses_late_snapshots_until_repaired(spark, tmp_path):
    snapshots = [
        make_user_snapshot("2024-09-01", "Trainee"),
        make_user_snapshot("2024-09-15", "Associate", received="2024-10-05"),
        make_user_snapshot("2024-09-20", "Partner", user=2),
    ]
    feeds = write_feeds(tmp_path / "feeds", user_feed=snapshots)
    table = Warehouse(spark, str(tmp_path)).dim_user

    def refresh_and_get_roles(mode, run_date):
        LatestSnapshotPlan(
            table, Inputs(spark, feeds, run_date), Run(run_date), USER
        ).execute(mode)
        return [role for _, role in values(table.read(), "user_id", "user_role")]

    assert refresh_and_get_roles(Mode.DAILY, FIRST_DAY) == ["Trainee", "Partner"]
    assert refresh_and_get_roles(Mode.DAILY, SECOND_DAY) == ["Trainee", "Partner"]
    assert refresh_and_get_roles(Mode.REPAIR, SECOND_DAY) == ["Associate", "Partner"]
