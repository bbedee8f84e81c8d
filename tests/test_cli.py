"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.cli import main
from tallyhouse.sources.feeds import EVENTS, FIRMS, USERS
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import list_data_files, values
from tests.feeds import (
    to_arrow_table,
    day,
    make_event,
    make_firm_snapshot,
    make_user_snapshot,
    write_feeds,
)


def test_catch_up_builds_warehouse_from_csv_files_only(
    spark, empty_feeds, tmp_path, capsys
):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    (landing_dir / "users.csv").write_text("ID,TITLE,CREATED\n1,Partner,2024-01-01\n")
    (landing_dir / "events_2024-03-01.csv").write_text(
        "USER_ID,FIRM_ID,EVENT_TYPE,NUM_DOCS,FEEDBACK_SCORE,CREATED\n"
        "1,10,VAULT,3,4,2024-03-01 09:00:00\n"
    )
    path_args = [
        "--input",
        empty_feeds,
        "--output",
        output_dir,
        "--landing",
        str(landing_dir),
    ]

    exit_code = main(["catch-up", *path_args, "--run-date", "2024-03-01", "--strict"])

    dashboard_df = Warehouse(spark, output_dir).platform_dashboard.read()
    assert values(dashboard_df, "date", "total_documents") == [(day("2024-03-01"), 3)]
    assert exit_code == 1 and "has_parent" in capsys.readouterr().out

    files = list_data_files(f"{output_dir}/platform_dashboard")
    assert main(["resume", "--output", output_dir]) == 0
    assert list_data_files(f"{output_dir}/platform_dashboard") == files


def test_strict_mode_accepts_mid_month_signup_and_promotion(spark, tmp_path):
    feeds = write_feeds(
        tmp_path / "feeds",
        usage_events=[make_event("2024-03-11"), make_event("2024-03-21")],
        user_feed=[
            make_user_snapshot("2024-03-10", "Trainee"),
            make_user_snapshot("2024-03-20", "Counsel"),
        ],
        firm_feed=[make_firm_snapshot("2024-01-01", 10)],
    )
    path_args = ["--input", feeds, "--output", f"{tmp_path}/warehouse"]
    assert (
        main(["full-refresh", *path_args, "--run-date", "2024-03-25", "--strict"]) == 0
    )


def test_stream_loads_files_for_next_refresh_and_reports_unrecognised_files(
    spark, empty_feeds, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "users.csv").write_text(
        "ID,TITLE,CREATED\n1,Partner,2024-01-01\n"
    )
    (tmp_path / "inbox" / "events.csv").write_text(
        "USER_ID,FIRM_ID,EVENT_TYPE,NUM_DOCS,FEEDBACK_SCORE,CREATED\n1,10,,,,2024-03-01 09:00:00\n"
    )
    (tmp_path / "inbox" / "export.csv").write_text("A,B\n")
    output_args = ["--output", f"{tmp_path}/warehouse"]
    main(["stream", "csv-files", "--landing", f"{tmp_path}/inbox", *output_args])
    assert "unrecognised" in capsys.readouterr().out
    main(
        [
            "full-refresh",
            "--input",
            empty_feeds,
            *output_args,
            "--run-date",
            "2024-03-01",
        ]
    )
    engagement_df = Warehouse(spark, output_args[1]).user_engagement.read()
    assert values(engagement_df, "user_role", "total_queries") == [("Partner", 1)]


def test_stream_defers_future_rows_until_effective_date(spark, tmp_path):
    roles = {"2024-01-01": "Trainee", "2099-01-01": "Counsel", "2099-01-02": "Partner"}
    snapshots = [
        make_user_snapshot(*role, received="2024-01-01") for role in roles.items()
    ]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow_table(USERS.schema, snapshots), tmp_path / "inbox" / "users"
    )

    def stream_and_get_current_role(*options):
        output_args = ["--output", str(tmp_path)]
        main(
            [
                "stream",
                "dim-user",
                "--landing",
                f"{tmp_path}/inbox",
                *output_args,
                *options,
            ]
        )
        main(["fold", *output_args])
        dim_user_df = spark.read.parquet(f"{tmp_path}/live_dim_user")
        return values(dim_user_df.filter("is_current"), "user_role")

    assert stream_and_get_current_role() == [("Trainee",)]
    assert stream_and_get_current_role("--run-date", "2099-01-01") == [("Counsel",)]
    assert stream_and_get_current_role("--run-date", "2099-01-02") == [("Partner",)]


def test_live_firm_usage_uses_streamed_snapshots(spark, tmp_path):
    streams = {
        "dim-firm": (FIRMS, make_firm_snapshot("2024-01-01", 4)),
        "firm-usage": (EVENTS, make_event("2024-01-02")),
    }
    for name, (feed, row) in streams.items():
        (tmp_path / name).mkdir()
        pq.write_table(to_arrow_table(feed.schema, [row]), tmp_path / name / "rows")
        main(
            [
                "stream",
                name,
                "--landing",
                f"{tmp_path}/{name}",
                "--output",
                str(tmp_path),
            ]
        )
    assert values(spark.read.parquet(f"{tmp_path}/live_firm_usage"), "firm_size") == [
        (4,)
    ]


def test_job_accepts_run_date_and_saves_result(spark, tmp_path):
    feeds = write_feeds(
        tmp_path, usage_events=[make_event("2024-03-01"), make_event("2024-03-02")]
    )
    output_dir = str(tmp_path / "scores")
    options = ["--input", feeds, "--run-date", "2024-03-01", "--save", output_dir]
    main(["job", "power_user_scores", *options])
    assert values(spark.read.parquet(output_dir), "total_queries") == [(1,)]


def test_list_command_matches_documented_jobs(capsys):
    assert main(["list"]) == 0
    lines = Path(__file__).parents[1].joinpath("JOBS.md").read_text().splitlines()
    documented_jobs = [
        line[2:].replace("`", "", 2) for line in lines if line.startswith("- ")
    ]
    assert sorted(documented_jobs) == sorted(capsys.readouterr().out.splitlines())
