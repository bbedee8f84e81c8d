"""Test reports on small datasets against hand-computed results, independent of any SQL."""

import pytest

from tallyhouse.ingest.jobs import csv_rejection_reasons
from tallyhouse.quality import jobs as quality
from tallyhouse.quality.suites import count_label_errors_by_month
from tallyhouse.reports import jobs
from tests.comparison import values
from tests.feeds import (
    day,
    make_feed_lines,
    make_event,
    make_firm_snapshot,
    create_df,
    time,
    make_user_snapshot,
    write_feeds,
)

JANUARY, FEBRUARY, MARCH = (day(f"2024-0{month}-01") for month in (1, 2, 3))
TODAY = day("2024-03-31")


def make_monthly_usage_events(month, user_id, active_days):
    """Build one five-document event per day, cycling through the three features.

    The resulting power user score is 100 for 20 days, 78 for 10 days and 18 for one day.
    """
    features = ("ASSISTANT", "VAULT", "WORKFLOW")
    return [
        make_event(f"2024-0{month}-{n + 1:02}", user_id, 10, features[n % 3], 5)
        for n in range(active_days)
    ]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    user_months = [
        (1, 1, 20),
        (2, 1, 20),
        (3, 1, 1),
        (1, 2, 20),
        (2, 2, 10),
        (1, 3, 20),
        (3, 3, 1),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("by-hand"),
        usage_events=[
            row
            for user_month in user_months
            for row in make_monthly_usage_events(*user_month)
        ],
        user_feed=[
            make_user_snapshot("2024-01-01", "Trainee"),
            make_user_snapshot("2024-01-15", "Trainee"),
            make_user_snapshot("2024-02-11", "Counsel"),
            make_user_snapshot("2024-01-01", "Counsel", user=2),
        ],
        firm_feed=[
            make_firm_snapshot("2024-01-01", 4, arr=120),
            make_firm_snapshot("2024-02-10", 4, arr=180),
            make_firm_snapshot("2024-03-10", 1, arr=60),
            make_firm_snapshot("2024-02-05", 50, arr=300, firm=11),
            make_firm_snapshot("2024-03-20", 50, arr=0, firm=11),
        ],
    )


def test_paying_firm_without_events_has_all_seats_unused(spark, feeds):
    columns = (
        "firm_id",
        "month",
        "active_users",
        "unused_seats",
        "arr_per_active_user",
    )
    assert values(jobs.firm_seat_utilization(spark, feeds, TODAY), *columns) == [
        (10, JANUARY, 3, 1, 40.0),
        (10, FEBRUARY, 2, 2, 90.0),
        (10, MARCH, 2, -1, 30.0),
        (11, FEBRUARY, 0, 50, None),
        (11, MARCH, 0, 50, None),
    ]


def test_arr_movements_split_into_new_expansion_contraction_and_churn(spark, feeds):
    assert values(jobs.firm_arr_movements(spark, feeds, TODAY)) == [
        (JANUARY, 1, 120, 120, 0, 0, 0),
        (FEBRUARY, 2, 480, 300, 60, 0, 0),
        (MARCH, 1, 60, 0, 0, 120, 300),
    ]


def test_monthly_revenue_is_allocated_by_event_share(spark, feeds):
    # Monthly revenue is 10, 15 and 5, with per-user event counts of 20:20:20, 20:10:0 and 1:0:1.
    assert values(jobs.user_lifetime_value(spark, feeds, TODAY)) == [
        pytest.approx((1, 3, 2, 10 / 3 + 10 + 2.5, 10 / 3 + 10)),
        pytest.approx((2, 2, 1, 10 / 3 + 5, 10 / 3)),
        pytest.approx((3, 2, 1, 10 / 3 + 2.5, 10 / 3)),
    ]


def test_role_reports_track_intervals_transitions_and_engagement(spark, feeds):
    assert values(jobs.user_role_spells(spark, feeds, TODAY)) == [
        (1, "Counsel", day("2024-02-11"), day("9999-12-31"), 1, True),
        (1, "Trainee", JANUARY, day("2024-02-10"), 2, False),
        (2, "Counsel", JANUARY, day("9999-12-31"), 1, True),
    ]
    # Events counted before the role change: 12 to 20 January and 1 to 10 February.
    # Events counted after it: 11 to 20 February and 1 March.
    transitions = values(jobs.role_transitions(spark, feeds, TODAY))
    assert transitions == [("Trainee", "Counsel", 1, 1, 19, 11)]
    february_df = jobs.role_engagement(spark, feeds, TODAY).filter(
        "month = '2024-02-01'"
    )
    assert values(february_df, "user_role", "users", "total_queries") == [
        ("Counsel", 2, 20),
        ("Trainee", 1, 10),
    ]


def test_retention_tier_transitions_and_lifecycle_counts(spark, feeds):
    retention_df = jobs.power_user_retention(spark, feeds, TODAY).drop(
        "retention_percent"
    )
    assert values(retention_df) == [(FEBRUARY, 3, 1, 1, 1), (MARCH, 1, 0, 1, 0)]
    assert values(jobs.tier_transitions(spark, feeds, TODAY)) == [
        (FEBRUARY, "Power User", "Absent", 1, -100.0),
        (FEBRUARY, "Power User", "High Value User", 1, -22.0),
        (FEBRUARY, "Power User", "Power User", 1, 0.0),
        (MARCH, "Absent", "Inactive User", 1, 18.0),
        (MARCH, "High Value User", "Absent", 1, -78.0),
        (MARCH, "Power User", "Inactive User", 1, -82.0),
    ]
    assert values(jobs.user_lifecycle_counts(spark, feeds, TODAY)) == [
        (JANUARY, 3, 3, 0, 0, 0),
        (FEBRUARY, 2, 0, 2, 0, 1),
        (MARCH, 2, 0, 1, 1, 1),
    ]


def test_rows_without_user_snapshot_are_reported_as_orphans(spark, feeds):
    report_df = quality.engagement_parent_tests(spark, feeds, TODAY)
    assert values(report_df, "column_name", "violations") == [
        ("firm_id", 0),
        ("user_id", 2),
    ]


def test_lookback_coverage_reports_days_needed_for_late_events(spark, tmp_path):
    events = [make_event("2024-01-05")] * 2
    events += [make_event(f"2024-01-0{n}", received="2024-01-06 12:00") for n in (4, 2)]
    runs = [
        ("a", day("2024-01-05"), time("2024-01-06 02:00"), "succeeded"),
        ("b", day("2024-01-06"), time("2024-01-07 02:00"), "succeeded"),
    ]
    feeds = write_feeds(tmp_path, usage_events=events, scheduler_runs=runs)
    assert values(quality.lookback_coverage(spark, feeds)) == [
        (0, 2, 50),
        (1, 1, 75),
        (3, 1, 100),
    ]


def test_rejected_lines_are_counted_by_reason(spark, tmp_path):
    # The malformed lines here are synthetic test data.
    csv_lines = ["1,a,", "x,a,", "1,a", 'y,"a,', "z,a,2024-13-01"]
    lines = make_feed_lines("users", "2024-01-01", csv_lines)
    reasons_df = csv_rejection_reasons(spark, write_feeds(tmp_path, feed_lines=lines))
    assert values(reasons_df, "problem", "lines", "first_line_no") == [
        ("field_count", 1, 4),
        ("id", 2, 3),
        ("quoting", 1, 5),
    ]


def test_labels_inconsistent_with_metrics_are_counted(spark):
    schema = (
        "month date, total_queries bigint, active_days bigint, assistant_queries bigint,"
        " vault_queries bigint, workflow_queries bigint,"
        " engagement_level string, usage_pattern string"
    )
    rows = [
        (JANUARY, 20, 15, 20, 0, 0, "High Frequency User", "Assistant-Focused"),
        (FEBRUARY, 20, 14, 20, 0, 0, "High Frequency User", "Vault-Focused"),
        (FEBRUARY, 2, 1, 1, 1, 0, "Occasional User", "Assistant-Focused"),
    ]
    assert values(count_label_errors_by_month(create_df(spark, schema, rows))) == [
        (JANUARY, 1, 0, 0, True),
        (FEBRUARY, 2, 1, 2, False),
    ]
