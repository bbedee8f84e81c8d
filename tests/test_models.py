"""Test the five data models on a small dataset with hand-computed expected results."""

import pytest

from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.models.views import LazyViews
from tests.comparison import values
from tests.feeds import (
    day,
    make_event,
    make_firm_snapshot,
    make_user_snapshot,
    write_feeds,
)


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory):
    input_dir = write_feeds(
        tmp_path_factory.mktemp("by-hand"),
        user_feed=[
            make_user_snapshot("2024-01-31", "Associate"),
            make_user_snapshot("2024-03-05", "Counsel"),
            make_user_snapshot("2024-03-05", "Partner"),
            make_user_snapshot("2024-03-05", None),
            make_user_snapshot("2024-04-01", "Retired"),
        ],
        firm_feed=[
            make_firm_snapshot("2024-01-01", 32, 500),
            make_firm_snapshot("2024-03-05", 2, 1000),
        ],
        usage_events=[
            make_event("2024-03-01 09:00", docs=20, score=4),
            make_event("2024-03-04 23:59:59.999", kind="VAULT", docs=5, score=99),
            make_event("2024-03-04 12:00", kind="WORKFLOW", docs=None, score=1),
            make_event("2024-03-05 00:00", docs=1),
            make_event("2024-03-05 08:00", user=2, kind="vault", docs=2, score=None),
            make_event("2024-03-05 09:00", user=None, docs=4, score=2),
            make_event("2024-03-31 23:59", firm=None),
            make_event("2024-04-01 00:00"),
        ],
    )
    return LazyViews(spark, input_dir, day("2024-03-31"))


def test_dimension_keeps_one_version_per_day_up_to_run_date(views):
    columns = ("user_dim_key", "user_role", "effective_end_date", "is_current")
    assert values(views.dim_user, *columns) == [
        ("1_1", "Associate", day("2024-03-04"), False),
        ("1_2", "Partner", OPEN_END_DATE, True),
    ]


def test_user_engagement_splits_month_by_version_and_firm(views):
    assert values(
        views.user_engagement, "user_id", "firm_id", "user_role", "total_queries"
    ) == [
        (1, None, "Partner", 1),
        (1, 10, "Associate", 3),
        (1, 10, "Partner", 1),
        (2, 10, None, 1),
    ]
    row = views.user_engagement.filter("user_role = 'Associate'").first()
    assert (
        row.first_activity_date.day,
        row.last_activity_date.day,
        row.active_days,
    ) == (1, 4, 2)
    assert (row.avg_feedback_score, row.avg_documents_per_query) == (2.5, 8.33)
    assert (row.power_user_score, row.power_user_tier) == (
        8 + 18 + 30,
        "Medium Value User",
    )
    assert (row.months_since_creation, row.tenure_band) == (2, "1-3 months")
    assert row.usage_pattern == "Balanced Usage"


def test_firm_usage_counts_events_with_null_user_id(views):
    columns = (
        "date",
        "total_queries",
        "active_users",
        "daily_adoption_rate",
        "firm_health_status",
    )
    assert values(views.firm_usage, *columns, "firm_maturity_stage") == [
        (day("2024-03-01"), 1, 1, 3.13, "Needs Attention", "Early Stage"),
        (day("2024-03-04"), 2, 1, 3.13, "Critical Issues", "Early Stage"),
        (day("2024-03-05"), 3, 2, 100.0, "Needs Attention", "New Firm"),
    ]


def test_dashboard_uses_highest_scoring_row_per_user(views):
    row = views.platform_dashboard.filter("date = '2024-03-05'").first()
    assert (row.total_events, row.total_firm_queries, row.unique_users) == (2, 3, 2)
    assert (row.assistant_percent, row.vault_percent, row.high_satisfaction_rate) == (
        50,
        0,
        50,
    )
    assert (row.medium_value_users, row.inactive_users, row.avg_power_score) == (
        1,
        1,
        34,
    )
    assert (row.new_users_cohort, row.returning_users_cohort) == (0, 1)
