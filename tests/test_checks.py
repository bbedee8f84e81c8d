"""Test that data quality checks detect violations. All invalid rows are synthetic."""

from dataclasses import replace

from pyspark.sql.functions import col, floor, lit

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.models.dimensions import USER
from tallyhouse.models.views import LazyViews
from tallyhouse.quality import checks, suites
from tests.comparison import values
from tests.feeds import day, make_event, create_df, write_feeds


def violations(df, suite):
    return {
        row.test_name: row.violations for row in checks.run_checks(df, suite).collect()
    }


def test_violation_counts_for_each_check_type(spark):
    rows = [
        (1, "x"),
        (1, "x"),
        (1, "y"),
        (2, "ok"),
        (-3, None),
        (None, None),
        (None, None),
    ]
    suite = [
        checks.not_null("id"),
        checks.non_negative("id"),
        checks.in_range("id", 2, None),
        checks.accepted_values("label", ["ok"]),
        checks.unique("id", "label"),
        checks.has_parent(
            "id", create_df(spark, "key int", [(1,), (1,), (None,)]), "key"
        ),
    ]
    assert violations(create_df(spark, "id int, label string", rows), suite) == {
        "not_null": 2,
        "non_negative": 1,
        "in_range": 4,
        "accepted_values": 2,
        "unique": 1,
        "has_parent": 4,
    }


def test_scoped_checks_exceeding_single_pass_limit(spark):
    df = spark.range(140).withColumn("pair", floor(col("id") / 2))
    suite = [replace(checks.unique("pair"), scope=col("id") < 2 * n) for n in range(66)]
    report = values(
        checks.run_checks(df, suite), "rows_checked", "violations", "passed"
    )
    assert report == [(2 * n, n, n == 0) for n in range(66)]


def test_dimension_checks_detect_each_violation_type(spark):
    jan_1, jan_2, jan_3 = map(day, ("2024-01-01", "2024-01-02", "2024-01-03"))
    schema = (
        "user_id int, effective_start_date date, effective_end_date date, is_current boolean, "
        "user_dim_key string"
    )
    rows = [
        (1, jan_1, jan_1, False, "1_1"),
        (1, jan_3, OPEN_END_DATE, True, "1_1"),
        (2, jan_1, OPEN_END_DATE, True, "2_1"),
        (2, jan_2, OPEN_END_DATE, True, "2_2"),
        (3, jan_2, jan_1, False, None),
    ]
    assert violations(
        create_df(spark, schema, rows), suites.dimension_checks(USER)
    ) == {
        "not_null": 1,
        "unique_key": 1,
        "date_order": 1,
        "one_current": 2,
        "contiguous": 2,
    }


def test_logic_checks_detect_labels_inconsistent_with_metrics(spark, tmp_path):
    feeds = write_feeds(
        tmp_path, usage_events=[make_event("2023-12-31"), make_event("2024-01-01")]
    )
    views = LazyViews(spark, feeds, RUN_DATE)
    since = day("2024-01-01")
    users_df = views.user_engagement.withColumns(
        {
            "engagement_level": lit("Inactive User"),
            "usage_pattern": lit("Vault-Focused"),
        }
    )
    firms_df = views.firm_usage.withColumns(
        {"firm_health_status": lit("Good Health"), "unique_users": lit(0)}
    )
    violation_counts = violations(users_df, suites.user_engagement_logic_checks(since))
    violation_counts |= violations(firms_df, suites.firm_usage_logic_checks(since))
    assert {name: count for name, count in violation_counts.items() if count} == {
        "engagement_label": 1,
        "pattern_label": 1,
        "health_label": 1,
        "user_counts": 1,
    }
