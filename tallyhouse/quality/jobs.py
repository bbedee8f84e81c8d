"""Data quality jobs. Each reads the feeds in `input_dir` and reports failures without raising."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.defaults import FIRST_TESTED_DATE, RUN_DATE
from tallyhouse.models.dimensions import FIRM, USER, Dimension
from tallyhouse.models.views import LazyViews
from tallyhouse.quality import freshness, monitors, rules, suites
from tallyhouse.quality.checks import run_checks
from tallyhouse.sources.feeds import (
    CHECK_RULES,
    EVENTS,
    FIRMS,
    SCHEDULER_RUNS,
    TYPED_FEEDS,
    USERS,
)
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def dimension_tests(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write both dimensions and test the keys and validity ranges of the stored rows."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    run = Run(run_date)

    def write_and_test(dimension: Dimension) -> DataFrame:
        table = warehouse.tables[dimension.name]
        table.replace(
            dimension.build(dimension.feed.read(spark, input_dir), run_date), run
        )
        report = run_checks(table.read(), suites.dimension_checks(dimension))
        return report.select(lit(table.name).alias("table_name"), "*")

    user_report, firm_report = run_concurrently(
        spark, partial(write_and_test, USER), partial(write_and_test, FIRM)
    )
    return user_report.union(firm_report).drop("column_name", "severity")


def user_engagement_tests(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the column tests for the user engagement model."""
    df = LazyViews(spark, input_dir, run_date).user_engagement
    return run_checks(df, suites.user_engagement_column_checks(run_date)).drop(
        "severity"
    )


def firm_usage_tests(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the column tests for the firm usage model, including each test's severity."""
    return run_checks(
        LazyViews(spark, input_dir, run_date).firm_usage,
        suites.firm_usage_column_checks(),
    )


def dashboard_tests(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the column tests for the dashboard model."""
    df = LazyViews(spark, input_dir, run_date, one_scan=True).platform_dashboard
    return run_checks(df, suites.dashboard_column_checks()).drop("severity")


def business_logic_tests(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    since: date = FIRST_TESTED_DATE,
) -> DataFrame:
    """Test cross-column consistency in the three models for rows dated on or after `since`."""
    views = LazyViews(spark, input_dir, run_date, one_scan=True, since=since)
    return (
        run_checks(views.user_engagement, suites.user_engagement_logic_checks(since))
        .union(run_checks(views.firm_usage, suites.firm_usage_logic_checks(since)))
        .union(
            run_checks(views.platform_dashboard, suites.dashboard_logic_checks(since))
        )
        .drop("column_name", "severity")
    )


def engagement_parent_tests(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the user engagement rows whose user or firm is missing from its dimension."""
    views = LazyViews(spark, input_dir, run_date)
    foreign_key_checks = suites.user_engagement_foreign_key_checks(
        views.dim_user, views.dim_firm
    )
    return run_checks(views.user_engagement, foreign_key_checks)


def feed_rule_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the rules in the `check_rules` table against the typed feeds."""
    feeds = {feed.name: feed.read(spark, input_dir) for feed in TYPED_FEEDS}
    return rules.report(CHECK_RULES.read(spark, input_dir), feeds)


def feed_quality_monitor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report daily invalid event rates, duplicate counts and the resulting alert level."""
    return monitors.summarize_feed_quality(EVENTS.read(spark, input_dir))


def snapshot_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate and conflicting snapshot records per feed and day."""
    user_report = monitors.count_snapshot_duplicates(USERS.read(spark, input_dir), USER)
    firm_report = monitors.count_snapshot_duplicates(FIRMS.read(spark, input_dir), FIRM)
    return user_report.select(lit("users").alias("feed"), "*").union(
        firm_report.select(lit("firms"), "*")
    )


def orphan_keys(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report event counts and date ranges for user and firm IDs missing from all snapshots."""
    parent_feeds = {
        dimension.key: dimension.feed.read(spark, input_dir)
        for dimension in (USER, FIRM)
    }
    return monitors.find_orphan_keys(
        EVENTS.read(spark, input_dir), parent_feeds, run_date
    )


def activity_gaps(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find periods without events, both platform-wide and per firm."""
    return monitors.gaps(EVENTS.read(spark, input_dir), run_date)


def model_totals_reconciliation(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile the monthly event counts of the three models against the raw feed."""
    views = LazyViews(spark, input_dir, run_date, one_scan=True)
    return monitors.reconcile(
        views.events,
        views.user_engagement,
        views.firm_usage,
        views.platform_dashboard,
        run_date,
    )


def event_freshness(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report late arrivals and the lag to a successful refresh for each event date."""
    events = EVENTS.read(spark, input_dir)
    runs = SCHEDULER_RUNS.read(spark, input_dir)
    return freshness.processing_lag(events, runs, run_date)


def watermark_loss_audit(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each day's events that arrived too late for the daily firm usage refresh."""
    events = EVENTS.read(spark, input_dir)
    runs = SCHEDULER_RUNS.read(spark, input_dir)
    return freshness.watermark_losses(events, runs, run_date)


def lookback_coverage(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the percentage of events the daily refresh would have loaded per lookback window."""
    events = EVENTS.read(spark, input_dir)
    runs = SCHEDULER_RUNS.read(spark, input_dir)
    return freshness.lookback_coverage(events, runs, run_date)
