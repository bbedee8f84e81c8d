"""Report jobs. Each reads the feeds in `input_dir` and ignores rows dated after `run_date`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import FIRST_TESTED_DATE, RUN_DATE
from tallyhouse.models import dashboard, enriched_events, user_engagement
from tallyhouse.models.dimensions import FIRM, USER
from tallyhouse.models.firm_usage import firm_days
from tallyhouse.models.views import LazyViews
from tallyhouse.reports import (
    approximate,
    firms,
    growth,
    movements,
    networks,
    power_users,
    revenue,
    roles,
    users,
)
from tallyhouse.sources.feeds import EVENTS
from tallyhouse.sources.runs import Run
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import Table


def events_point_in_time(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich each event with the user's role and the firm's attributes as of the event date."""
    views = LazyViews(spark, input_dir, run_date)
    return enriched_events.build(views.events, views.dim_user, views.dim_firm, run_date)


def power_user_scores(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's monthly power score and tier, with the underlying metrics and weights."""
    return LazyViews(spark, input_dir, run_date).user_months.select(
        "user_id",
        "month",
        "total_queries",
        "active_days",
        "unique_event_types",
        "total_documents_processed",
        *user_engagement.WEIGHT_COLUMNS,
        "power_user_score",
        "power_user_tier",
    )


def user_month_labels(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's monthly engagement, usage pattern and feedback quality labels."""
    labelled = user_engagement.with_labels(
        LazyViews(spark, input_dir, run_date).user_months
    )
    output_columns = (
        "engagement_level",
        "usage_pattern",
        "avg_feedback_score",
        "quality_level",
    )
    return labelled.select("user_id", "month", *output_columns)


def month_to_date_scores(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each user's month-to-date power score for every active day."""
    return power_users.score_month_to_date(EVENTS.read(spark, input_dir), run_date)


def top_decile_users(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each month's top 10% of users by score. Ties are included or excluded together."""
    return power_users.top_users(LazyViews(spark, input_dir, run_date).user_months)


def power_user_trend(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the monthly count, share and growth of power users, with a trend label."""
    return power_users.monthly_trend(
        LazyViews(spark, input_dir, run_date).user_months, run_date
    )


def tier_contribution(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each power tier's monthly share of users, queries and documents."""
    return power_users.contribution_by_tier(
        LazyViews(spark, input_dir, run_date).user_months
    )


def power_user_candidates(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return high-value users and their gap to power user status in days, documents or features."""
    return power_users.find_candidates(
        LazyViews(spark, input_dir, run_date).user_months
    )


def power_user_features(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare usage and feedback per event type between power users and other users."""
    return power_users.feature_preferences(EVENTS.read(spark, input_dir), run_date)


def onboarding_conversion(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute power user conversion by the number of features used in the first two weeks."""
    views = LazyViews(spark, input_dir, run_date)
    return power_users.conversion_by_onboarding(views.events, views.signups, run_date)


def power_user_retention(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the previous month's power users who were retained, downgraded or absent."""
    return movements.retention(
        LazyViews(spark, input_dir, run_date).user_months, run_date
    )


def tier_transitions(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count monthly user transitions between power tiers, including to and from inactivity."""
    return movements.transitions(
        LazyViews(spark, input_dir, run_date).user_months, run_date
    )


def users_at_risk(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return users with a declining score who have dropped a tier or are close to doing so."""
    return movements.find_at_risk_users(
        LazyViews(spark, input_dir, run_date).user_months, run_date
    )


def user_lifecycle_counts(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new, retained, reactivated and lapsed users per month."""
    return movements.lifecycle_counts(
        LazyViews(spark, input_dir, run_date).user_months, run_date
    )


def user_engagement_kpis(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute monthly engagement KPIs.

    Covers active days and queries per user, multi-feature adoption and users per engagement level.
    """
    return users.monthly_kpis(LazyViews(spark, input_dir, run_date).user_months)


def tenure_band_analysis(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare monthly engagement across user tenure bands."""
    views = LazyViews(spark, input_dir, run_date)
    return users.engagement_by_tenure(views.user_months, views.signups)


def cohort_retention(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the share of each signup cohort that is active in each subsequent month."""
    views = LazyViews(spark, input_dir, run_date)
    return users.cohort_activity(views.events, views.signups, run_date)


def inactive_users(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return reactivation candidates: known users with no queries in the current month."""
    views = LazyViews(spark, input_dir, run_date)
    return users.inactive(views.events, views.current(USER), run_date)


def daily_user_cohorts(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down daily active users by power tier and by new or returning status."""
    views = LazyViews(spark, input_dir, run_date)
    return dashboard.user_cohorts(views.usage, views.user_engagement).drop(
        "unique_users"
    )


def user_role_spells(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's contiguous periods in the same role."""
    return roles.build_role_spells(LazyViews(spark, input_dir, run_date).dim_user)


def role_transitions(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return promotions and other role changes, with usage in the 30 days before and after."""
    views = LazyViews(spark, input_dir, run_date)
    return roles.transitions(views.dim_user, views.events, run_date)


def role_engagement(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate monthly usage, feature mix and satisfaction by role as of the event date."""
    views = LazyViews(spark, input_dir, run_date)
    return roles.engagement_by_role(views.events, views.dim_user, run_date)


def daily_firm_rollup(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily active firms, usage volume, and feedback and adoption averaged across firms."""
    return dashboard.firm_rollup(LazyViews(spark, input_dir, run_date).firm_usage)


def firm_health_adoption_mix(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count firms by day, health status and adoption level."""
    return firms.health_adoption_mix(LazyViews(spark, input_dir, run_date).firm_usage)


def firm_segment_usage(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate monthly usage by firm size, ARR tier and maturity."""
    return firms.segment_usage(LazyViews(spark, input_dir, run_date).firm_usage)


def firm_critical_spells(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each firm's periods in critical health. Open periods still require action."""
    return firms.critical_spells(firm_days(LazyViews(spark, input_dir, run_date).usage))


def firm_top_users(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each firm's top three users by monthly queries, with their share of its total."""
    return firms.top_users(EVENTS.read(spark, input_dir), run_date)


def firm_seat_utilization(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare monthly active users with firm headcount. Negative `unused_seats` means overuse."""
    views = LazyViews(spark, input_dir, run_date)
    return firms.seat_utilization(views.events, views.dim_firm, run_date)


def firm_arr_movements(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-end ARR with its new, expansion, contraction and churn components."""
    return revenue.arr_movements(
        LazyViews(spark, input_dir, run_date).dim_firm, run_date
    )


def arr_by_firm_health(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down current ARR by firm health status, including inactive firms."""
    views = LazyViews(spark, input_dir, run_date)
    return revenue.arr_by_health(views.current(FIRM), views.events, run_date)


def user_lifetime_value(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Attribute each firm's revenue to date to its users in proportion to their usage."""
    views = LazyViews(spark, input_dir, run_date)
    return revenue.user_value(views.events, views.dim_firm, run_date)


def platform_monthly_growth(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    since: date = FIRST_TESTED_DATE,
) -> DataFrame:
    """Compute monthly platform totals and growth, flagging implausible growth from `since` on."""
    return growth.monthly_platform_growth(
        EVENTS.read(spark, input_dir), run_date, since
    )


def growth_bounds_check(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    since: date = FIRST_TESTED_DATE,
) -> DataFrame:
    """Compute each firm's monthly growth, flagging implausible growth from `since` on."""
    return growth.monthly_firm_growth(EVENTS.read(spark, input_dir), run_date, since)


def rolling_active_users(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute rolling active users (1, 7, 30 days), firms (1, 30 days) and stickiness (DAU/MAU)."""
    return growth.rolling_active_counts(EVENTS.read(spark, input_dir), run_date)


def approx_active_counts(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write daily HLL sketches, then estimate users and firms per day, per month and overall."""
    table = Table(spark, create_scratch_folder(spark, "sketches"), "daily_sketches")
    sketches = approximate.daily_sketches(EVENTS.read(spark, input_dir), run_date)
    table.replace(sketches, Run(run_date))
    return approximate.estimate_active_counts(table.read())


def approx_usage_percentiles(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate monthly percentiles of queries, active days and documents per user."""
    return approximate.usage_percentiles(
        LazyViews(spark, input_dir, run_date).user_months
    )


def approx_arrival_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between event time and arrival time."""
    return approximate.arrival_lag(EVENTS.read(spark, input_dir))


def firm_successor_chains(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Infer acquisitions from user migrations and resolve each firm to its final successor."""
    return networks.successor_chains(
        networks.memberships(EVENTS.read(spark, input_dir), run_date)
    )


def linked_firm_groups(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group firms connected by shared users, with totals that count each user once."""
    return networks.linked_groups(
        networks.memberships(EVENTS.read(spark, input_dir), run_date)
    )
