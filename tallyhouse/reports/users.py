"""User engagement reports: overall, by tenure and by signup cohort.

Throughout this module, `user_months` is the scored output of `user_engagement.user_months`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tallyhouse.functions import labels
from tallyhouse.functions.arithmetic import zero_if_null, percent
from tallyhouse.functions.dates import month_boundaries, month_start
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.models.user_engagement import with_labels
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import user_events
from tallyhouse.operators.periods import fill_months

# One count column per engagement level that applies to active users, highest level first.
LEVEL_COUNT_COLUMNS = (
    "high_frequency_users",
    "mid_frequency_users",
    "low_frequency_users",
    "occasional_users",
)


def monthly_kpis(user_months: DataFrame) -> DataFrame:
    """Return monthly average activity, multi-feature adoption and users per engagement level."""
    levels = zip(labels.ENGAGEMENT_LEVEL.labels, LEVEL_COUNT_COLUMNS)
    multi_feature_users = count_if(activity.features_used() >= 2)
    return (
        with_labels(user_months)
        .groupBy("month")
        .agg(
            count("*").alias("active_users"),
            avg("active_days").alias("avg_active_days"),
            avg("total_queries").alias("avg_queries"),
            percent(multi_feature_users, count("*")).alias("feature_adoption_rate"),
            *(
                count_if(col("engagement_level") == level).alias(name)
                for level, name in levels
            ),
        )
    )


def engagement_by_tenure(user_months: DataFrame, signups: DataFrame) -> DataFrame:
    """Aggregate users, power users and average activity by month and tenure band."""
    tenure_band = labels.TENURE_BAND.label(month_boundaries("signup_date", "month"))
    return (
        user_months.join(signups, "user_id", "left")
        .groupBy("month", tenure_band.alias("tenure_band"))
        .agg(
            count("*").alias("users"),
            count_if(is_power_user()).alias("power_users"),
            avg("power_user_score").alias("avg_power_score"),
            avg("total_queries").alias("avg_queries"),
        )
    )


def cohort_activity(events: DataFrame, signups: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly retention per signup cohort, excluding months before event data begins."""
    cohorts = signups.select(
        "user_id", month_start("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("members"))
    active_counts = (
        activity.summarize(user_events(events, run_date), "user_id", "month")
        .join(cohorts, "user_id", "left")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active"))
    )
    # Assign each cohort's size row to its first reportable month, so its series starts there
    # even if it has no activity.
    month = coalesce("month", greatest("cohort_month", "first_recorded"))
    counts = (
        active_counts.unionByName(cohort_sizes, allowMissingColumns=True)
        .withColumn("first_recorded", F.min("month").over(Window.partitionBy()))
        .withColumn(
            "cohort_size", F.max("members").over(Window.partitionBy("cohort_month"))
        )
        .filter(isnotnull("first_recorded") & (month >= col("cohort_month")))
        .groupBy("cohort_month", "cohort_size", month.alias("month"))
        .agg(zero_if_null(F.sum("active")).alias("active_users"))
    )
    return fill_months(counts, run_date, ["cohort_month", "cohort_size"]).select(
        "cohort_month",
        "month",
        month_boundaries("cohort_month", "month").alias("months_since_signup"),
        "cohort_size",
        "active_users",
        percent("active_users", "cohort_size").alias("retention_percent"),
    )


def inactive(events: DataFrame, current_users: DataFrame, run_date: date) -> DataFrame:
    """Return current users with no events in the run date's month, with their last activity."""
    user_firm_usage = (
        user_events(events, run_date)
        .groupBy("user_id", "firm_id")
        .agg(count("*").alias("queries"), F.max("created").alias("last_seen"))
    )
    # Bitwise NOT reverses the ID order, so ties resolve to the lowest firm_id with nulls last.
    recency_key = struct("last_seen", bitwise_not("firm_id"))
    usage = user_firm_usage.groupBy("user_id").agg(
        F.sum("queries").alias("queries"),
        F.max("last_seen").cast("date").alias("last_active_date"),
        max_by("firm_id", recency_key).alias("last_firm_id"),
    )
    last_active = col("last_active_date")
    return (
        current_users.join(usage, "user_id", "left")
        .filter(last_active.isNull() | (last_active < run_date.replace(day=1)))
        .select(
            "user_id",
            "user_role",
            zero_if_null("queries").alias("lifetime_queries"),
            "last_active_date",
            datediff(lit(run_date), last_active).alias("days_idle"),
            "last_firm_id",
        )
    )
