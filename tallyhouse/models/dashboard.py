"""Daily platform-wide KPIs, computed from the events and both fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
)

from tallyhouse.functions import labels
from tallyhouse.functions.arithmetic import rounded_percent, rounded_ratio
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.models.usage import Usage
from tallyhouse.operators import activity
from tallyhouse.operators.ranking import first_row_per_group

ID_COLUMNS = ("user_id", "firm_id")

# User count column for each power tier, highest tier first.
TIER_COUNT_COLUMNS = (
    "power_users",
    "high_value_users",
    "medium_value_users",
    "low_value_users",
    "inactive_users",
)

# The engagement levels that count as progression for a returning user.
FREQUENT_LEVELS = ("High Frequency User", "Mid Frequency User")

# Maps each event count column to the column holding its percentage of total events.
EVENT_SHARE_COLUMNS = {
    "assistant_events": "assistant_percent",
    "vault_events": "vault_percent",
    "workflow_events": "workflow_percent",
    "high_satisfaction_events": "high_satisfaction_rate",
    "low_satisfaction_events": "low_satisfaction_rate",
}

COLUMNS = (
    "date",
    "total_events",
    "unique_users",
    "unique_firms",
    "total_documents",
    "overall_avg_feedback",
    *TIER_COUNT_COLUMNS,
    "avg_power_score",
    "avg_queries_per_user",
    "avg_active_days_per_user",
    "avg_user_feedback",
    "active_firms",
    "total_firm_queries",
    "total_firm_documents",
    "avg_firm_feedback",
    "avg_firm_adoption_rate",
    *EVENT_SHARE_COLUMNS,
    *EVENT_SHARE_COLUMNS.values(),
    "events_per_user",
    "documents_per_user",
    "avg_documents_per_event",
    "new_users_cohort",
    "returning_users_cohort",
    "power_user_retention",
    "user_progression",
    "power_users_rate",
    "high_value_users_rate",
    "usage_volume_category",
)


def build(usage: Usage, user_engagement: DataFrame, firm_usage: DataFrame) -> DataFrame:
    """The `platform_dashboard` table: a row per date with events that have both ids."""
    # To count firms, shuffle only a bitmask of active days per firm and month.
    firm_months = usage.per("firm_id", "month", having=ID_COLUMNS).select(
        "month", "day_mask"
    )
    firms_by_date = activity.explode_active_days(firm_months).groupBy("date")
    daily_metrics = (
        usage.per("date", having=ID_COLUMNS)
        .select("date", *event_totals())
        .join(firms_by_date.agg(count("*").alias("unique_firms")), "date")
        .join(user_cohorts(usage, user_engagement), "date", "left")
        .join(firm_rollup(firm_usage), "date", "left")
    )
    upper_tier_users = col("power_users") + col("high_value_users")
    return daily_metrics.withColumns(
        {
            **{
                pct_col: rounded_percent(count_col, "total_events")
                for count_col, pct_col in EVENT_SHARE_COLUMNS.items()
            },
            "events_per_user": rounded_ratio("total_events", "unique_users"),
            "documents_per_user": rounded_ratio("total_documents", "unique_users"),
            "avg_documents_per_event": rounded_ratio("total_documents", "total_events"),
            "power_users_rate": rounded_percent("power_users", "unique_users"),
            "high_value_users_rate": rounded_percent(upper_tier_users, "unique_users"),
            "usage_volume_category": labels.USAGE_VOLUME.label("total_events"),
        }
    ).select(*COLUMNS)


def event_totals() -> list[Column]:
    """Return the daily event metrics, aliased to the dashboard's column names."""
    count_aliases = zip(
        (*activity.FEATURE_COUNTS, "high_ratings", "low_ratings"), EVENT_SHARE_COLUMNS
    )
    return [
        col("total_queries").alias("total_events"),
        col("total_documents_processed").alias("total_documents"),
        activity.average_feedback().alias("overall_avg_feedback"),
        *(col(measure).alias(name) for measure, name in count_aliases),
    ]


def firm_rollup(firm_usage: DataFrame) -> DataFrame:
    """Aggregate the metrics of active firms by date. Averages weight all firms equally."""
    return firm_usage.groupBy("date").agg(
        count("*").alias("active_firms"),
        F.sum("total_queries").alias("total_firm_queries"),
        F.sum("total_documents_processed").alias("total_firm_documents"),
        avg("avg_feedback_score").alias("avg_firm_feedback"),
        avg("daily_adoption_rate").alias("avg_firm_adoption_rate"),
    )


def user_cohorts(usage: Usage, user_engagement: DataFrame) -> DataFrame:
    """Count daily active users by power tier and by new or returning cohort.

    Each user is represented by their highest-scoring engagement row of the month. The join is on
    user and month; active days are exploded only afterwards, just before the aggregation.
    """
    top_engagement = first_row_per_group(
        user_engagement,
        ["user_id", "month"],
        [
            desc("power_user_score"),
            desc("total_queries"),
            asc_nulls_last("firm_id"),
            desc_nulls_last("user_created_date"),
        ],
    )
    monthly_activity = usage.per("user_id", "month", having=ID_COLUMNS)
    user_months = monthly_activity.select("user_id", "month", "day_mask").join(
        top_engagement, ["user_id", "month"], "left"
    )
    is_returning = col("months_since_creation") > 0
    is_frequent = col("engagement_level").isin(*FREQUENT_LEVELS)
    tiers = zip(labels.POWER_TIER.labels, TIER_COUNT_COLUMNS)
    return (
        activity.explode_active_days(user_months)
        .groupBy("date")
        .agg(
            count("*").alias("unique_users"),
            *(
                count_if(col("power_user_tier") == tier).alias(name)
                for tier, name in tiers
            ),
            count_if(col("months_since_creation") == 0).alias("new_users_cohort"),
            count_if(is_returning).alias("returning_users_cohort"),
            count_if(is_returning & is_power_user()).alias("power_user_retention"),
            count_if(is_returning & is_frequent).alias("user_progression"),
            avg("power_user_score").alias("avg_power_score"),
            avg("total_queries").alias("avg_queries_per_user"),
            avg("active_days").alias("avg_active_days_per_user"),
            avg("avg_feedback_score").alias("avg_user_feedback"),
        )
    )
