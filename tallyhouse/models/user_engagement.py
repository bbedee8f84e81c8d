"""Monthly user engagement: metrics, labels, power score and tier."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions import labels, scoring
from tallyhouse.functions.arithmetic import rounded_ratio
from tallyhouse.functions.dates import day_bit, month_boundaries
from tallyhouse.models.usage import Usage
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import user_events
from tallyhouse.operators.point_in_time import attach_versions

WEIGHT_COLUMNS = (
    "active_days_weight",
    "document_volume_weight",
    "feature_breadth_weight",
)

GRAIN = ("user_id", "firm_id", "month", "user_role", "user_created_date")

COLUMNS = (
    *GRAIN,
    "months_since_creation",
    "total_queries",
    "unique_event_types",
    "total_documents_processed",
    "avg_feedback_score",
    "active_days",
    "first_activity_date",
    "last_activity_date",
    *activity.FEATURE_COUNTS,
    "avg_documents_per_query",
    "engagement_level",
    "usage_pattern",
    "quality_level",
    *WEIGHT_COLUMNS,
    "power_user_score",
    "power_user_tier",
    "tenure_band",
)


def build(
    usage: Usage,
    dim_user: DataFrame,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the `user_engagement` table, with one row per user, firm, month and user version.

    A user who changes firm or gets a new snapshot has several rows in that month, each scored on
    its own events. `usage` must not start mid-month. `apply_layout` can repartition and sort the
    rows before scores and labels are added.
    """
    daily_df = attach_versions(
        usage.grouped_by("user_id", "month").daily(having=["user_id"]),
        dim_user,
        "user_id",
        ["user_role", "user_created_date"],
        usage.through,
        usage.first_day(),
        month="month",
    ).withColumn("day_mask", day_bit("date"))
    monthly_df = score(activity.merge(daily_df, *GRAIN, "other_type"), *GRAIN)
    monthly_df = with_labels(_rescore(apply_layout(monthly_df))).withColumn(
        "months_since_creation", month_boundaries("user_created_date", "month")
    )
    return monthly_df.withColumns(
        {
            "first_activity_date": activity.first_active_date(),
            "last_activity_date": activity.last_active_date(),
            "avg_documents_per_query": rounded_ratio(
                "total_documents_processed", "total_queries"
            ),
            "tenure_band": labels.TENURE_BAND.label("months_since_creation"),
        }
    ).select(*COLUMNS)


def user_months(events: DataFrame, run_date: date) -> DataFrame:
    """Return one scored summary per user and active month, across all firms and roles."""
    summaries = activity.summarize(
        user_events(events, run_date), "user_id", "month", activity.other_type()
    )
    return score(summaries, "user_id", "month")


def score(summaries: DataFrame, *grain: str, **aggregates: Column) -> DataFrame:
    """Roll up summaries to `grain` and score them.

    The input must be unique per `grain` and `other_type`.
    """
    merged_df = activity.merge(
        summaries, *grain, other_types=count("other_type"), **aggregates
    )
    return _rescore(merged_df)


def _rescore(merged_df: DataFrame) -> DataFrame:
    """Compute the derived metrics and power score.

    Recomputing them after a shuffle lets Catalyst prune the earlier scores from the shuffled data.
    """
    metrics_df = merged_df.withColumns(
        {
            "active_days": activity.active_days(),
            "unique_event_types": activity.features_used() + col("other_types"),
            "avg_feedback_score": activity.average_feedback(),
        }
    )
    return with_power_score(metrics_df)


def with_power_score(metrics_df: DataFrame) -> DataFrame:
    """Add the weights, power score and tier based on active days, documents and event types."""
    weights = (
        scoring.active_days_weight("active_days"),
        scoring.document_volume_weight("total_documents_processed"),
        scoring.feature_breadth_weight("unique_event_types"),
    )
    return (
        metrics_df.withColumns(dict(zip(WEIGHT_COLUMNS, weights)))
        .withColumn("power_user_score", scoring.power_score())
        .withColumn("power_user_tier", labels.POWER_TIER.label("power_user_score"))
    )


def with_labels(scored_df: DataFrame) -> DataFrame:
    """Add labels for usage frequency, preferred feature and satisfaction."""
    return scored_df.withColumns(
        {
            "engagement_level": labels.ENGAGEMENT_LEVEL.label(
                "total_queries", "active_days"
            ),
            "usage_pattern": labels.usage_pattern(*activity.FEATURE_COUNTS),
            "quality_level": labels.QUALITY_LEVEL.label("avg_feedback_score"),
        }
    )
