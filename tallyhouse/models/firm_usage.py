"""Daily firm usage: metrics, health, maturity, size, revenue tier and adoption."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, try_divide

from tallyhouse.functions import labels
from tallyhouse.functions.arithmetic import rounded_percent
from tallyhouse.functions.dates import month_start
from tallyhouse.models.usage import Usage
from tallyhouse.operators import activity
from tallyhouse.operators.point_in_time import attach_versions

KEY = ("firm_id", "date")

FIRM_ATTRIBUTES = ("firm_size", "arr_in_thousands", "firm_created_date")

COLUMNS = (
    *KEY,
    *FIRM_ATTRIBUTES,
    "days_since_firm_creation",
    "active_users",
    "unique_users",
    "total_queries",
    "total_documents_processed",
    "avg_feedback_score",
    *activity.FEATURE_COUNTS,
    "avg_documents_per_query",
    "firm_health_status",
    "firm_maturity_stage",
    "firm_size_category",
    "arr_tier",
    "firm_usage_pattern",
    "daily_adoption_rate",
    "adoption_level",
)


def build(
    usage: Usage,
    dim_firm: DataFrame,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the `firm_usage` table: one row per firm and date with events.

    `apply_layout` may repartition and sort the rows before the label columns are added.
    """
    # Partition by the keys of the point-in-time join so that it needs no additional shuffle.
    daily_metrics = usage.spread(firm_days(usage), "firm_id", month_start("date"))
    return enrich_firm_days(
        daily_metrics, dim_firm, usage.through, usage.first_day(), apply_layout
    )


def firm_days(usage: Usage) -> DataFrame:
    """Compute the metrics per firm and date that depend only on events."""
    return aggregate_firm_days(
        usage.grouped_by(*KEY).per(*KEY, "user_id", having=["firm_id"])
    )


def aggregate_firm_days(user_days: DataFrame) -> DataFrame:
    """Roll up unique (firm, date, user) summaries to daily firm metrics with health ratings."""
    return _with_ratings(activity.merge(user_days, *KEY, active_users=count("user_id")))


def _with_ratings(daily_metrics: DataFrame) -> DataFrame:
    """Add the average feedback score and firm health status.

    Recomputing them after a shuffle lets Catalyst prune the earlier columns from that shuffle.
    """
    return daily_metrics.withColumn(
        "avg_feedback_score", activity.average_feedback()
    ).withColumn(
        "firm_health_status",
        labels.FIRM_HEALTH.label("avg_feedback_score", queries_per_user()),
    )


def enrich_firm_days(
    daily_metrics: DataFrame,
    dim_firm: DataFrame,
    end_date: date,
    start_date: date | None = None,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Enrich daily firm metrics with point-in-time firm attributes and derived labels."""
    daily_metrics = attach_versions(
        daily_metrics, dim_firm, "firm_id", FIRM_ATTRIBUTES, end_date, start_date
    )
    daily_metrics = _with_ratings(apply_layout(daily_metrics)).withColumns(
        {
            "days_since_firm_creation": datediff("date", "firm_created_date"),
            "active_share": try_divide("active_users", "firm_size"),
        }
    )
    return daily_metrics.withColumns(
        {
            "unique_users": col("active_users"),
            "avg_documents_per_query": try_divide(
                "total_documents_processed", "queries_with_documents"
            ),
            "firm_maturity_stage": labels.FIRM_MATURITY.label(
                "days_since_firm_creation"
            ),
            "firm_size_category": labels.FIRM_SIZE.label("firm_size"),
            "arr_tier": labels.ARR_TIER.label("arr_in_thousands"),
            "firm_usage_pattern": labels.usage_pattern(*activity.FEATURE_COUNTS),
            "daily_adoption_rate": rounded_percent("active_users", "firm_size"),
            "adoption_level": labels.ADOPTION_LEVEL.label("active_share"),
        }
    ).select(*COLUMNS)


def queries_per_user() -> Column:
    """Return queries per active user, or null if no event for that firm and day has a user id."""
    return try_divide("total_queries", "active_users")
