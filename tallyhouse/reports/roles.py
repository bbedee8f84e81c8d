"""User role reports: role spells, role transitions and engagement by role."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    lag,
)

from tallyhouse.functions.arithmetic import sum_where
from tallyhouse.functions.dates import month_start
from tallyhouse.models.dimensions import END, START_DATE_COLUMN
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import user_events
from tallyhouse.operators.periods import explode_months, assign_spell_ids
from tallyhouse.operators.point_in_time import attach_versions


def build_role_spells(dim_user: DataFrame) -> DataFrame:
    """Collapse consecutive user versions with the same role into one row per spell."""
    return (
        assign_spell_ids(dim_user, "user_id", START_DATE_COLUMN, "user_role")
        .groupBy("user_id", "spell", "user_role")
        .agg(
            F.min(START_DATE_COLUMN).alias("start_date"),
            F.max(END).alias("end_date"),
            count("*").alias("snapshots"),
            F.max("is_current").alias("is_current"),
        )
        .drop("spell")
    )


def transitions(
    dim_user: DataFrame, events: DataFrame, run_date: date, window_days: int = 30
) -> DataFrame:
    """Count transitions per role pair, and the users' events within `window_days` before and after.

    Each transition is joined only to the user's daily counts in months that overlap its window.
    """
    user_window = Window.partitionBy("user_id").orderBy(START_DATE_COLUMN)
    changes = dim_user.select(
        "user_id",
        col(START_DATE_COLUMN).alias("changed_on"),
        lag("user_role").over(user_window).alias("from_role"),
        col("user_role").alias("to_role"),
        lag(START_DATE_COLUMN).over(user_window).isNotNull().alias("has_past"),
    ).filter(col("has_past") & ~col("from_role").eqNullSafe(col("to_role")))
    change_months = explode_months(
        changes,
        date_sub("changed_on", window_days),
        date_add("changed_on", window_days - 1),
    )
    user_days = activity.summarize(
        user_events(events, run_date), "user_id", "month", "date"
    )
    offset = datediff("date", "changed_on")
    per_user = (
        change_months.join(user_days, ["user_id", "month"], "left")
        .groupBy("user_id", "from_role", "to_role")
        .agg(
            count_distinct("changed_on").alias("changes"),
            sum_where(offset.between(-window_days, -1), "total_queries").alias(
                "events_before"
            ),
            sum_where(offset.between(0, window_days - 1), "total_queries").alias(
                "events_after"
            ),
        )
    )
    return per_user.groupBy("from_role", "to_role").agg(
        F.sum("changes").alias("changes"),
        count("*").alias("users"),
        F.sum("events_before").alias("events_before"),
        F.sum("events_after").alias("events_after"),
    )


def engagement_by_role(
    events: DataFrame, dim_user: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate usage, feature mix and feedback by month and user role as of the event date."""
    user_days = activity.summarize(user_events(events, run_date), "user_id", "date")
    user_days = attach_versions(user_days, dim_user, "user_id", ["user_role"], run_date)
    per_user = activity.merge(
        user_days, month_start("date").alias("month"), "user_role", "user_id"
    )
    return activity.merge(per_user, "month", "user_role", users=count("*")).select(
        "month",
        "user_role",
        "users",
        "total_queries",
        *activity.FEATURE_COUNTS,
        activity.average_feedback().alias("avg_feedback_score"),
    )
