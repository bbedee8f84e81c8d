"""Usage and health reports for customer firms."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    isnull,
    lead,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.arithmetic import clamp_non_negative, percent
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.labels import FIRM_HEALTH
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import clean_platform_events
from tallyhouse.operators.periods import explode_months, assign_spell_ids
from tallyhouse.operators.point_in_time import attach_month_end_versions
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.scratch import materialize

SEGMENT_COLUMNS = ("firm_size_category", "arr_tier", "firm_maturity_stage")


def health_adoption_mix(firm_usage: DataFrame) -> DataFrame:
    """Count firms by day, health status and adoption level."""
    return firm_usage.groupBy("date", "firm_health_status", "adoption_level").agg(
        count("*").alias("firms")
    )


def segment_usage(firm_usage: DataFrame) -> DataFrame:
    """Aggregate monthly usage by firm size, ARR tier and maturity as of the usage date."""
    per_firm = firm_usage.groupBy(
        month_start("date").alias("month"), *SEGMENT_COLUMNS, "firm_id"
    ).agg(count("*").alias("firm_days"), F.sum("total_queries").alias("total_queries"))
    return per_firm.groupBy("month", *SEGMENT_COLUMNS).agg(
        count("*").alias("firms"),
        F.sum("firm_days").alias("firm_days"),
        F.sum("total_queries").alias("total_queries"),
    )


def critical_spells(firm_days: DataFrame) -> DataFrame:
    """Return each firm's streaks of active days in critical health, ignoring inactive days."""
    flagged_days = firm_days.withColumns(
        {
            "is_critical": col("firm_health_status") == FIRM_HEALTH.otherwise,
            "is_last": lead("date")
            .over(Window.partitionBy("firm_id").orderBy("date"))
            .isNull(),
        }
    )
    return (
        assign_spell_ids(flagged_days, "firm_id", "date", "is_critical")
        .filter("is_critical")
        .groupBy("firm_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("critical_days"),
            count_if(isnull("avg_feedback_score")).alias("unrated_days"),
            F.sum("total_queries").alias("total_queries"),
            F.max("is_last").alias("is_open"),
        )
        .drop("spell")
    )


def seat_utilization(
    events: DataFrame, dim_firm: DataFrame, run_date: date
) -> DataFrame:
    """Compare each firm's monthly active users with its month-end headcount and ARR.

    Each firm gets a row for every month since its first snapshot, including months without
    activity, and for any other month with events.
    """
    users = activity.summarize(
        clean_platform_events(events, run_date), "firm_id", "month", "user_id"
    )
    usage = users.groupBy("firm_id", "month").agg(count("*").alias("active_users"))
    start_dates = dim_firm.groupBy("firm_id").agg(
        F.min("effective_start_date").alias("start")
    )
    month_spine = explode_months(start_dates, "start", lit(run_date)).drop("start")
    firm_months = month_spine.join(usage, ["firm_id", "month"], "full").fillna(
        0, ["active_users"]
    )
    firm_months = attach_month_end_versions(
        firm_months, dim_firm, "firm_id", ["firm_size", "arr_in_thousands"], run_date
    )
    valid_firm_size = when(col("firm_size") > 0, col("firm_size"))
    return firm_months.withColumns(
        {
            "utilization_percent": percent("active_users", "firm_size"),
            "unused_seats": valid_firm_size - col("active_users"),
            "arr_per_active_user": try_divide(
                clamp_non_negative("arr_in_thousands"), "active_users"
            ),
        }
    )


def top_users(events: DataFrame, run_date: date, top_n: int = 3) -> DataFrame:
    """Return each firm's `top_n` users by monthly query count, with their share of its queries."""
    group_keys = ["firm_id", "month"]
    users = activity.summarize(
        clean_platform_events(events, run_date), *group_keys, "user_id"
    )
    users = materialize(
        users.select(*group_keys, "user_id", "total_queries", "day_mask"), "firm-users"
    )
    firm_totals = users.groupBy(*group_keys).agg(
        F.sum("total_queries").alias("firm_queries")
    )
    ranked_users = top_n_per_group(
        users.withColumn("active_days", activity.active_days()),
        group_keys,
        [desc("total_queries"), desc("active_days"), asc("user_id")],
        top_n,
        "user_rank",
    )
    return ranked_users.join(firm_totals, group_keys).select(
        *group_keys,
        "user_rank",
        "user_id",
        "total_queries",
        "active_days",
        percent("total_queries", "firm_queries").alias("query_percent"),
    )
