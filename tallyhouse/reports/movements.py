"""Month-over-month user tier transitions, retention and lifecycle reports.

The `user_months` parameter always holds the scored output of `user_engagement.user_months`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions import scoring
from tallyhouse.functions.arithmetic import zero_if_null, percent
from tallyhouse.functions.dates import month_boundaries
from tallyhouse.functions.labels import POWER_TIER
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.operators.periods import fill_months

# Score decrease caused by dropping below one active-days threshold.
SCORE_STEP = scoring.WEIGHT_STEP * scoring.DAYS_SHARE / 100


def month_over_month_scores(user_months: DataFrame, end_date: date) -> DataFrame:
    """Return one row per user and month where the user was active that month or the month before.

    `previous_score` and `power_user_score` are null when the corresponding month has no events.
    `is_first` marks the user's first active month.
    """
    window = Window.partitionBy("user_id").orderBy("month")
    gap_before = month_boundaries(lag("month").over(window), "month")
    gap_after = month_boundaries("month", lead("month").over(window))
    active_months = user_months.select(
        "user_id",
        "month",
        "power_user_score",
        when(gap_before == 1, lag("power_user_score").over(window)).alias(
            "previous_score"
        ),
        gap_before.isNull().alias("is_first"),
        gap_after.eqNullSafe(1).alias("continues"),
    )
    active_row = struct("month", "previous_score", "power_user_score", "is_first")
    lapsed_row = struct(
        add_months("month", 1).alias("month"),
        col("power_user_score").alias("previous_score"),
        lit(None).cast("double").alias("power_user_score"),
        lit(False).alias("is_first"),
    )
    output_rows = when(col("continues"), array(active_row)).otherwise(
        array(active_row, lapsed_row)
    )
    return active_months.select("user_id", inline(output_rows)).filter(
        col("month") <= end_date
    )


def retention(user_months: DataFrame, run_date: date) -> DataFrame:
    """Count the previous month's power users who were retained, downgraded or absent."""
    return (
        month_over_month_scores(user_months, run_date)
        .filter(is_power_user("previous_score"))
        .groupBy("month")
        .agg(
            count("*").alias("previous_power_users"),
            count_if(is_power_user()).alias("retained"),
            count_if(~is_power_user()).alias("downgraded"),
            count_if(isnull("power_user_score")).alias("absent"),
        )
        .withColumn("retention_percent", percent("retained", "previous_power_users"))
    )


def transitions(user_months: DataFrame, run_date: date) -> DataFrame:
    """Count users per month and tier transition. The first month has no baseline and is omitted."""

    def get_tier(score_column: str) -> Column:
        return when(isnull(score_column), "Absent").otherwise(
            POWER_TIER.label(score_column)
        )

    score_change = zero_if_null("power_user_score") - zero_if_null("previous_score")
    return (
        month_over_month_scores(user_months, run_date)
        .groupBy(
            "month",
            get_tier("previous_score").alias("from_tier"),
            get_tier("power_user_score").alias("to_tier"),
        )
        .agg(count("*").alias("users"), avg(score_change).alias("avg_score_change"))
        .withColumn("earliest", F.min("month").over(Window.partitionBy()))
        .filter(col("month") > col("earliest"))
        .drop("earliest")
    )


def find_at_risk_users(user_months: DataFrame, run_date: date) -> DataFrame:
    """Return users whose score fell into a lower tier or to within `SCORE_STEP` of one."""
    score = col("power_user_score")
    tier = col("power_user_tier")
    risk = when(tier != POWER_TIER.label("previous_score"), "dropped").when(
        tier != POWER_TIER.label(score - SCORE_STEP), "near_drop"
    )
    return (
        month_over_month_scores(user_months, run_date)
        .filter(score < col("previous_score"))
        .withColumn("power_user_tier", POWER_TIER.label(score))
        .withColumn("risk", risk)
        .filter(isnotnull("risk"))
        .drop("is_first")
    )


def lifecycle_counts(user_months: DataFrame, run_date: date) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed users for every calendar month."""
    is_active = isnotnull("power_user_score")
    was_active = isnotnull("previous_score")
    counts = (
        month_over_month_scores(user_months, run_date)
        .groupBy("month")
        .agg(
            count_if(is_active).alias("active_users"),
            count_if("is_first").alias("new_users"),
            count_if(is_active & was_active).alias("retained_users"),
            count_if(~was_active & ~col("is_first")).alias("reactivated_users"),
            count_if(~is_active).alias("lapsed_users"),
        )
    )
    return fill_months(counts, run_date)
