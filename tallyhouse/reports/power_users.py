"""Power user reports: rankings, trends, usage contribution and conversion.

Throughout this module, `user_months` is the scored output of `user_engagement.user_months`.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions import labels, scoring
from tallyhouse.functions.arithmetic import (
    growth_percent,
    zero_if_null,
    percent,
    rounded_percent,
    sum_where,
)
from tallyhouse.functions.dates import month_boundaries, month_start
from tallyhouse.functions.scoring import is_power_user, power_score
from tallyhouse.models import user_engagement
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import FEATURES, user_events
from tallyhouse.operators.periods import fill_months
from tallyhouse.sources.scratch import materialize

# Length of the onboarding window, including the signup day.
ONBOARDING_DAYS = 14


def top_users(user_months: DataFrame, top_percent: int = 10) -> DataFrame:
    """Return each month's top `top_percent` percent of users by score percent rank, including ties.

    Ranks are computed from a score histogram to avoid sorting each month's users. Scores are
    integers up to 100, so the broadcast histogram has at most 101 rows per month.
    """
    histogram = user_months.groupBy("month", "power_user_score").agg(
        count("*").alias("users")
    )
    by_month = Window.partitionBy("month")
    cumulative_users = F.sum("users").over(by_month.orderBy(desc("power_user_score")))
    ranks = histogram.withColumns(
        {
            "ahead": cumulative_users - col("users"),
            "others": F.sum("users").over(by_month) - 1,
        }
    )
    top_scores = ranks.filter(col("ahead") * 100 <= col("others") * top_percent)
    return user_months.join(
        broadcast(top_scores), ["month", "power_user_score"]
    ).select(
        "month", "user_id", "power_user_score", (col("ahead") + 1).alias("score_rank")
    )


def monthly_trend(user_months: DataFrame, run_date: date) -> DataFrame:
    """Return the power user count, share and growth rate for every calendar month."""
    counts = user_months.groupBy("month").agg(
        count("*").alias("active_users"), count_if(is_power_user()).alias("power_users")
    )
    growth = col("growth_percent")
    return (
        fill_months(counts, run_date)
        .withColumn("previous", lag("power_users").over(Window.orderBy("month")))
        .withColumn("power_user_rate", rounded_percent("power_users", "active_users"))
        .withColumn("growth_percent", growth_percent("power_users", "previous"))
        .withColumn(
            "trend_label", when(growth.isNotNull(), labels.GROWTH_TREND.label(growth))
        )
        .drop("previous")
    )


def contribution_by_tier(user_months: DataFrame) -> DataFrame:
    """Return each tier's monthly user, query and document counts and share of monthly totals."""
    tier_totals = user_months.groupBy("month", "power_user_tier").agg(
        count("*").alias("users"),
        F.sum("total_queries").alias("total_queries"),
        zero_if_null(F.sum("total_documents_processed")).alias("total_documents"),
    )

    def percent_of_month(measure: str) -> Column:
        return percent(measure, F.sum(measure).over(Window.partitionBy("month")))

    return tier_totals.withColumns(
        {
            "user_percent": percent_of_month("users"),
            "query_percent": percent_of_month("total_queries"),
            "document_percent": percent_of_month("total_documents"),
        }
    )


def find_candidates(user_months: DataFrame) -> DataFrame:
    """Return user-months one tier below power user, with the single-metric gains to qualify."""
    days_needed = _shortfall(
        col("active_days"), scoring.ACTIVE_DAY_THRESHOLDS, lambda w: power_score(days=w)
    )
    documents_needed = _shortfall(
        zero_if_null("total_documents_processed"),
        scoring.DOCUMENT_THRESHOLDS,
        lambda w: power_score(documents=w),
    )
    full_breadth_score = power_score(breadth=lit(max(scoring.BREADTH_WEIGHTS.values())))
    (min_score,) = labels.POWER_TIER.bounds["High Value User"]
    return user_months.filter(
        (col("power_user_score") >= min_score) & ~is_power_user()
    ).select(
        "user_id",
        "month",
        "power_user_score",
        days_needed.cast("int").alias("days_needed"),
        documents_needed.alias("documents_needed"),
        is_power_user(full_breadth_score).alias("breadth_suffices"),
    )


def feature_preferences(events: DataFrame, run_date: date) -> DataFrame:
    """Compare power users with other users by event type: usage, average rating and usage lift."""
    usage_by_type = _summarize_months_by_type(events, run_date)
    power_user_flags = user_engagement.score(usage_by_type, "user_id", "month").select(
        "user_id", "month", is_power_user().alias("is_power")
    )
    segments = {"power": col("is_power"), "other": ~col("is_power")}

    def avg_rating(cond: Column) -> Column:
        return try_divide(
            sum_where(cond, "score_sum"), sum_where(cond, "rated_queries")
        )

    stats = (
        usage_by_type.join(power_user_flags, ["user_id", "month"])
        .groupBy("event_type")
        .agg(
            *(
                sum_where(cond, "total_queries").alias(f"{n}_events")
                for n, cond in segments.items()
            ),
            *(
                avg_rating(cond).alias(f"{n}_avg_feedback")
                for n, cond in segments.items()
            ),
        )
    )
    stats = materialize(stats, "event-types")
    power_total, other_total = stats.agg(
        F.sum("power_events"), F.sum("other_events")
    ).first()
    shares = try_divide("power_events", lit(power_total)), try_divide(
        "other_events", lit(other_total)
    )
    return stats.withColumn("lift", try_divide(*shares))


def conversion_by_onboarding(
    events: DataFrame, signups: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate power user conversions by signup month and number of features tried in onboarding.

    Users who signed up before the first recorded event are excluded because their onboarding
    activity is unknown.
    """
    usage_by_type = _summarize_months_by_type(events, run_date)
    first_event_date = usage_by_type.agg(F.min(activity.first_active_date())).scalar()
    eligible_users = signups.filter(col("signup_date") >= first_event_date)
    feature_bit = coalesce(
        *(
            when(col("event_type") == name, 1 << bit)
            for bit, name in enumerate(FEATURES)
        )
    )
    tried_mask = bit_or(
        when(activity.active_within("signup_date", ONBOARDING_DAYS), feature_bit)
    )
    user_months = user_engagement.score(
        usage_by_type.join(eligible_users, "user_id"),
        "user_id",
        "signup_date",
        "month",
        tried=tried_mask,
    )
    tenure = month_boundaries("signup_date", "month")
    outcomes = user_months.groupBy("user_id").agg(
        bit_count(bit_or("tried")).alias("tried"),
        F.min(when(is_power_user() & (tenure >= 0), tenure)).alias("months_to_convert"),
    )
    return (
        eligible_users.join(outcomes, "user_id", "left")
        .groupBy(
            month_start("signup_date").alias("signup_month"),
            zero_if_null("tried").alias("features_tried"),
        )
        .agg(
            count("*").alias("users"),
            count("months_to_convert").alias("converted_users"),
            avg("months_to_convert").alias("avg_months_to_convert"),
        )
    )


def score_month_to_date(events: DataFrame, run_date: date) -> DataFrame:
    """Compute each user's month-to-date score on each active day."""
    valid_events = user_events(events, run_date)
    day_keys = ("user_id", "month", "date")
    # An event type with no dedicated count column adds to feature breadth on the day it first
    # occurs in the month.
    new_type_counts = (
        valid_events.withColumn("other_type", activity.other_type())
        .dropna(subset="other_type")
        .groupBy("user_id", "month", "other_type")
        .agg(F.min("date").alias("date"))
        .groupBy(*day_keys)
        .agg(count("*").alias("other_types"))
    )
    increments = activity.summarize(valid_events, *day_keys).unionByName(
        new_type_counts, allowMissingColumns=True
    )
    mtd_window = Window.partitionBy("user_id", "month").orderBy("date")
    sum_cols = (
        "total_queries",
        "total_documents_processed",
        "other_types",
        *activity.FEATURE_COUNTS,
    )
    running_totals = increments.select(
        *day_keys,
        isnotnull("day_mask").alias("is_day"),
        count("day_mask").over(mtd_window).alias("active_days"),
        *(F.sum(name).over(mtd_window).alias(name) for name in sum_cols),
    )
    metrics = running_totals.filter("is_day").withColumn(
        "unique_event_types", activity.features_used() + zero_if_null("other_types")
    )
    return user_engagement.with_power_score(metrics).select(
        "user_id",
        "date",
        "total_queries",
        "active_days",
        "total_documents_processed",
        "power_user_score",
        "power_user_tier",
    )


def _summarize_months_by_type(events: DataFrame, run_date: date) -> DataFrame:
    """Aggregate by user, month and event type, materializing the result to scan events once."""
    summaries = activity.summarize(
        user_events(events, run_date), "user_id", "month", "event_type"
    )
    return materialize(summaries, "user-types").withColumn(
        "other_type", activity.other_type()
    )


def _shortfall(
    value: Column, thresholds: Sequence[int], score_fn: Callable[[Column], Column]
) -> Column:
    """Return the gap from `value` to the lowest threshold whose weight gives a power user score."""
    gaps = (
        when(
            is_power_user(score_fn(lit(step * scoring.WEIGHT_STEP))), threshold - value
        )
        for step, threshold in enumerate(thresholds, start=1)
    )
    return coalesce(*gaps)
