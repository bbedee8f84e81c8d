"""Build month-end user features, with the next month's score as the target."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    call_function,
    col,
    dayofmonth,
    lag,
    lead,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.arithmetic import clamp_non_negative, zero_if_null
from tallyhouse.functions.dates import month_boundaries, month_end
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.operators import activity


def next_score() -> Column:
    """Return the user's score in the next calendar month, or 0 if that month has no events."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    has_next_month = month_boundaries("month", lead("month").over(user_window)) == 1
    return when(has_next_month, lead("power_user_score").over(user_window)).otherwise(
        0.0
    )


def log_documents() -> Column:
    return log1p(clamp_non_negative("total_documents_processed"))


def with_predictors(user_months: DataFrame, signups: DataFrame) -> DataFrame:
    """Return the score, `next_score` and a `predictors` array for each scored user-month.

    Predictors only use data up to the end of their month. They are scaled to roughly 0..1, so one
    regularization penalty suits them all. A user with no snapshot by then gets an indicator flag
    instead of a tenure.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    has_previous_month = month_boundaries(lag("month").over(user_window), "month") == 1
    month_length = dayofmonth(month_end("month"))
    tenure = month_boundaries("signup_date", "month")
    active_day_ratio = col("active_days") / month_length

    def trailing_active_day_ratio(days: int) -> Column:
        return (
            bit_count(call_function("shiftright", "day_mask", month_length - days))
            / days
        )

    predictors = (
        col("power_user_score") / 100,
        active_day_ratio,
        sqrt(active_day_ratio),
        trailing_active_day_ratio(7),
        trailing_active_day_ratio(14),
        dayofmonth(activity.last_active_date()) / month_length,
        log1p("total_queries") / 5,
        least(log_documents() / 6, lit(1.0)),
        activity.features_used() / len(activity.FEATURE_COUNTS),
        log1p(least(*activity.FEATURE_COUNTS)) / 3,
        col("other_types") > 0,
        try_divide("low_ratings", "rated_queries"),
        has_previous_month,
        when(has_previous_month, lag(active_day_ratio).over(user_window)),
        avg(active_day_ratio).over(user_window),
        avg("power_user_score").over(user_window) / 100,
        avg(is_power_user().cast("int")).over(user_window),
        tenure >= 0,
        log1p(clamp_non_negative(tenure)) / 3,
    )
    return user_months.join(signups, "user_id", "left").select(
        "user_id",
        "month",
        "power_user_score",
        next_score().alias("next_score"),
        array(*(zero_if_null(value.cast("double")) for value in predictors)).alias(
            "predictors"
        ),
    )
