"""Annual recurring revenue (ARR) reports: movements, firm health and attribution to users.

Null or negative revenue is treated as zero throughout.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, max_by

from tallyhouse.functions.arithmetic import clamp_non_negative, zero_if_null, sum_where
from tallyhouse.functions.dates import month_end, month_start
from tallyhouse.functions.scoring import is_power_user
from tallyhouse.models import firm_usage, user_engagement
from tallyhouse.models.dimensions import END, START_DATE_COLUMN
from tallyhouse.models.usage import Usage
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import user_events
from tallyhouse.operators.periods import fill_months
from tallyhouse.operators.point_in_time import attach_month_end_versions
from tallyhouse.sources.scratch import materialize

MONTHS_PER_YEAR = 12


def arr_movements(dim_firm: DataFrame, run_date: date) -> DataFrame:
    """Return month-end ARR with each month's new, expansion, contraction and churned ARR.

    Only the deltas are aggregated; totals are their cumulative sums across months.
    """
    arr, prev_arr = col("arr"), col("previous")
    monthly_deltas = (
        dim_firm.filter(col(END) >= month_end(START_DATE_COLUMN))
        .withColumn("arr", clamp_non_negative("arr_in_thousands").cast("long"))
        .withColumn(
            "previous",
            lag(arr, 1, 0).over(
                Window.partitionBy("firm_id").orderBy(START_DATE_COLUMN)
            ),
        )
        .groupBy(month_start(START_DATE_COLUMN).alias("month"))
        .agg(
            (count_if(arr > 0) - count_if(prev_arr > 0)).alias("paying_firms"),
            F.sum(arr - prev_arr).alias("total_arr"),
            sum_where(prev_arr == 0, arr).alias("new_arr"),
            sum_where(prev_arr > 0, clamp_non_negative(arr - prev_arr)).alias(
                "expansion_arr"
            ),
            sum_where(arr > 0, clamp_non_negative(prev_arr - arr)).alias(
                "contraction_arr"
            ),
            sum_where(arr == 0, prev_arr).alias("lost_arr"),
        )
    )
    cumulative_window = Window.orderBy("month")
    return fill_months(monthly_deltas, run_date).withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("paying_firms", "total_arr")
        }
    )


def arr_by_health(
    current_firms: DataFrame, events: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate firms and ARR by each firm's health on its last active day of the current month."""
    latest_health = (
        firm_usage.firm_days(Usage.of(events, run_date, since=run_date.replace(day=1)))
        .groupBy("firm_id")
        .agg(max_by("firm_health_status", "date").alias("health"))
    )
    return (
        current_firms.join(latest_health, "firm_id", "left")
        .groupBy(coalesce("health", lit("No Usage")).alias("firm_health_status"))
        .agg(
            count("*").alias("firms"),
            F.sum(clamp_non_negative("arr_in_thousands")).alias("total_arr"),
        )
    )


def revenue_per_query() -> Column:
    """Return a firm's monthly revenue per query, in thousands."""
    return (
        clamp_non_negative("arr_in_thousands") / MONTHS_PER_YEAR / col("total_queries")
    )


def monthly_user_value(
    events: DataFrame, dim_firm: DataFrame, run_date: date
) -> DataFrame:
    """Return scored user-months with their attributed revenue as `value`, in thousands.

    One twelfth of a firm's month-end ARR is allocated evenly across its users' events that month.
    """
    usage = activity.summarize(
        user_events(events, run_date),
        "user_id",
        "firm_id",
        "month",
        activity.other_type(),
    )
    usage = materialize(usage, "firm-users")
    firms = activity.merge(usage, "firm_id", "month")
    firms = attach_month_end_versions(
        firms, dim_firm, "firm_id", ["arr_in_thousands"], run_date
    )
    rates = firms.select("firm_id", "month", revenue_per_query().alias("rate"))
    revenue = activity.merge(
        usage.join(rates, ["firm_id", "month"], "left"),
        "user_id",
        "month",
        "other_type",
        value=F.sum(col("total_queries") * col("rate")),
    )
    return user_engagement.score(
        revenue, "user_id", "month", value=zero_if_null(F.sum("value"))
    )


def user_value(events: DataFrame, dim_firm: DataFrame, run_date: date) -> DataFrame:
    """Return each user's attributed revenue to date and the portion from power user months."""
    return (
        monthly_user_value(events, dim_firm, run_date)
        .groupBy("user_id")
        .agg(
            count("*").alias("active_months"),
            count_if(is_power_user()).alias("power_months"),
            F.sum("value").alias("value_in_thousands"),
            sum_where(is_power_user(), "value").alias("power_value_in_thousands"),
        )
    )
