"""Markov chain forecasts based on users' observed month-to-month state transitions.

`user_months` always holds the scored rows of `user_engagement.user_months`, for complete months
only.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    last,
    lead,
    least,
    lit,
    when,
)

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.functions.labels import POWER_TIER
from tallyhouse.learning import propensity
from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import clean_platform_events
from tallyhouse.operators.periods import fill_months
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.reports.revenue import revenue_per_query
from tallyhouse.sources.scratch import materialize

# Monthly user states: no events, followed by the power tiers from highest to lowest.
STATES = ("absent", "power", "high", "medium", "low", "inactive")
POWER_STATE_INDEX = STATES.index("power")


def project_tier_mix(
    user_months: DataFrame, month_end: date, horizon: int = 12
) -> DataFrame:
    """Project the expected number of existing users in each state, up to `horizon` months ahead.

    Spark counts the transitions; the Markov chain itself is a 6x6 matrix on the driver.
    """
    current_counts = np.zeros(len(STATES))
    transition_counts = np.zeros((len(STATES), len(STATES)))
    state_pairs = (
        _build_state_history(user_months, month_end)
        .groupBy("state", "next_state")
        .count()
    )
    for state, next_state, user_count in state_pairs.collect():
        if next_state is None:
            current_counts[state] = user_count
        else:
            transition_counts[state, next_state] = user_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        {"months_ahead": step, "state": state, "expected_users": user_count}
        for step in range(horizon + 1)
        for state, user_count in zip(
            STATES, current_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    schema = "months_ahead int, state string, expected_users double"
    return user_months.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def compute_run_rates(
    events: DataFrame, current_firms: DataFrame, month_end: date
) -> DataFrame:
    """Allocate firm contract value to users by last month's usage: `monthly_value_in_thousands`."""
    month_events = clean_platform_events(
        events, month_end, since=month_end.replace(day=1)
    )
    usage = activity.summarize(month_events, "firm_id", "user_id")
    firm_rates = (
        activity.merge(usage, "firm_id")
        .join(current_firms, "firm_id")
        .select("firm_id", revenue_per_query().alias("rate"))
    )
    return (
        join_skewed_aggregate(usage, firm_rates, ["firm_id"])
        .groupBy("user_id")
        .agg(
            F.sum(col("total_queries") * col("rate")).alias(
                "monthly_value_in_thousands"
            )
        )
    )


def forecast_power_user_value(
    user_months: DataFrame,
    signups: DataFrame,
    run_rates: DataFrame,
    month_end: date,
    horizon: int = 12,
) -> DataFrame:
    """Forecast revenue over `horizon` months for each power user in the latest month.

    Each month, a power user churns with their predicted probability, and a former power user
    reactivates at the observed rate. A month as a power user earns the user's value in `run_rates`.
    Any other month earns that value scaled by the share of usage that former power users retain.
    """
    user_months = materialize(user_months, "user-months")
    reactivation_rate, usage_retention = _estimate_post_churn_rates(
        user_months, month_end
    )
    users = propensity.churn(user_months, signups, month_end.replace(day=1)).join(
        run_rates, "user_id", "left"
    )
    churn = col("probability")
    steady_state = reactivation_rate / (churn + reactivation_rate)
    transient_sum = sum(
        F.pow(1 - churn - reactivation_rate, step) for step in range(1, horizon + 1)
    )
    power_months = horizon * steady_state + (1 - steady_state) * transient_sum
    effective_months = power_months + usage_retention * (horizon - power_months)
    monthly_value = zero_if_null("monthly_value_in_thousands")
    return users.select(
        "user_id",
        monthly_value.alias("monthly_value_in_thousands"),
        churn.alias("churn_probability"),
        lit(horizon).alias("horizon_months"),
        power_months.alias("expected_power_months"),
        (monthly_value * effective_months).alias("forecast_value_in_thousands"),
    )


def _build_state_history(user_months: DataFrame, month_end: date) -> DataFrame:
    """Return `state` and `next_state` for every month since each user's first, filling gaps."""
    state = array_position(lit(list(POWER_TIER.labels)), col("power_user_tier"))
    active_months = user_months.select(
        "user_id", "month", "total_queries", state.alias("state")
    )
    next_state = lead("state").over(Window.partitionBy("user_id").orderBy("month"))
    return fill_months(active_months, month_end, ["user_id"]).withColumn(
        "next_state", next_state
    )


def _estimate_post_churn_rates(
    user_months: DataFrame, month_end: date
) -> tuple[float, float]:
    """Estimate former power users' monthly reactivation rate and the share of usage they retain."""
    is_power = col("state") == POWER_STATE_INDEX
    pre_churn_queries = last(
        when(is_power, col("total_queries")), ignorenulls=True
    ).over(Window.partitionBy("user_id").orderBy("month"))
    post_churn_months = (
        _build_state_history(user_months, month_end)
        .withColumn("queries_before", pre_churn_queries)
        .filter(~is_power & isnotnull("queries_before"))
    )
    reactivation_count, transition_count, usage_retention = post_churn_months.agg(
        count_if(col("next_state") == POWER_STATE_INDEX),
        count("next_state"),
        zero_if_null(
            avg(least(col("total_queries") / col("queries_before"), lit(1.0)))
        ),
    ).first()
    return reactivation_count / max(transition_count, 1), usage_retention
