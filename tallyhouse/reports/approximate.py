"""Approximate metrics from bounded-size sketches, for dashboards that trade accuracy for speed."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.cleaning import ALLOWED_DELAY_HOURS, clean_platform_events

# A HyperLogLog (HLL) sketch with 2^14 registers takes 16 KB and has a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_sketches(events: DataFrame, run_date: date) -> DataFrame:
    """Return the exact event count and mergeable HLL sketches of users and firms for each day."""
    return (
        clean_platform_events(events, run_date)
        .groupBy("date")
        .agg(
            count("*").alias("total_events"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            hll_sketch_agg("firm_id", SKETCH_BITS).alias("firms"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and firms per day, per month and overall from daily sketches."""
    grain = (
        when(isnotnull("date"), "day")
        .when(isnotnull("month"), "month")
        .otherwise("all")
    )
    return (
        sketches.withColumns({"month": month_start("date"), "day": col("date")})
        .rollup("month", "date")
        .agg(
            F.min("day").alias("first_day"),
            F.sum("total_events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("firms")).alias("approx_firms"),
        )
        .select(
            grain.alias("grain"),
            coalesce("date", "month", "first_day").alias("period_start"),
            "total_events",
            "approx_users",
            "approx_firms",
        )
    )


def usage_percentiles(user_months: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of queries, active days and documents per user."""
    metrics = create_map(
        *(lit("queries"), col("total_queries")),
        *(lit("active_days"), col("active_days")),
        *(lit("documents"), zero_if_null("total_documents_processed")),
    )
    return (
        user_months.select("month", explode(metrics).alias("metric", "value"))
        .groupBy("month", "metric")
        .agg(
            count("*").alias("users"),
            F.max("value").alias("max_value"),
            *_quantiles("value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Return late event counts and arrival lag percentiles (whole seconds) per received date."""
    lag = (col("received_at") - col("created")).cast("long")
    return (
        events.filter(col("created") <= col("received_at"))
        .select(
            col("received_at").cast("date").alias("received_date"), lag.alias("lag")
        )
        .groupBy("received_date")
        .agg(
            count("*").alias("events"),
            count_if(col("lag") > ALLOWED_DELAY_HOURS * 3600).alias("late_events"),
            *_quantiles(
                "lag", {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
            ),
        )
    )


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return aliased quantile aggregates that share one sketch, so they are mutually consistent."""
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
