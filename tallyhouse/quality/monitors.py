"""Raw feed quality monitors and source-to-model event count reconciliation."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import clamp_non_negative, zero_if_null, percent
from tallyhouse.functions.dates import month_boundaries, month_start
from tallyhouse.functions.labels import alert_level
from tallyhouse.ingest.events import validate
from tallyhouse.models.dimensions import Dimension
from tallyhouse.operators import activity, cleaning


def summarize_feed_quality(events: DataFrame) -> DataFrame:
    """Return invalid record rates, duplicate counts and the alert level per received date.

    A day's duplicate count is its row count minus the number of events first received that day.
    """
    dated_events = events.withColumn("received_date", col("received_at").cast("date"))
    quality_counts = dated_events.groupBy("received_date").agg(
        count("*").alias("records"),
        count_if(cleaning.has_missing_id()).alias("null_ids"),
        count_if(cleaning.has_invalid_score()).alias("invalid_scores"),
        count_if(col("created").cast("date") > col("received_date")).alias("future"),
    )
    first_delivery_counts = (
        dated_events.groupBy(*cleaning.EVENT_KEY_COLUMNS)
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("records") - zero_if_null("originals")
    fallback_level = when(
        (col("future") > 0) | (duplicate_count > 0), "Info"
    ).otherwise("OK")
    level = coalesce(
        alert_level("records", "null_ids", "invalid_scores"), fallback_level
    )
    return quality_counts.join(first_delivery_counts, "received_date", "left").select(
        "received_date",
        "records",
        percent("null_ids", "records").alias("null_id_percent"),
        percent("invalid_scores", "records").alias("invalid_score_percent"),
        percent("future", "records").alias("future_percent"),
        duplicate_count.alias("duplicates"),
        level.alias("alert_level"),
    )


def count_snapshot_duplicates(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Count duplicate records and IDs with conflicting attributes per snapshot date."""
    payload = struct(*dimension.attributes.values())
    counts_by_id = (
        snapshots.dropna(subset="id")
        .groupBy("created", "id")
        .agg(
            count("*").alias("rows"),
            (F.min(payload) != F.max(payload)).alias("conflict"),
        )
    )
    return counts_by_id.groupBy("created").agg(
        F.sum("rows").alias("records"),
        count("*").alias("ids"),
        (F.sum("rows") - count("*")).alias("duplicate_records"),
        count_if("conflict").alias("conflicting_ids"),
    )


def find_orphan_keys(
    events: DataFrame, parent_feeds: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Return foreign key values in `events` missing from their parent feeds, including nulls."""
    join_keys = ["key_name", "key_value"]
    referenced_keys = (
        cleaning.clean_events(events, run_date)
        .unpivot("date", list(parent_feeds), *join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    parent_keys = (
        df.select(lit(name), "id").toDF(*join_keys) for name, df in parent_feeds.items()
    )
    return referenced_keys.join(
        reduce(DataFrame.union, parent_keys).distinct(), join_keys, "left_anti"
    )


def gaps(events: DataFrame, run_date: date) -> DataFrame:
    """Find gaps between active days, both platform-wide and per firm."""
    firm_months = activity.summarize(
        cleaning.clean_platform_events(events, run_date), "firm_id", "month"
    )
    monthly_masks = firm_months.groupingSets(
        [["firm_id", "month"], ["month"]], "firm_id", "month"
    ).agg(bit_or("day_mask").alias("day_mask"))
    # Repartition before exploding to shuffle one row per month instead of one per day.
    active_days = activity.explode_active_days(
        monthly_masks.repartition("firm_id")
    ).withColumn(
        "resumed", lead("date").over(Window.partitionBy("firm_id").orderBy("date"))
    )
    gap_days = datediff("resumed", "date") - 1
    return active_days.filter(gap_days > 0).select(
        when(isnull("firm_id"), "platform").otherwise("firm").alias("scope"),
        "firm_id",
        date_add("date", 1).alias("gap_start"),
        date_sub("resumed", 1).alias("gap_end"),
        gap_days.alias("empty_days"),
        clamp_non_negative(month_boundaries("date", "resumed") - 1).alias(
            "empty_months"
        ),
    )


def reconcile(
    events: DataFrame,
    user_engagement: DataFrame,
    firm_usage: DataFrame,
    dashboard: DataFrame,
    run_date: date,
) -> DataFrame:
    """Reconcile monthly raw event counts, by exclusion reason, with the three models' totals."""
    exclusion_reason = col("problem")
    raw_counts = (
        validate(events, run_date)
        .groupBy(month_start(col("created").cast("date")).alias("month"))
        .agg(
            count("*").alias("raw_events"),
            count_if(exclusion_reason.isin("no_date", "future_date")).alias(
                "untimely_events"
            ),
            count_if(exclusion_reason == "no_user").alias("no_user_events"),
            count_if(exclusion_reason == "no_firm").alias("no_firm_events"),
            count_if(exclusion_reason == "no_ids").alias("no_id_events"),
        )
    )
    month = month_start("date").alias("month")
    model_counts = (
        user_engagement.select(
            "month", col("total_queries").alias("user_model_events")
        ),
        firm_usage.select(month, col("total_queries").alias("firm_model_events")),
        dashboard.select(month, col("total_events").alias("dashboard_events")),
    )
    counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        model_counts,
        raw_counts,
    )
    monthly_totals = counts.groupBy("month").agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in counts.columns
            if name != "month"
        )
    )
    usable_count = col("raw_events") - col("untimely_events") - col("no_id_events")
    no_user_count = col("no_user_events")
    no_firm_count = col("no_firm_events")
    return monthly_totals.withColumn(
        "reconciled",
        (col("user_model_events") == usable_count - no_user_count)
        & (col("firm_model_events") == usable_count - no_firm_count)
        & (col("dashboard_events") == usable_count - no_user_count - no_firm_count),
    )
