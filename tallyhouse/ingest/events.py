"""Row-level validation and deduplication of the raw event feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.cleaning import (
    EVENT_KEY_COLUMNS,
    has_invalid_score,
    is_dated,
    valid_score,
)
from tallyhouse.sources.feeds import EVENTS
from tallyhouse.sources.runs import Run
from tallyhouse.sources.tables import Table


def validate(events_df: DataFrame, run_date: date) -> DataFrame:
    """Set invalid scores to null and add model eligibility flags and a validation failure reason.

    An event is excluded from a model only for a missing id or a missing or future date.
    """
    has_valid_date = is_dated(run_date)
    has_user = col("user_id").isNotNull()
    has_firm = col("firm_id").isNotNull()
    failure_reason = (
        when(col("created").isNull(), "no_date")
        .when(~has_valid_date, "future_date")
        .when(~has_user & ~has_firm, "no_ids")
        .when(~has_user, "no_user")
        .when(~has_firm, "no_firm")
    )
    return events_df.withColumns(
        {
            "feedback_score": valid_score(),
            "score_invalid": has_invalid_score(),
            "for_user_model": has_valid_date & has_user,
            "for_firm_model": has_valid_date & has_firm,
            "for_dashboard": has_valid_date & has_user & has_firm,
            "problem": failure_reason,
        }
    )


def store_validated(
    spark: SparkSession, input_dir: str, output_dir: str, run: Run
) -> tuple[Table, Table]:
    """Write events eligible for at least one model to the clean table and quarantine the rest."""
    EVENTS.verify(spark, input_dir)
    events_df = validate(
        EVENTS.read(spark, input_dir).select(*EVENTS.columns), run.run_date
    )
    is_eligible = col("for_user_model") | col("for_firm_model")
    clean_table = Table(spark, output_dir, "events_clean")
    quarantine_table = Table(spark, output_dir, "events_unusable")
    run_concurrently(
        spark,
        lambda: clean_table.replace(events_df.filter(is_eligible), run),
        lambda: quarantine_table.replace(events_df.filter(~is_eligible), run),
    )
    return clean_table, quarantine_table


def deduplicate(events_df: DataFrame) -> DataFrame:
    """Keep the earliest received record for each event and count its occurrences in `copies`.

    Ties are broken by highest document count, then highest score, with nulls last. Partial
    aggregation reduces even heavily duplicated keys before the shuffle.
    """
    arrival_priority = expr("TIMESTAMP_NTZ '1970-01-01'") - col("received_at")
    candidate = struct(arrival_priority, "num_docs", "feedback_score", "received_at")
    # Spark uses a sort-based aggregate here, which is much faster with a high-cardinality first key.
    group_keys = [
        "created",
        *(column for column in EVENT_KEY_COLUMNS if column != "created"),
    ]
    return (
        events_df.groupBy(*group_keys)
        .agg(F.max(candidate).alias("kept"), count("*").alias("copies"))
        .select(
            *EVENT_KEY_COLUMNS,
            "kept.num_docs",
            "kept.feedback_score",
            "kept.received_at",
            "copies"
        )
    )
