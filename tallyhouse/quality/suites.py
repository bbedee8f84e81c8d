"""Data quality check suites for the warehouse tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lead,
    least,
    row_number,
)

from tallyhouse.functions import labels
from tallyhouse.models import dashboard, firm_usage, user_engagement
from tallyhouse.models.dimensions import END, START_DATE_COLUMN, Dimension
from tallyhouse.operators.activity import FEATURE_COUNTS
from tallyhouse.operators.cleaning import VALID_SCORES
from tallyhouse.quality.checks import (
    Check,
    accepted_values,
    date_order,
    has_parent,
    in_range,
    non_negative,
    not_null,
    unique,
)

PERCENT_RANGE = (0, 100)

# Allowed deviation from 100, in percentage points, for the sum of the three rounded feature shares.
SHARE_TOLERANCE = 1


def dimension_checks(dimension: Dimension) -> list[Check]:
    """Return SCD Type 2 checks: unique keys, contiguous date ranges and one current row per ID."""
    version_window = Window.partitionBy(dimension.key).orderBy(START_DATE_COLUMN)
    current_count = count_if("is_current").over(Window.partitionBy(dimension.key))
    is_first_version = row_number().over(version_window) == 1
    days_to_next = datediff(lead(START_DATE_COLUMN).over(version_window), END)
    return [
        not_null(
            dimension.key, START_DATE_COLUMN, END, "is_current", dimension.version_key
        ),
        replace(unique(dimension.version_key), test_name="unique_key"),
        date_order(START_DATE_COLUMN, END),
        Check("one_current", "is_current", is_first_version & (current_count != 1)),
        Check("contiguous", END, days_to_next != 1),
    ]


def user_engagement_column_checks(run_date: date) -> list[Check]:
    required_columns = (
        "user_id",
        "firm_id",
        "month",
        "engagement_level",
        "usage_pattern",
        "quality_level",
        "power_user_tier",
        "tenure_band",
    )
    non_negative_columns = (
        "months_since_creation",
        "total_queries",
        "total_documents_processed",
        *FEATURE_COUNTS,
        "avg_documents_per_query",
    )
    score_columns = (*user_engagement.WEIGHT_COLUMNS, "power_user_score")
    is_current_month = col("month") == run_date.replace(day=1)
    return [
        *map(not_null, required_columns),
        *map(non_negative, non_negative_columns),
        in_range("unique_event_types", 1, len(FEATURE_COUNTS)),
        in_range("avg_feedback_score", *VALID_SCORES),
        in_range("active_days", 0, 31),
        *(in_range(column, *PERCENT_RANGE) for column in score_columns),
        accepted_values("engagement_level", labels.ENGAGEMENT_LEVEL.labels, "warn"),
        accepted_values("power_user_tier", labels.POWER_TIER.labels),
        accepted_values("tenure_band", labels.TENURE_BAND.labels),
        # Warn only: a user who changes role or firm legitimately has two rows in that month.
        replace(unique("user_id", where=is_current_month), severity="warn"),
    ]


def firm_usage_column_checks() -> list[Check]:
    required_columns = (
        *firm_usage.KEY,
        "firm_health_status",
        "firm_maturity_stage",
        "firm_size_category",
        "arr_tier",
        "firm_usage_pattern",
        "adoption_level",
    )
    non_negative_columns = (
        "firm_size",
        "arr_in_thousands",
        "days_since_firm_creation",
        "active_users",
        "unique_users",
        "total_queries",
        "total_documents_processed",
        *FEATURE_COUNTS,
        "avg_documents_per_query",
    )
    return [
        *map(not_null, required_columns),
        *map(non_negative, non_negative_columns),
        in_range("avg_feedback_score", *VALID_SCORES),
        in_range("daily_adoption_rate", *PERCENT_RANGE),
        accepted_values("firm_health_status", labels.FIRM_HEALTH.labels, "warn"),
        unique(*firm_usage.KEY),
    ]


def dashboard_column_checks() -> list[Check]:
    required_columns = ("date", "usage_volume_category")
    feedback_columns = (
        "overall_avg_feedback",
        "avg_user_feedback",
        "avg_firm_feedback",
    )
    percent_columns = (
        "avg_power_score",
        "avg_firm_adoption_rate",
        *dashboard.EVENT_SHARE_COLUMNS.values(),
        "power_users_rate",
        "high_value_users_rate",
    )
    covered_columns = {*required_columns, *feedback_columns, *percent_columns}
    return [
        *map(not_null, required_columns),
        unique("date"),
        *(in_range(column, *VALID_SCORES) for column in feedback_columns),
        *(in_range(column, *PERCENT_RANGE) for column in percent_columns),
        *(
            non_negative(column)
            for column in dashboard.COLUMNS
            if column not in covered_columns
        ),
    ]


def has_invalid_engagement_label() -> Column:
    scale = labels.ENGAGEMENT_LEVEL
    false_inactive = (col("engagement_level") == scale.otherwise) & (
        col("total_queries") > 0
    )
    return false_inactive | scale.contradicts(
        "engagement_level", "total_queries", "active_days"
    )


def has_invalid_pattern_label() -> Column:
    pattern = col("usage_pattern")
    return pattern.isin(*labels.FOCUS_LABELS) & (
        pattern != labels.usage_pattern(*FEATURE_COUNTS)
    )


def user_engagement_logic_checks(since: date) -> list[Check]:
    total = col("total_documents_processed")
    average = col("avg_documents_per_query")
    invalid_document_counts = (least(total, average) < 0) | (
        (total > 0) & (average == 0)
    )
    return _scope_checks_since(
        "month",
        since,
        Check("engagement_label", "engagement_level", has_invalid_engagement_label()),
        Check("pattern_label", "usage_pattern", has_invalid_pattern_label()),
        replace(non_negative("months_since_creation"), test_name="tenure"),
        # Warn only: a mid-month signup legitimately has a creation date after the month start.
        replace(date_order("user_created_date", "month"), severity="warn"),
        replace(
            in_range("avg_feedback_score", *VALID_SCORES), test_name="feedback_range"
        ),
        Check("document_counts", "total_documents_processed", invalid_document_counts),
    )


def firm_usage_logic_checks(since: date) -> list[Check]:
    invalid_health_label = labels.FIRM_HEALTH.contradicts(
        "firm_health_status", "avg_feedback_score", firm_usage.queries_per_user()
    )
    feature_query_total = sum(map(col, FEATURE_COUNTS))
    invalid_user_counts = ~col("active_users").between(0, col("unique_users"))
    return _scope_checks_since(
        "date",
        since,
        Check("health_label", "firm_health_status", invalid_health_label),
        Check(
            "type_totals", "total_queries", feature_query_total != col("total_queries")
        ),
        Check("user_counts", "active_users", invalid_user_counts),
    )


def dashboard_logic_checks(since: date) -> list[Check]:
    share_columns = ("assistant_percent", "vault_percent", "workflow_percent")
    exact_sum = sum(col(column).cast("decimal(18,2)") for column in share_columns)
    invalid = F.abs(exact_sum - 100) > SHARE_TOLERANCE
    return _scope_checks_since(
        "date", since, Check("share_sum", ",".join(share_columns), invalid)
    )


def user_engagement_foreign_key_checks(
    dim_user: DataFrame, dim_firm: DataFrame
) -> list[Check]:
    return [
        has_parent("user_id", dim_user, "user_id"),
        has_parent("firm_id", dim_firm, "firm_id"),
    ]


def audit_column_checks(df: DataFrame) -> list[Check]:
    """Return a not-null check for each audit column (prefixed with an underscore)."""
    return [not_null(column) for column in df.columns if column.startswith("_")]


def count_label_errors_by_month(labelled: DataFrame) -> DataFrame:
    """Count rows per month whose engagement or usage label is inconsistent with their metrics."""
    counts = labelled.groupBy("month").agg(
        count("*").alias("rows_checked"),
        count_if(has_invalid_engagement_label()).alias("engagement_errors"),
        count_if(has_invalid_pattern_label()).alias("pattern_errors"),
    )
    return counts.withColumn(
        "passed", col("engagement_errors") + col("pattern_errors") == 0
    )


def _scope_checks_since(date_column: str, since: date, *checks: Check) -> list[Check]:
    in_scope = col(date_column) >= since
    return [replace(check, scope=in_scope) for check in checks]
