"""Filtering and validation rules for raw events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.columns import reusable
from tallyhouse.functions.dates import month_start, on_or_before
from tallyhouse.sources.feeds import DATE_PARTITION

# Event types for the product's features. Any other spelling is treated as a separate type.
FEATURES = ("ASSISTANT", "VAULT", "WORKFLOW")

# Lowest and highest valid feedback score.
VALID_SCORES = (1, 5)

# Events are expected to arrive within this many hours.
ALLOWED_DELAY_HOURS = 24

# Events have no ID, so rows that match on these columns are considered duplicates.
EVENT_KEY_COLUMNS = ("user_id", "firm_id", "event_type", "created")


@reusable
def valid_score() -> Column:
    """Return the feedback score, or null if it is out of range."""
    score = col("feedback_score")
    return when(score.between(*VALID_SCORES), score)


def has_invalid_score() -> Column:
    return col("feedback_score").isNotNull() & valid_score().isNull()


def has_missing_id() -> Column:
    return col("user_id").isNull() | col("firm_id").isNull()


def is_late_arrival() -> Column:
    allowed_delay = expr(f"INTERVAL {ALLOWED_DELAY_HOURS} HOURS")
    return col("received_at") > col("created") + allowed_delay


@reusable
def is_dated(
    through: date | None, since: date | None = None, column: str = "created"
) -> Column:
    """Check that the event date is non-null and between `since` and `through` (inclusive).

    A bound of None leaves that end of the range unbounded.
    """
    condition = col(column).isNotNull()
    if through:
        condition &= on_or_before(column, through)
    if since:
        condition &= col(column) >= lit(since)
    return condition


def clean_events(
    events: DataFrame,
    run_date: date | None,
    since: date | None = None,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Filter to events from `since` through `run_date` with no nulls in the `ids` columns.

    Adds `date` and `month` columns and sets invalid scores to null.
    """
    condition = is_dated(run_date, since)
    if DATE_PARTITION in events.columns:
        condition &= is_dated(run_date, since, DATE_PARTITION)
    for column in ids:
        condition &= col(column).isNotNull()
    event_date = col("created").cast("date")
    return events.filter(condition).withColumns(
        {
            "feedback_score": valid_score(),
            "date": event_date,
            "month": month_start(event_date),
        }
    )


def user_events(
    events: DataFrame, run_date: date | None, since: date | None = None
) -> DataFrame:
    """Return cleaned events for user metrics: `user_id` is required, `firm_id` may be null."""
    return clean_events(events, run_date, since, ["user_id"])


def firm_events(
    events: DataFrame, run_date: date | None, since: date | None = None
) -> DataFrame:
    """Return cleaned events for firm metrics: `firm_id` is required, `user_id` may be null."""
    return clean_events(events, run_date, since, ["firm_id"])


def clean_platform_events(
    events: DataFrame, run_date: date | None, since: date | None = None
) -> DataFrame:
    """Return cleaned events for platform metrics: both `user_id` and `firm_id` are required."""
    return clean_events(events, run_date, since, ["user_id", "firm_id"])
