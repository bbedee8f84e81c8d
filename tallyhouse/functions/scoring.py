"""Power user score (0 to 100) based on monthly active days, document volume and feature breadth."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tallyhouse.functions.columns import ColumnOrName, as_column, reusable
from tallyhouse.functions.labels import POWER_TIER

# A component's weight increases by WEIGHT_STEP for each threshold its monthly metric reaches.
WEIGHT_STEP = 20
ACTIVE_DAY_THRESHOLDS = (2, 5, 10, 15, 20)
DOCUMENT_THRESHOLDS = (5, 10, 25, 50, 100)

# Weight by exact number of event types used. Any other count, including 4, has a weight of 0.
BREADTH_WEIGHTS = {1: 40, 2: 70, 3: 100}

# Percent of the score that comes from active days, document volume and feature breadth.
DAYS_SHARE = 40
DOCUMENTS_SHARE = 30
BREADTH_SHARE = 30

(POWER_SCORE,) = POWER_TIER.bounds["Power User"]


@reusable
def _stepped_weight(value: ColumnOrName, thresholds: tuple[int, ...]) -> Column:
    value = as_column(value)
    weight = when(value.isNull(), 0)
    for num_steps, threshold in enumerate(thresholds):
        weight = weight.when(value < threshold, num_steps * WEIGHT_STEP)
    return weight.otherwise(len(thresholds) * WEIGHT_STEP)


def active_days_weight(active_days: ColumnOrName) -> Column:
    return _stepped_weight(active_days, ACTIVE_DAY_THRESHOLDS)


def document_volume_weight(documents: ColumnOrName) -> Column:
    return _stepped_weight(documents, DOCUMENT_THRESHOLDS)


@reusable
def feature_breadth_weight(event_types: ColumnOrName) -> Column:
    type_count = as_column(event_types)
    matches = (
        when(type_count == count, weight) for count, weight in BREADTH_WEIGHTS.items()
    )
    return coalesce(*matches, lit(0))


@reusable
def power_score(
    days: ColumnOrName = "active_days_weight",
    documents: ColumnOrName = "document_volume_weight",
    breadth: ColumnOrName = "feature_breadth_weight",
) -> Column:
    """Return the components' weighted average, summed as integers to keep tier boundaries exact."""
    return (
        as_column(days) * DAYS_SHARE
        + as_column(documents) * DOCUMENTS_SHARE
        + as_column(breadth) * BREADTH_SHARE
    ) / 100


def is_power_user(score: ColumnOrName = "power_user_score") -> Column:
    return as_column(score) >= POWER_SCORE
