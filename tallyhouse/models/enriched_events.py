"""Events enriched with point-in-time user and firm attributes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.models.dimensions import FIRM, START_DATE_COLUMN, USER
from tallyhouse.operators.cleaning import EVENT_KEY_COLUMNS, clean_events
from tallyhouse.operators.point_in_time import attach_versions


def build(
    events: DataFrame, dim_user: DataFrame, dim_firm: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per event through `run_date`. Attributes are null if no version was valid."""
    enriched = clean_events(events, run_date).select(*EVENT_KEY_COLUMNS, "date")
    for dimension, versions in ((USER, dim_user), (FIRM, dim_firm)):
        version_start_col = f"{dimension.entity}_version_start"
        enriched = attach_versions(
            enriched,
            versions.withColumn(version_start_col, col(START_DATE_COLUMN)),
            dimension.key,
            [*dimension.attributes, version_start_col],
            run_date,
            try_broadcast=True,
        )
    return enriched.drop("date")
