"""Mergeable event summaries, the first step of nearly every job.

All measures are fixed-width and merge exactly, so map-side aggregation reduces the events before
any shuffle and a high-volume user or firm causes no skew. Exact distinct counts are computed by
aggregating at a finer grain and counting rows during the rollup. Catalyst prunes the measures
that a job does not use.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    date_add,
    datediff,
    explode,
    expr,
    length,
    lit,
    sequence,
    shiftleft,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, reusable
from tallyhouse.functions.dates import day_bit
from tallyhouse.operators.cleaning import FEATURES
from tallyhouse.sources.pieces import CHUNK_BYTES

FEATURE_COUNTS = tuple(f"{feature.lower()}_queries" for feature in FEATURES)

# Metadata key that `mark_clustered_by_day` sets on the `date` column.
BY_DAY = "lies_by_day"

# Additive measures, as SQL aggregates over cleaned events.
ADDITIVE_MEASURES = {
    "total_queries": "count(*)",
    "total_documents_processed": "sum(num_docs)",
    "queries_with_documents": "count(num_docs)",
    "score_sum": "sum(feedback_score)",
    "rated_queries": "count(feedback_score)",
    "high_ratings": "count_if(feedback_score >= 4)",
    "low_ratings": "count_if(feedback_score <= 2)",
    **{
        column: f"count_if(event_type = '{feature}')"
        for column, feature in zip(FEATURE_COUNTS, FEATURES)
    },
}

# A single event's contribution to each additive measure.
CONTRIBUTIONS = {
    "total_queries": "1Y",
    "total_documents_processed": "num_docs",
    "queries_with_documents": "if(num_docs IS NULL, 0Y, 1Y)",
    "score_sum": "feedback_score",
    "rated_queries": "if(feedback_score IS NULL, 0Y, 1Y)",
    "high_ratings": "if(feedback_score >= 4, 1Y, 0Y)",
    "low_ratings": "if(feedback_score <= 2, 1Y, 0Y)",
    **{
        column: f"if(event_type = '{feature}', 1Y, 0Y)"
        for column, feature in zip(FEATURE_COUNTS, FEATURES)
    },
}


def mark_clustered_by_day(events: DataFrame) -> DataFrame:
    """Mark events as clustered by day so that `summarize` can skip the shuffle."""
    return events.withMetadata("date", {BY_DAY: True})


def summarize(events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate cleaned events by `keys`.

    `day_mask` has a bit set for each day of the month with an event. It is only meaningful if the
    keys include the month or the date.

    Events marked by `mark_clustered_by_day` are aggregated in chunks within each partition if all
    keys are column names and include `date`. This can produce several partial summaries per key,
    which `merge` combines.
    """
    is_daily = all(isinstance(key, str) for key in keys) and "date" in keys
    if is_daily and BY_DAY in events.schema["date"].metadata:
        return _summarize_without_shuffle(events, *keys)
    return events.groupBy(*keys).agg(*_event_aggregates())


def _summarize_without_shuffle(events: DataFrame, *keys: str) -> DataFrame:
    measures = list(ADDITIVE_MEASURES)
    max_buffer_bytes = CHUNK_BYTES
    # Sorting rows with equal measures together greatly improves compression in later shuffles.
    sort_cols = sorted(
        measures, key=lambda col: ADDITIVE_MEASURES[col].startswith("sum")
    )
    sort_order = [(col, "ascending") for col in ("date", *sort_cols)]

    # Nested functions are serialized by value, so executors do not need to import the package.
    def aggregate_chunk(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(list(keys), use_threads=False)
        sums = groups.aggregate([(col, "sum") for col in measures])
        sums = sums.select([*keys, *(f"{col}_sum" for col in measures)])
        sums = sums.rename_columns([*keys, *measures]).combine_chunks()
        return sums.sort_by(sort_order).to_batches(max(map(len, buffer)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from aggregate_chunk(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from aggregate_chunk(buffer)

    schema = ", ".join(
        [events.select(*keys).schema.toDDL(), *(f"{col} long" for col in measures)]
    )
    projected_df = events.selectExpr(
        *keys, *(f"{CONTRIBUTIONS[col]} AS {col}" for col in measures)
    )
    return projected_df.mapInArrow(aggregate_partition, schema).withColumn(
        "day_mask", day_bit("date")
    )


def merge(summaries: DataFrame, *keys: ColumnOrName, **aggregates: Column) -> DataFrame:
    """Roll up summaries to the coarser grain `keys`, adding any named `aggregates`."""
    extra_aggregates = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return summaries.groupBy(*keys).agg(*_summary_aggregates(), *extra_aggregates)


@reusable
def other_type() -> Column:
    """Return a grouping key: the event type, or null for types with their own count column."""
    event_type = F.col("event_type")
    return when(~event_type.isin(*FEATURES), event_type).alias("other_type")


@reusable
def features_used() -> Column:
    """Count the distinct product features used in a summary."""
    return sum((F.col(count_col) > 0).cast("int") for count_col in FEATURE_COUNTS)


def active_days() -> Column:
    return bit_count("day_mask").cast("long")


@reusable
def first_active_date() -> Column:
    """Return the date of the lowest set bit in a monthly summary's `day_mask`."""
    mask = F.col("day_mask")
    return _date_of_highest_bit(mask.bitwiseAND(-mask))


@reusable
def last_active_date() -> Column:
    return _date_of_highest_bit(F.col("day_mask"))


def active_within(first: ColumnOrName, days: int) -> Column:
    """Check a monthly summary for activity in the `days` days (at most 32) starting at `first`."""
    last_bit = datediff(first, "month") + (days - 1)
    padded_mask = shiftleft(F.col("day_mask").cast("long"), days - 1)
    window_bits = call_function("shiftright", padded_mask, last_bit).bitwiseAND(
        (1 << days) - 1
    )
    return last_bit.between(0, 30 + days) & (window_bits != 0)


def average_feedback() -> Column:
    return try_divide("score_sum", "rated_queries")


def explode_active_days(monthly_df: DataFrame) -> DataFrame:
    """Explode `month` and `day_mask` into one row per active `date`."""
    return (
        monthly_df.withColumn("_offset", explode(sequence(lit(0), lit(30))))
        .filter(bit_get("day_mask", "_offset") == 1)
        .withColumn("date", date_add("month", "_offset"))
        .drop("_offset", "day_mask")
    )


@reusable
def _event_aggregates() -> tuple[Column, ...]:
    totals = (
        expr(f"{measure} AS {name}") for name, measure in ADDITIVE_MEASURES.items()
    )
    return (*totals, bit_or(day_bit("date")).alias("day_mask"))


@reusable
def _summary_aggregates() -> tuple[Column, ...]:
    totals = (expr(f"sum({name}) AS {name}") for name in ADDITIVE_MEASURES)
    return (*totals, bit_or("day_mask").alias("day_mask"))


def _date_of_highest_bit(mask: Column) -> Column:
    return date_add("month", length(F.bin(mask)) - 1)
