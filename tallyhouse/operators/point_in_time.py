"""Point-in-time joins between facts and versioned (SCD Type 2) dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, octet_length

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.functions.dates import month_end, month_start
from tallyhouse.operators.periods import explode_months

# Maximum size of a broadcast lookup table, and a conservative size estimate per field.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
FIELD_BYTES = 16


def attach_versions(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    through: date,
    since: date | None = None,
    try_broadcast: bool = False,
    month: str | None = None,
) -> DataFrame:
    """Join the `attributes` as of each fact's `date`, with nulls where no version was valid.

    Fact dates must be between `since` and `through` (inclusive). Each version is exploded into the
    months of that range in which it is valid, and the join is on key and month. A fact therefore
    has at most 31 candidate versions regardless of history length, and a hot key is distributed
    across its months, which adaptive execution can split further.

    With `try_broadcast`, the lookup's size is estimated first and it is broadcast if small enough.
    The extra job pays off when the facts are raw events, because it avoids shuffling them.

    `month` names a column holding each fact's month. Facts already partitioned by the key and that
    column are not reshuffled.
    """
    ranges = versions.select(
        col(key).alias("_key"),
        greatest("effective_start_date", lit(since)).alias("_from"),
        least("effective_end_date", lit(through)).alias("_to"),
        *attributes,
    )
    lookup = explode_months(ranges, "_from", "_to", "_month")
    # Always hint the join strategy, since Spark's size estimate ignores the per-month explode.
    strategy = "broadcast" if try_broadcast and _is_broadcastable(lookup) else "merge"
    join_condition = (
        (col(key) == col("_key"))
        & ((col(month) if month else month_start("date")) == col("_month"))
        & col("date").between(col("_from"), col("_to"))
    )
    return facts.join(lookup.hint(strategy), join_condition, "left").drop(
        "_key", "_from", "_to", "_month"
    )


def attach_month_end_versions(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    through: date,
) -> DataFrame:
    """Join the `attributes` as of the end of each fact's `month`, or `through` if earlier."""
    month_end_facts = facts.withColumn("date", least(month_end("month"), lit(through)))
    return attach_versions(month_end_facts, versions, key, attributes, through).drop(
        "date"
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    string_sizes = (
        zero_if_null(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(FIELD_BYTES * len(rows.columns)))
    return rows.agg(zero_if_null(F.sum(row_bytes))).first()[0] <= BROADCAST_LIMIT_BYTES
