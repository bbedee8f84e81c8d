"""Expression helpers for operators that use only built-in Spark functions."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Each pass doubles the stride, so n elements take O(n log n) steps. Appending to an accumulator
    would copy it n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(passes, values, scan_step)


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal. Dicts become structs or maps."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def literal_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame that, unlike one from `createDataFrame`, needs no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
