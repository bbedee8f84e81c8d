"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_skewed_aggregate(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the same `keys` without sending a hot key to one task.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle.
    The aggregate does not, as it is already partitioned by the join keys. The rebalance hint adds
    the shuffle that enables the split.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)
