"""Shuffle rows uniformly into exactly sized shards using a hypergeometric communication matrix.

Implements Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003).
First, the number of rows that each input partition sends to each receiver is sampled from its
distribution under a uniform permutation. Each partition then permutes its rows and splits them by
those counts, the rows are exchanged once, and each receiver permutes its rows locally. Every
permutation is equally likely, and no global sort is needed.

A receiver is a shard segment about the size of an input partition, so tasks stay small even with
a few large shards. Rows are processed only by built-in Spark functions; NumPy just samples the
counts.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import nested_literal, literal_dataframe
from tallyhouse.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, max_tasks: int = 2048
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, a contiguous zero-based row index within the shard.

    Shard sizes differ by at most one row, with extra rows going to the lowest-numbered shards.
    Assignment ignores column values, so nulls, ties and duplicate rows each get their own slot.
    The result is deterministic given the same `seed`, input rows, partitioning and row order.

    `max_tasks` caps both the sending partitions and the receiving segments, except that every shard
    has at least one segment. This bounds the size of the broadcast matrix: 32 MB by default.
    """
    if shards < 1 or max_tasks < 1:
        raise ValueError("shards and max_tasks must be positive")
    index_in_partition = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    # Materialize so each sender's rows and ranks stay stable across task retries and plan changes.
    permuted_rows = materialize(
        rows.drop("shard", "slot")
        .select(struct("*").alias("row"))
        .coalesce(max_tasks)
        .withColumn("lot", xxhash64(lit(seed), monotonically_increasing_id()))
        .sortWithinPartitions("lot")
        .select(
            "row",
            spark_partition_id().alias("sender"),
            index_in_partition.alias("rank"),
        ),
        "permuted",
    )
    sender_counts = dict(sorted(permuted_rows.groupBy("sender").count().collect()))
    segments_per_shard = max(
        1, min(math.ceil(len(sender_counts) / shards), max_tasks // shards)
    )
    sizes = np.array(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(sum(sender_counts.values()), shards)
        ]
    )
    matrix = sample_communication_matrix(
        list(sender_counts.values()), sizes.ravel(), np.random.default_rng(seed)
    )
    boundaries = literal_dataframe(
        rows.sparkSession,
        [
            {"sender": sender, "cuts": counts.cumsum().tolist()}
            for sender, counts in zip(sender_counts, matrix)
        ],
        "sender int, cuts array<long>",
    )
    segment_offsets = nested_literal(
        (sizes.cumsum(axis=1) - sizes).ravel().tolist(), "array<long>"
    )
    rows_with_boundaries = permuted_rows.join(
        broadcast(materialize(boundaries, "matrix")), "sender"
    )
    return (
        _with_segment(rows_with_boundaries, sizes.size)
        .repartitionById(sizes.size, "segment")
        .sortWithinPartitions(xxhash64("sender", "rank", lit(seed)), "sender", "rank")
        .select(
            "row.*",
            floor(col("segment") / segments_per_shard).cast("int").alias("shard"),
            (segment_offsets[col("segment")] + index_in_partition).alias("slot"),
        )
    )


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write Parquet to a new directory per shard. Reading its files by name yields slot order."""
    sharded_rows.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def sample_communication_matrix(
    sent: list[int], received: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a sender-by-receiver count matrix with row sums `sent` and column sums `received`."""
    capacity = np.array(received, np.int64)
    matrix = np.zeros((len(sent), len(capacity)), np.int64)
    for sender, count in enumerate(sent):
        matrix[sender] = _sample_hypergeometric(capacity, count, rng)
        capacity -= matrix[sender]
    return matrix


def _sample_hypergeometric(
    capacity: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `count` slots without replacement and return the number drawn from each receiver.

    NumPy's built-in sampler is limited to a population of one billion. This uses Bernoulli sampling
    to get a uniform subset of about the right size, then removes the surplus or fills the shortfall
    the same way. Each iteration reduces the error to roughly its square root.
    """
    sampled = np.zeros_like(capacity)
    while shortfall := count - int(sampled.sum()):
        population = capacity - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(
            population, abs(shortfall) / population.sum()
        )
    return sampled


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _with_segment(rows: DataFrame, num_segments: int) -> DataFrame:
    """Replace `cuts` with `segment`, the number of boundaries <= `rank`, using binary search."""
    segment = col("segment")
    rows = rows.withColumn("segment", lit(0))
    for bit in reversed(range(num_segments.bit_length())):
        candidate_segment = segment + (1 << bit)
        reaches_boundary = get("cuts", candidate_segment - 1) <= col("rank")
        rows = rows.withColumn(
            "segment", when(reaches_boundary, candidate_segment).otherwise(segment)
        )
    return rows.drop("cuts")
