"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to reference fingerprints (pivots). By the
triangle inequality, the difference between two entries in the same column is a lower bound on the
distance between their fingerprints. A pair is pruned once any such bound exceeds the threshold, and
the exact Hamming distance is computed only for the remaining candidates.

The full table would not fit in one task, so it is partitioned into overlapping cells of bounded
size such that every pair within the threshold shares a cell; see `_partition_into_cells`.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    log2,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.corpus import document_key, pack_with_key, text_or_empty
from tallyhouse.llm.workers import ship_library, union_sets, rebatch_by_key
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.scratch import Scratch, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
PIVOTS = np.random.default_rng(0).integers(
    0, 1 << FINGERPRINT_BITS, 32, dtype=np.uint64
)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row.

    A fingerprint has the bits that are set in more than half of the XXH64 hashes of the text's word
    shingles, including repeats. A text shorter than `shingle_words` is a single shingle; a text
    with no words has fingerprint 0.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts are duplicates of each other. Duplicate input rows are preserved.
    """
    fingerprinted, representatives = _cluster_documents(
        documents, shingle_words, max_distance, cell_size
    )
    return join_skewed_aggregate(
        fingerprinted, representatives, ["fingerprint"]
    ).select("key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024,
) -> DataFrame:
    """Keep one row per `near_duplicates` component, choosing the smallest id (nulls last)."""
    _, representatives = _cluster_documents(
        documents, shingle_words, max_distance, cell_size
    )
    canonical = representatives.filter(col("leader.fingerprint") == col("fingerprint"))
    keys = canonical.select(struct("leader.doc_id", "leader.digest").alias("key"))
    return (
        pack_with_key(documents)
        .join(keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def components(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 1024
) -> DataFrame:
    """Given distinct `fingerprint`s, return `(fingerprint, component)` for each.

    `component` is the smallest fingerprint reachable in steps of at most `max_distance` bits.
    `cell_size` limits the rows per pivot distance table and does not affect the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    ship_library(fingerprints.sparkSession)
    with Scratch(fingerprints.sparkSession, "cells") as scratch:
        edges = (
            _partition_into_cells(fingerprints, max_distance, cell_size, scratch)
            .repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(partial(_link_cells, max_distance), "a long, b long")
        )
        assignments = connected_components(edges).toDF("fingerprint", "component")
    return fingerprints.join(assignments, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's component representative."""
    fingerprinted = materialize(
        _fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    sort_key = struct(isnull("key.doc_id").alias("no_id"), "key.*", "fingerprint")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    members = components(distinct, max_distance, cell_size)
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return fingerprinted, join_skewed_aggregate(
        members, representatives, ["component"]
    ).select("fingerprint", "leader")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    ship_library(documents.sparkSession)
    fingerprint = simhash_udf(text_or_empty().cast("binary"))
    return documents.select(
        document_key().alias("key"), fingerprint.alias("fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text`. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _partition_into_cells(
    fingerprints: DataFrame, distance: int, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Return `(cell, fingerprint)` rows such that every pair within `distance` shares a cell.

    All fingerprints start in one cell. An oversized cell is split once by each of `distance + 1`
    disjoint bit masks, since a pair within `distance` must match on at least one. The masks use
    only bits that vary within the cell, so every split shrinks even a huge near-duplicate cluster.
    """
    # Derive the initial cell from an empty mask: a literal would leave the joins with no join key.
    assignments = fingerprints.select(
        col("fingerprint").bitwiseAND(0).alias("cell"), "fingerprint"
    )
    finalized = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        # The first split uses enough bits for uniform data; later splits use all varying bits.
        mask_width = (
            lit(FINGERPRINT_BITS)
            if finalized
            else ceil(log2(col("size") / cell_size)) + 1
        )
        oversized_cells = scratch.store(
            assignments.groupBy("cell")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter((col("size") > cell_size) & (bit_count("varying") > distance))
            .select(
                "cell",
                _split_into_masks(col("varying"), distance + 1, mask_width).alias(
                    "masks"
                ),
            )
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.union, finalized, assignments)
        finalized.append(assignments.join(oversized_cells, "cell", "left_anti"))
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        assignments = scratch.store(
            assignments.join(oversized_cells, "cell")
            .withColumn("mask", explode("masks"))
            .select(xxhash64("cell", "mask", masked_bits).alias("cell"), "fingerprint")
        )


def _split_into_masks(bits: Column, num_masks: int, mask_width: Column) -> Column:
    """Distribute the set bits round-robin over `num_masks` masks of at most `mask_width` bits."""
    bit_values = transform(
        sequence(lit(0), lit(FINGERPRINT_BITS - 1)),
        lambda position: call_function(
            "shiftleft", lit(1).cast("long"), position
        ).bitwiseAND(bits),
    )
    selected_bits = F.slice(
        array_remove(bit_values, 0), 1, (mask_width * num_masks).cast("int")
    )
    return transform(
        sequence(lit(0), lit(num_masks - 1)),
        lambda mask_index: aggregate(
            F.filter(selected_bits, lambda _, index: index % num_masks == mask_index),
            lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _link_cells(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the near duplicates within each cell, at most one per fingerprint."""
    for batch in rebatch_by_key(batches, "cell"):
        vertices, vertex_indices = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(vertices))
        fingerprints = vertices[vertex_indices].view(np.uint64)
        for left, right in _find_close_pairs(
            batch["cell"].to_numpy(), fingerprints, distance
        ):
            union_sets(roots, vertex_indices[left], vertex_indices[right])
        has_parent = roots != np.arange(len(vertices))
        yield pa.record_batch(
            {"a": vertices[has_parent], "b": vertices[roots[has_parent]]}
        )


def _find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of same-cell pairs within `distance`, in chunks no larger than the row count.

    Rows are sorted by distance to the first pivot, so each row's candidates directly follow it.
    """
    pivot_table = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    order = np.lexsort((pivot_table[0], cells))
    pivot_table = pivot_table.take(order, axis=1)
    cells = cells[order]
    fingerprints = fingerprints[order]
    candidates = np.arange(len(fingerprints))
    for offset in range(1, len(fingerprints)):
        candidates = candidates[candidates + offset < len(fingerprints)]
        same_cell = cells[candidates + offset] == cells[candidates]
        candidates = candidates[
            same_cell
            & (
                pivot_table[0, candidates + offset] - pivot_table[0, candidates]
                <= distance
            )
        ]
        if not len(candidates):
            return
        left = candidates
        for pivot_distances in pivot_table[1:]:
            left = left[
                np.abs(pivot_distances[left + offset] - pivot_distances[left])
                <= distance
            ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= distance
        ]
        yield order[left], order[left + offset]
