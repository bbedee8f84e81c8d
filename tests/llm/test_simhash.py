"""Tests for SimHash fingerprints and clusters against a brute-force, all-pairs reference."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import jobs, simhash
from tallyhouse.sources.scratch import Scratch
from tests.feeds import create_df
from tests.llm.corpora import make_edge_case_rows, stored


def fingerprint(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_cluster_ids(fingerprints, ids, max_distance):
    hashes = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    cluster_ids = np.array(ids)
    while (
        (updated_ids := np.where(adjacency, cluster_ids, cluster_ids.max()).min(axis=1))
        != cluster_ids
    ).any():
        cluster_ids = updated_ids
    return cluster_ids.tolist()


def generate_clustered_fingerprints():
    """Return random fingerprints, a dense near-duplicate cluster and chains with 2- to 5-bit steps."""
    rng = Random(3)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [
        flip_bits(values[0], rng.randint(1, 6), bit_width=24) for _ in range(500)
    ]
    for value in values[1:40]:
        for _ in range(8):
            values.append(value := flip_bits(value, rng.randint(2, 5)))
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize("distance, cell_size", [(3, 64), (5, 300), (0, 4096)])
def test_connected_components_match_brute_force(
    spark, session_setting, distance, cell_size
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    values = generate_clustered_fingerprints()
    df = create_df(spark, "fingerprint bigint", [(value,) for value in values])
    component_ids = dict(simhash.components(df, distance, cell_size).collect())
    assert [component_ids[value] for value in values] == compute_expected_cluster_ids(
        values, values, distance
    )


def test_cell_size_is_bounded_in_dense_clusters(spark):
    df = create_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in generate_clustered_fingerprints()],
    )
    with Scratch(spark, "test") as scratch:
        cell_sizes_df = (
            simhash._partition_into_cells(df, 3, 64, scratch).groupBy("cell").count()
        )
        assert cell_sizes_df.agg({"count": "max"}).first()[0] <= 64


def test_job_matches_brute_force(spark, corpus):
    documents = stored(corpus, "documents")
    ids = [row["doc_id"] for row in documents]
    fingerprints = [fingerprint(r["text"]) for r in documents]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        compute_expected_cluster_ids(fingerprints, ids, 3),
    )
    actual = sorted(map(tuple, jobs.simhash_duplicates(spark, corpus).collect()))
    assert actual == sorted(expected) and any(row[0] != row[2] for row in actual)


def test_fingerprints_edge_case_rows_and_clusters_blank_texts_together(odd_documents):
    actual = simhash.near_duplicates(odd_documents).collect()
    assert sorted(
        (str(row.doc_id), row.fingerprint % 2**64) for row in actual
    ) == sorted(
        (str(doc_id), fingerprint(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert all(
        row.component_id == (row.doc_id if row.fingerprint else 1) for row in actual
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, -6, 1, 4, 5, 5, 7, 2**62]


def test_empty_input_has_no_clusters(no_documents):
    assert simhash.near_duplicates(no_documents).collect() == []
