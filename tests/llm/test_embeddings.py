"""Tests that compare NN-descent with brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyhouse.llm import embeddings, jobs
from tests.comparison import values
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def compute_near_duplicate_mask(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("block_size", [8192, 200])
def test_links_and_connected_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 32))
    angles = np.arange(8)[:, None] * 0.25
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:60]
            + rng.normal(size=(60, 32)) * 0.3,  # Pairs near the threshold.
            base_vectors[100]
            + rng.normal(size=(120, 32)) * 0.05,  # Dense cluster exceeding a tile.
            base_vectors[100]
            + rng.normal(size=(70, 32)) * 0.3,  # Border points of that cluster.
            base_vectors[101]
            + rng.normal(size=(60, 32)) * 0.22,  # Partially connected cluster.
            np.tile(base_vectors[100], (300, 1)),
            np.cos(angles) * np.eye(32)[0]
            + np.sin(angles) * np.eye(32)[1],  # Transitive chain.
        ]
    )
    config = embeddings.NNDescentConfig(
        block_size=block_size, leaf_size=32, tile_size=64
    )
    result = embeddings.find_near_duplicates(
        create_embeddings_df(spark, vectors), config
    )

    adjacency = compute_near_duplicate_mask(vectors)
    component_ids = np.arange(len(vectors))
    for _ in range(20):
        component_ids = np.minimum(
            component_ids, np.where(adjacency, component_ids, len(vectors)).min(axis=1)
        )
    ids = range(len(vectors))
    assert values(result.vectors, "vec_id", "n_links", "component_id", "kept") == list(
        zip(ids, adjacency.sum(axis=1), component_ids, component_ids == ids)
    )
    assert result.recall == 1 and all(
        adjacency[a, b] and a < b for a, b, _ in result.links.collect()
    )


@pytest.mark.parametrize("block_size", [8192, 400])
def test_large_near_duplicate_cluster_is_counted_without_materializing_pairs(
    spark, block_size
):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [1 + rng.normal(size=(1000, 32)) * 0.05, rng.normal(size=(2000, 32))]
    )
    config = embeddings.NNDescentConfig(block_size=block_size)
    result = embeddings.find_near_duplicates(
        create_embeddings_df(spark, vectors), config
    )
    linked_df = result.vectors.filter("n_links > 0")
    assert values(linked_df, "n_links", "component_id") == [(999, 0)] * 1000
    assert result.links.isEmpty()


def test_audit_raises_on_low_recall(spark):
    vectors = 5 + np.random.default_rng(2).normal(size=(200, 64))
    low_recall_config = embeddings.NNDescentConfig(
        neighbours=1, trees=1, leaf_size=2, max_sweeps=1
    )
    with pytest.raises(RuntimeError, match="recall"):
        embeddings.find_near_duplicates(
            create_embeddings_df(spark, vectors), low_recall_config
        )


def test_audit_samples_until_enough_vectors_have_links(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 64))
    vectors[:3] = vectors[3:6] + rng.normal(size=(3, 64)) * 0.1
    nodes_df = create_embeddings_df(spark, vectors).selectExpr(
        "vec_id node", "vec_id core", "embedding vector"
    )
    ground_truth_df = embeddings._compute_ground_truth(
        nodes_df, embeddings.NNDescentConfig(audit_size=16)
    )
    assert values(ground_truth_df) == [(node, 1) for node in range(6)]
    assert (
        embeddings._compute_recall(
            ground_truth_df.select("node").filter("node % 3 = 0"), ground_truth_df
        )
        < 0.34
    )
    early_stop_df = embeddings._compute_ground_truth(
        nodes_df, embeddings.NNDescentConfig(audit_size=16, audit_linked=1)
    )
    assert 1 <= early_stop_df.count() < 6


def test_audited_recall_is_null_without_links(spark, tmp_path):
    create_embeddings_df(spark, np.eye(5)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = jobs.embedding_duplicates(spark, str(tmp_path))
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert values(result_df, "n_links", "audited_recall") == [(0, None)] * 5


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e200, 1e198]),
        (22, [1e-200, -0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    input_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "node", "vector", "kept"
    )
    result_df = embeddings.find_near_duplicates(input_df).vectors
    assert values(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.embedding_duplicates(spark, str(tmp_path))
    assert (
        result_df.columns[:4] == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
