"""Tests for sharding: exact shard sizes, lossless round trips and shuffle uniformity."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from tallyhouse.llm import jobs, sharding
from tests.comparison import get_physical_plan, values
from tests.llm.corpora import stored, add_conflicting_columns


def get_expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize(
    "rows, partitions, shards", [(1003, 13, 4), (5, 3, 24), (0, 2, 3)]
)
def test_assigns_each_row_a_unique_position_in_balanced_shards(
    spark, rows, partitions, shards
):
    sharded_df = sharding.shuffle_into_shards(
        spark.range(0, rows, 1, partitions), shards
    )
    actual = sharded_df.collect()
    assert sorted(
        (row.shard, row.slot) for row in actual
    ) == get_expected_shard_positions(rows, shards)
    assert sorted(row.id for row in actual) == list(range(rows))


def test_positions_are_deterministic_per_seed_and_stable_under_filters(spark):
    sharded_df, same_seed_df, other_seed_df = (
        sharding.shuffle_into_shards(spark.range(0, 500, 1, 6), 2, seed)
        for seed in (1, 1, 2)
    )
    assert values(sharded_df) == values(same_seed_df) != values(other_seed_df)
    filtered_df = sharded_df.filter("id % 7 = 0 AND shard = 1")
    assert values(filtered_df) == [
        row for row in values(sharded_df) if row[0] % 7 == 0 and row[1] == 1
    ]
    assert values(sharded_df, "shard", "slot") == get_expected_shard_positions(500, 2)


def test_output_position_is_independent_of_input_position(spark):
    sharded_pdf = sharding.shuffle_into_shards(
        spark.range(0, 20_000, 1, 5), 2
    ).toPandas()
    positions = sharded_pdf.shard * 10_000 + sharded_pdf.slot
    bin_counts, _, _ = np.histogram2d(sharded_pdf.id, positions, 20)
    # Chi-squared with 361 degrees of freedom, within four standard deviations.
    assert 253 < ((bin_counts - 50) ** 2 / 50).sum() < 469


@pytest.mark.parametrize("scale", [1, 10**10])
def test_communication_matrix_has_exact_totals_and_hypergeometric_moments(scale):
    sent = np.array([30, 0, 50, 20]) * scale
    received = np.array([40, 60, 0]) * scale
    rng = np.random.default_rng(0)
    samples = np.array(
        [sharding.sample_communication_matrix(sent, received, rng) for _ in range(2000)]
    )
    assert (samples.sum(axis=2) == sent).all() and (
        samples.sum(axis=1) == received
    ).all()
    variance = 50 * scale * 0.4 * 0.6 * 50 * scale / (100 * scale - 1)
    assert abs(samples[:, 2, 0].mean() - 20 * scale) < 4 * (variance / 2000) ** 0.5
    assert samples[:, 2, 0].var() == pytest.approx(variance, rel=0.12)


def test_edge_case_rows_pass_through_unchanged(odd_documents):
    sharded_df = sharding.shuffle_into_shards(
        add_conflicting_columns(odd_documents, "shard", "slot"), 5
    )
    assert sharded_df.columns == [*odd_documents.columns, "shard", "slot"]
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        odd_documents.collect()
    )
    assert values(sharded_df, "shard", "slot") == get_expected_shard_positions(
        odd_documents.count(), 5
    )


def test_written_files_are_in_slot_order(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(spark.range(0, 300, 1, 6), 2)
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 3 and slots == list(range(150))


def test_job_uses_one_shuffle_and_no_python_udfs(spark, corpus):
    assignments_df = jobs.shard_assignment(spark, corpus)
    plan_tree = get_physical_plan(assignments_df).split("\n\n")[0]
    assert plan_tree.count("- Exchange") == 1 and "Python" not in plan_tree
    texts = {row["doc_id"]: row["text"].encode() for row in stored(corpus, "documents")}
    assert values(
        assignments_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert values(assignments_df, "shard", "slot") == get_expected_shard_positions(
        len(texts), 24
    )


def test_job_computes_checksums_after_shuffle(spark, corpus, monkeypatch):
    original_shuffle = sharding.shuffle_into_shards

    def shuffle_and_truncate(df, num_shards):
        # Simulate data corruption by truncating each text to five characters.
        return original_shuffle(df, num_shards).withColumn(
            "text", substring("text", 1, 5)
        )

    monkeypatch.setattr(sharding, "shuffle_into_shards", shuffle_and_truncate)
    texts = {
        row["doc_id"]: row["text"][:5].encode() for row in stored(corpus, "documents")
    }
    assert values(
        jobs.shard_assignment(spark, corpus), "doc_id", "size", "text_crc32"
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
