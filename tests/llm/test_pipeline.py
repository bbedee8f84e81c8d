"""Pipeline tests on a synthetic corpus with toxic text, duplicates and benchmark contamination."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import values
from tests.feeds import to_arrow_table
from tests.llm.corpora import SCHEMA, prose, add_conflicting_columns
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.llm.test_sharding import get_expected_shard_positions
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting

CLEAN, TOXIC = range(200), range(200, 260)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    benchmark_item = prose(30, 9999)
    texts = [prose(80, 100 + n) for n in CLEAN] + [
        insulting(80, 100 + n) for n in TOXIC
    ]
    texts += [
        texts[0],
        texts[1].upper(),
        texts[2].replace(" ", "\n"),
        f"{prose(50, 999)} {benchmark_item}",
    ]
    tables = {
        "documents": to_arrow_table(
            SCHEMA, [(n, text, "abcaca"[n % 6]) for n, text in enumerate(texts)]
        ),
        "labels": to_arrow_table(
            LABELS_SCHEMA, [(n, int(n in TOXIC)) for n in range(250)]
        ),
        "benchmark": to_arrow_table(ITEMS_SCHEMA, [(1, benchmark_item)]),
    }
    input_dir = tmp_path_factory.mktemp("planted")
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def test_shards_contain_only_clean_documents(spark, planted, tmp_path):
    corpus_pipeline.main([planted, f"{tmp_path}/shards"])
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    copy_counts = Counter(values(shards_df, "doc_id", "text"))
    assert set(copy_counts) == {(n, prose(80, 100 + n)) for n in CLEAN}
    assert set(copy_counts.values()) == {1, 2}
    assert values(shards_df, "shard", "slot") == get_expected_shard_positions(300, 24)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, planted, odd_documents, name, stage
):
    documents_df = add_conflicting_columns(
        odd_documents, "score", "fingerprint", "item_id", "copies"
    )
    added_columns = ["shard", "slot"] if name == "sharding" else []
    result_df = stage(spark, documents_df, planted)
    assert result_df.columns == documents_df.columns + added_columns
    output_rows = set(result_df.drop(*added_columns).collect())
    assert output_rows and output_rows <= set(documents_df.collect())
    empty_result_df = stage(spark, documents_df.limit(0), planted)
    assert (
        empty_result_df.columns == result_df.columns and empty_result_df.collect() == []
    )
