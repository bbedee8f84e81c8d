"""Tests for the shared operator utilities and the CLI."""

import itertools
import operator
import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.expressions import prefix_scan
from tallyhouse.llm.letters import encode_texts
from tallyhouse.llm.workers import slice_by_size, rebatch_by_key
from tests.comparison import values
from tests.llm.corpora import create_documents_df

no_deadline_settings = settings(deadline=None, database=None)


@no_deadline_settings
@given(st.lists(st.text("aAbéÉ1漢 ,_\n😀\0")))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    for encoded in encode_texts(pa.array(texts, pa.string())):
        hashes, counts = encoded.words()
        assert counts.tolist() == [len(words) for words in expected[encoded.rows]]
        words = sum(expected[encoded.rows], [])
        assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@no_deadline_settings
@given(st.lists(st.integers(0, 15)))
def test_slice_by_size_covers_all_rows_within_size_limit(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), 10)]
    assert sum(chunks, []) == sizes and all(
        sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks
    )


@no_deadline_settings
@given(st.lists(st.lists(st.integers(0, 2))))
def test_rebatch_by_key_keeps_consecutive_equal_keys_together(batches):
    record_batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batches
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(record_batches, "key")
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(
        first[-1] != second[0] for first, second in itertools.pairwise(rebatched)
    )


def test_prefix_scan_computes_running_totals_for_any_array_length(spark):
    arrays = [list(range(length)) for length in range(20)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    totals = df.select(prefix_scan(col("numbers"), operator.add)).collect()
    assert [row[0] for row in totals] == [
        list(itertools.accumulate(array)) for array in arrays
    ]


def test_cli_runs_job_and_saves_output(spark, tmp_path):
    create_documents_df(spark, [None, "é"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["shard_assignment", "--input", str(tmp_path), "--save", f"{tmp_path}/result"])
    saved_rows = values(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "size", "text_crc32"
    )
    assert saved_rows == [(0, 8, 0), (1, 10, zlib.crc32("é".encode()))]
