"""Tests for source mixing: hand-computed targets and proportional interleaving of sources."""

from collections import Counter

import pytest

from tallyhouse.llm import jobs, mixing, recipe, sql
from tests.comparison import assert_same_rows, values
from tests.feeds import create_df
from tests.llm.corpora import SCHEMA, prose, run_sql, add_conflicting_columns

# Number of ten-word documents per source, skewed toward the first source.
COUNTS = {"B": 600, "a": 100, "é": 20, None: 280}


@pytest.fixture(scope="module")
def documents(spark):
    sources = Counter(COUNTS).elements()
    return create_df(
        spark, SCHEMA, [(n, prose(10, n), source) for n, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mix(documents):
    return recipe.build_source_mix(documents.repartition(5))


def test_excess_from_capped_sources_is_redistributed_by_weight(mix):
    # 15,000 words weighted 3:1:2:3. Three sources are capped at 2x their size; the first gets the rest.
    targets = {"B": 7000, "a": 2000, "é": 400, None: 5600}
    report = mix.report().groupBy("source", "target").sum("taken").collect()
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert {row.source: row["sum(taken)"] for row in report} == targets


def test_documents_repeat_only_after_source_is_exhausted(mix):
    copy_counts = Counter(values(mix.report().filter("source = 'B'"), "copies"))
    assert copy_counts == {(1,): 500, (2,): 100}


def test_every_stream_prefix_has_target_proportions(spark, documents, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    weights_df = create_df(
        spark, "source string, weight double", [("B", 1.0), (None, 3.0), ("é", 0.0)]
    )
    stream = values(
        mixing.SourceMix(documents, weights_df, 0.3).stream(), "words_before", "source"
    )
    assert [offset for offset, _ in stream] == list(range(0, 3000, 10))
    source_counts = Counter()
    for count, (_, source) in enumerate(stream, 1):
        source_counts[source] += 1
        assert abs(source_counts["B"] - count / 4) <= 1 and set(source_counts) <= {
            "B",
            None,
        }


def test_sampling_is_independent_of_partitioning_and_row_order(documents, mix):
    reordered_mix = recipe.build_source_mix(documents.orderBy("text").coalesce(1))
    assert_same_rows(reordered_mix.report(), mix.report())


def test_reports_and_upsamples_edge_case_rows_preserving_columns(odd_documents):
    documents_df = add_conflicting_columns(odd_documents, "epoch", "before", "target")
    mix = recipe.build_source_mix(documents_df)
    report = mix.report().collect()
    assert sorted(row.size for row in report) == [0] * 4 + [1, 5] + [30] * 5 + [60_000]
    assert all(
        0 <= row.copies <= 2 and row.target <= 2 * row.source_size for row in report
    )
    assert mix.documents().columns == documents_df.columns
    assert (
        mix.stream().count()
        == mix.documents().count()
        == sum(row.copies for row in report)
    )
    assert mix.stream().columns.count("epoch") == 1


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, "", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = recipe.build_source_mix(create_df(spark, SCHEMA, rows))
    assert values(mix.report(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.documents().isEmpty()


def test_job_matches_sql_counts_and_approximates_targets(spark, corpus):
    report_df = jobs.source_mix(spark, corpus)
    expected = run_sql(sql.DOCUMENT_AND_SOURCE_SIZES, corpus)
    assert_same_rows(report_df.select(expected.column_names), expected)
    report_pdf = report_df.toPandas()
    source_stats = report_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * report_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()
