"""Tests for license detection, comparing the inverted index with a brute-force scan."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs, licenses, sql
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.comparison import assert_same_rows, get_physical_plan
from tests.feeds import to_arrow_table
from tests.llm.corpora import (
    SCHEMA,
    column,
    create_documents_df,
    prose,
    run_sql,
    add_conflicting_columns,
)


def labels(spark, texts):
    notices_per_doc = column(
        licenses.scan_licenses(create_documents_df(spark, texts)), "notices"
    )
    return [[notice.label for notice in notices] for notices in notices_per_doc]


def test_each_template_matches_only_its_own_license(spark):
    wordings = [re.sub(r"[\[\]]", "", template.wording) for template in TEMPLATES]
    texts = [f"{prose(n, n)}\n{wording}." for n, wording in enumerate(wordings)]
    assert [set(detected) for detected in labels(spark, texts)] == [
        {template.label} for template in TEMPLATES
    ]


def test_fuzzy_match_requires_key_phrases(spark):
    edited = (
        "Redistribution and use in source and binary forms of this tool, with or without changes,"
        " are permitted provided that these conditions are met"
    )
    texts = [
        edited,
        edited.replace("are permitted", "are forbidden"),
        "by nc cc, MIT the under",
    ]
    (notice,), *other_notices = column(
        licenses.scan_licenses(create_documents_df(spark, texts)), "notices"
    )
    assert (notice.label, notice.base) == ("bsd", False) and 0.6 < notice.score < 1
    assert other_notices == [[], []]


def test_template_is_indexed_by_highest_idf_words():
    idf = {"under": 1.5, "the": 1.0, "mit": 2.0, "license": 5.0}
    assert set(licenses._build_inverted_index(TEMPLATES[:1], idf)[1]) == {
        "mit",
        "license",
    }
    with pytest.raises(ValueError, match="two words"):
        licenses._build_inverted_index(
            [LicenseTemplate("mit", "the [MIT] license")], idf
        )


def test_base_phrases_match_sql_on_fuzzed_text(spark, tmp_path):
    fragments = (
        "under the|MIT|license|Apache License|version|2|2.0|cc|by|CC BY|nc|ncé|-|\n|İ"
    )
    texts = [" ".join(Random(n).choices(fragments.split("|"), k=n)) for n in range(400)]
    texts += [None, "cc by nc " * 20_000, prose(50_000, 1) + " UNDER_THE_MIT_LICENSE"]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    pq.write_table(to_arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    expected = run_sql(sql.BASE_LICENSE_PHRASES, str(tmp_path))
    actual_df = jobs.license_notices(spark, str(tmp_path))
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_job_matches_sql_without_shuffle_or_python_udfs(spark, corpus):
    actual_df = jobs.license_notices(spark, corpus)
    expected = run_sql(sql.BASE_LICENSE_PHRASES, corpus)
    assert_same_rows(actual_df.select(expected.column_names), expected)
    assert not actual_df.filter(
        "labels = 'gpl-3' AND base_labels = '' AND score = 1"
    ).isEmpty()
    plan = get_physical_plan(actual_df)
    assert not re.search("Exchange|Python|from_json", plan)
    assert plan.count("regexp_extract_all") == 1


def test_scans_edge_case_rows_and_preserves_columns(odd_documents, no_documents):
    documents_df = add_conflicting_columns(odd_documents, "notices", "n_words")
    scanned_df = licenses.scan_licenses(documents_df)
    assert scanned_df.columns == documents_df.columns
    assert sorted((row.n_words, row.notices) for row in scanned_df.collect()) == [
        (count, []) for count in [0] * 4 + [1, 5] + [30] * 5 + [60_000]
    ]
    assert licenses.scan_licenses(no_documents).collect() == []
