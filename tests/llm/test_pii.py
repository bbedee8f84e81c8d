"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.pii import boosting, detection
from tallyhouse.llm.pii.examples import generate_annotated_sentences
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    column,
    create_documents_df,
    stored,
    add_conflicting_columns,
)


def passes_luhn(digits):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


BASELINE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return detection.train(generate_annotated_sentences(spark))


def test_base_spans_match_regex_baseline_on_fuzzed_text(spark, detector):
    fragments = "a|b.c|@|x@y.z|.|.|+|+1| |-|(|)|0|007|25|255|256|1.2.3|4111111111111111|5555|😀|é|\n|_"
    texts = [
        "".join(Random(n).choices(fragments.split("|"), k=40)) for n in range(1500)
    ]
    spans_per_doc = column(
        detection.find_pii(create_documents_df(spark, texts), detector), "spans"
    )
    for text, spans in zip(texts, spans_per_doc):
        assert sorted(span[:3] for span in spans if span.base) == sorted(
            find_baseline_spans(text)
        ), text
    assert {span.kind for spans in spans_per_doc for span in spans if span.base} == set(
        BASELINE_RULES
    )


def test_context_and_checksums_disambiguate_pii(spark, detector):
    redactions = {
        "😀 Write to ann@example.org or +1 (202) 555-0143.": "😀 Write to [EMAIL] or [PHONE].",
        "Please call me on 2025550143 today": "Please call me on [PHONE] today",
        "My SSN is 219-09-9999.": "My SSN is [SSN].",
        "Dear Jane Roe, you were born on 12/03/1984.": "Dear [NAME], you were born on [BIRTHDATE].",
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to [IBAN] now",
        "ann [at] example [dot] org lives at 12 Elm Street": "[EMAIL] lives at [ADDRESS]",
        "Amex 3782 822463 10005": "Amex [CARD]",
        "seen 10.0.0.173 4111111111111111 here": "seen [IP] [CARD] here",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "It was published 12/03/1984 in New York",
        "the number 4111111111111112 and 999.1.1.1",
        "at 12:30:45 we met",
    ]
    redacted_df = detection.redact(
        create_documents_df(spark, [*redactions, *non_pii_texts]), detector
    )
    assert column(redacted_df, "text") == [*redactions.values(), *non_pii_texts]


def test_accuracy_and_calibration_on_unseen_sentences(spark, detector):
    test_df = generate_annotated_sentences(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detection.find_pii(test_df, detector).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.truth}
    predicted = {
        (n, *span[:3]): span.probability
        for n, row in enumerate(rows)
        for span in row.spans
    }
    true_positives = len(expected & predicted.keys())
    assert (
        true_positives / len(expected) > 0.9 and true_positives / len(predicted) > 0.9
    )
    assert sum(predicted.values()) == pytest.approx(true_positives, rel=0.05)


def test_spark_tree_inference_matches_numpy(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3))
    labels = (features[:, 0] > 4) ^ (features[:, 2] > 2)
    model = boosting.fit(features, labels, trees=15, depth=3)
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, features array<int>"
    )
    probabilities = column(
        features_df.withColumn("p", model.probability(col("features"))), "p"
    )
    assert probabilities == pytest.approx(boosting.sigmoid(model.margins(features)))
    assert ((np.array(probabilities) > 0.5) == labels).all()


def test_redacts_long_texts_and_many_spans_without_truncation(spark, detector):
    prefixes = ["7" * 300_000, "1 " * 150_000, "a." * 150_000, "a@b" + ".c" * 100_000]
    texts = [f"{prefix}; x@y.zz" for prefix in prefixes] + ["é x@y.zz" * 10_000]
    redacted = column(
        detection.redact(create_documents_df(spark, texts), detector), "text"
    )
    assert all(text.endswith("; [EMAIL]") for text in redacted[:-1])
    assert redacted[-1] == "é [EMAIL]" * 10_000


def test_edge_case_rows_pass_through_unchanged(detector, odd_documents, no_documents):
    documents_df = add_conflicting_columns(odd_documents, "spans", "span")
    assert detection.redact(documents_df, detector).collect() == documents_df.collect()
    assert [
        row.spans for row in detection.find_pii(documents_df, detector).collect()
    ] == [[]] * 12
    assert detection.find_pii(no_documents, detector).collect() == []


def test_training_rejects_empty_dataset(spark):
    with pytest.raises(ValueError, match="too few examples"):
        detection.train(generate_annotated_sentences(spark, 0))


def test_job_hashes_base_spans_without_shuffle_or_python_udfs(spark, corpus):
    report_df = jobs.personal_data_spans(spark, corpus)
    assert not re.search("Exchange|Python|from_json", get_physical_plan(report_df))
    texts = {row["doc_id"]: row["text"] for row in stored(corpus, "documents")}
    for row in report_df.collect():
        text = texts.pop(row.doc_id)
        spans = find_baseline_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", text)
    assert not texts
