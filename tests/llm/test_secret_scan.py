"""Tests for secret scanning. All keys, tokens and passwords are fake, random strings."""

import hashlib
import re
import string
from random import Random

from tallyhouse.llm import jobs, secret_scan
from tests.llm.corpora import (
    column,
    create_documents_df,
    prose,
    stored,
    add_conflicting_columns,
)

BASELINE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_key(length, seed):
    return "".join(Random(seed).choices(string.ascii_letters + string.digits, k=length))


def get_detected_secrets(spark, texts):
    spans_per_doc = column(
        secret_scan.scan_secrets(create_documents_df(spark, texts), []), "secrets"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_base_spans_match_regex_baseline_on_fuzzed_text(spark):
    fragments = (
        "token|Api_Key|ſecret|passwd|=|: |'|\"|AKIA|ABCDEF|0123456789abcdef|ab| |\n|😀"
    )
    texts = ["".join(Random(n).choices(fragments.split("|"), k=30)) for n in range(600)]
    spans_per_doc = column(
        secret_scan.scan_secrets(create_documents_df(spark, texts), []), "secrets"
    )
    for text, spans in zip(texts, spans_per_doc):
        assert [span[:3] for span in spans if span.base] == find_baseline_spans(text)
    assert {span.kind for spans in spans_per_doc for span in spans if span.base} == set(
        BASELINE_RULES
    )


def test_detects_random_strings_in_sensitive_contexts(spark):
    cases = [
        ("named", 'SECRET_ACCESS_KEY = "{}"', ""),
        ("named", "curl -H 'Authorization: Bearer {}' localhost", ""),
        ("named", "é the password is {}.", ""),
        ("named", "<signingKey>{}</signingKey>", ""),
        ("url", "postgres://admin:{}@db.example.org/main", ""),
        ("issued", "use {} for now", "ghp_"),
        ("pem", "-----BEGIN PRIVATE KEY-----\n{}\n-----END", ""),
    ]
    keys = [
        prefix + generate_random_key(36, n) for n, (_, _, prefix) in enumerate(cases)
    ]
    texts = [template.format(key) for (_, template, _), key in zip(cases, keys)]
    assert get_detected_secrets(spark, texts) == [
        [(kind, key)] for (kind, _, _), key in zip(cases, keys)
    ]


def test_detects_single_case_alphabetic_secrets(spark):
    cases = [
        ("named", "pwd={}", "qzvxkjwplmwkxjqv"),
        ("named", "pwd={}", "Qzvxkjwplmwkxjqv"),
        ("named", 'SECRET_KEY = "{}"', "QZVXKJWPLMWKXJQVBZFH"),
        ("url", "postgres://admin:{}@host", "qzvxkjwplmwk"),
    ]
    texts = [template.format(key) for _, template, key in cases]
    assert get_detected_secrets(spark, texts) == [
        [(kind, key)] for kind, _, key in cases
    ]


def test_dictionary_suppresses_common_words_but_not_duplicated_passwords(spark):
    leaks = ["pwd=qzvxkjwplmwkxjqv", "postgres://admin:bzfhjqxwkvzp@host"] * 30
    documents_df = create_documents_df(
        spark, [*leaks, "key = zwyczajowych", "w dniach zwyczajowych"]
    )
    scanned_df = secret_scan.scan_secrets(
        documents_df, secret_scan.find_common_identifiers(documents_df)
    )
    assert list(map(len, column(scanned_df, "secrets"))) == [1] * len(leaks) + [0, 0]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "auth = getDefaultAccessToken()",
        'SECRET_KEY = "YOUR_SECRET_KEY_HERE"',
        "private_key: /etc/ssl/private/server.key",
        "key = xxxxxxxxxxxxxxxxxxxxxxxx",
        "a key responsibility of the secret organisation",
        f"commit = {generate_random_key(36, 1)}",
    ]
    assert get_detected_secrets(spark, texts) == [[]] * len(texts)


def test_novelty_is_reduced_by_identifiers_and_context_but_not_exact_repeats():
    value = "qzvxkjwplm_wkxjqvbzfh"

    def score_novelty(prefix="", identifiers=()):
        scorer = secret_scan.NoveltyScorer(identifiers)
        return scorer.novelty(prefix + value, len(prefix), len(prefix + value))

    assert score_novelty() > 0.65 and score_novelty(f"old = {value}\n") > 0.65
    assert score_novelty("def qzvxkjwplm(wkxjqvbzfh):\n") < 0.5
    assert score_novelty(identifiers=value.split("_")) < 0.5


def test_common_identifiers_are_ranked_by_document_frequency(spark):
    texts = [
        "loadWidget widget_count",
        "saveWidget save",
        "Widget rare rare rare",
        None,
        "save",
    ]
    assert secret_scan.find_common_identifiers(
        create_documents_df(spark, texts), 3
    ) == ["Widget", "save", "count"]


def test_detects_secret_at_end_of_long_text(spark):
    key = generate_random_key(24, 2)
    assert get_detected_secrets(spark, [f"{prose(100_000, 1)} pwd={key}"]) == [
        [("named", key)]
    ]


def test_scans_edge_case_rows_and_preserves_columns(odd_documents, no_documents):
    documents_df = add_conflicting_columns(odd_documents, "secrets", "part", "count")
    scanned_df = secret_scan.scan_secrets(
        documents_df, secret_scan.find_common_identifiers(documents_df)
    )
    assert scanned_df.columns == documents_df.columns
    assert [row.secrets for row in scanned_df.collect()] == [[]] * 12
    assert secret_scan.scan_secrets(
        no_documents, secret_scan.find_common_identifiers(no_documents)
    ).isEmpty()


def test_job_hashes_base_spans(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in stored(corpus, "documents")}
    for row in jobs.secret_spans(spark, corpus).collect():
        spans = find_baseline_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        # Every assigned value in the corpus is a random token, so the compression check flags each one.
        assert re.subn(r",named:\d+:\d+", "", row.spans) == (
            serialized_spans,
            row.n_assign,
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_RULES
        ]
    assert not texts
