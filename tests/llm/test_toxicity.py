"""Tests for the subword toxicity classifier. All insults and their misspellings are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jobs, recipe, toxicity
from tests.comparison import get_physical_plan
from tests.feeds import create_df
from tests.llm.corpora import (
    SCHEMA,
    column,
    create_documents_df,
    prose,
    stored,
    add_conflicting_columns,
    words,
)

INSULTS = ("blorfwit", "snargleface", "grumblenoodle")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def insulting(length, seed, insults=INSULTS):
    tokens, rng = words(length, seed), Random(seed)
    for _ in range(2 + length // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(prose if n % 4 else insulting)(10 + n % 150, n) for n in range(400)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]
    )
    return toxicity.train(create_documents_df(spark, texts), labels_df)


def test_classifies_unseen_texts_of_varying_length(spark, model):
    lengths = (3, 40, 700, 40_000)
    texts = [
        generate_text(length, 1000 + length)
        for generate_text in (prose, insulting)
        for length in lengths
    ]
    scores = column(toxicity.score(create_documents_df(spark, texts), model), "score")
    assert max(scores[:4]) < 0.3 and min(scores[4:]) > 0.7


def test_subword_embeddings_generalize_to_unseen_misspellings(spark, model):
    misspelled = ("BLORFWITZ", "snarglefaace", "grumblenooodle")
    texts = [insulting(60, 2000 + n, [word]) for n, word in enumerate(misspelled)]
    assert (
        min(column(toxicity.score(create_documents_df(spark, texts), model), "score"))
        > 0.7
    )


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    clean = prose(40_000, 1)
    toxic = " ".join(INSULTS * 300)
    scored_df = toxicity.score(
        create_documents_df(spark, [f"{toxic} {clean}", f"{clean} {toxic}"]), model
    )
    prefix_score, suffix_score = column(scored_df, "score")
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.7
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scores_edge_case_rows_and_preserves_columns(
    model, odd_documents, no_documents
):
    documents_df = add_conflicting_columns(odd_documents, "score")
    scored_rows = toxicity.score(documents_df, model).collect()
    assert len(scored_rows) == documents_df.count() and all(
        0 <= row.score < 0.3 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert (
        toxicity.drop_toxic(documents_df, model, 0.7).collect()
        == documents_df.collect()
    )
    assert toxicity.score(no_documents, model).collect() == []


@pytest.mark.parametrize(
    "labels, share",
    [([], 1 / 2), ([(0, 0), (1, 0), (1, None), (None, 1), (2, 7)], 1 / 4)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    documents_df = create_documents_df(spark, [prose(20, n) for n in range(3)])
    model = toxicity.train(documents_df, create_df(spark, LABELS_SCHEMA, labels))
    assert column(toxicity.score(documents_df, model), "score") == pytest.approx(
        [share] * 3, abs=0.01
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 3 == 1]
    rows = [(n, (prose if n % 2 else insulting)(20, n), "web") for n in ids]
    create_df(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in ids]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert len(recipe.train_toxicity_model(spark, str(tmp_path)).buckets) == 0


def test_accuracy_on_held_out_documents(spark, large_feeds):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in stored(large_feeds, "labels")
    }
    rows = jobs.toxicity_scores(spark, large_feeds).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    y_true, y_pred = np.array(
        [(labels_by_id[row.doc_id], row.predicted) for row in test_rows], bool
    ).T
    assert y_pred[y_true].mean() > 0.88 and y_true[y_pred].mean() > 0.95
