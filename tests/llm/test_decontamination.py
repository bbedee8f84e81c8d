"""Tests for seed matching and local alignment on synthetic benchmark items and edited copies."""

from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import alignment, decontamination, jobs
from tests.comparison import values
from tests.feeds import create_df
from tests.llm.corpora import create_documents_df, prose, stored, words

ITEMS_SCHEMA = "item_id bigint, text string"


def best_score(item, passage):
    prev_row, max_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        prev_row, max_score = row, max(max_score, *row)
    return max_score


def test_alignment_matches_reference_smith_waterman():
    rng = Random(5)
    items, passages = (
        [rng.choices(range(-2, 3), k=rng.randint(1, max_length)) for _ in range(300)]
        for max_length in (25, 70)
    )
    alignments = alignment.align(
        *(pa.array(sequences, pa.list_(pa.int32())) for sequences in (items, passages))
    )
    for item, passage, score, start, end in zip(items, passages, *alignments):
        assert (
            score == best_score(item, passage) == best_score(item, passage[start:end])
        )
        assert not score or best_score(item, passage[start + 1 : end]) < score


def test_score_upper_bound_holds_and_is_low_for_scattered_matches():
    rng = Random(6)
    items, passages = (
        [rng.choices(range(-9, 9), k=rng.randint(0, max_length)) for _ in range(2000)]
        for max_length in (25, 70)
    )
    items.append([1, 2, 3, 4, 5])
    passages.append([1, 2, 3, 0, 0, 0, 4, 0, 0, 0, 5])
    arrays = (
        pa.array(sequences, pa.list_(pa.int32())) for sequences in (items, passages)
    )
    bounds = alignment.score_upper_bounds(*arrays)
    assert (bounds >= list(map(best_score, items, passages))).all() and bounds[-1] == 6


def test_flags_verbatim_and_edited_copies_but_not_fragments_or_shuffled_words(spark):
    item = words(40, 100)
    substituted = [word if i % 4 else "other" for i, word in enumerate(item, 1)]
    reworded = item[:9] + item[12:25] + ["so", "to", "speak"] + item[25:]
    passages = [
        " ".join(item),
        ", ".join(item).upper(),
        " ".join(substituted),
        " ".join(reworded),
        " ".join(item[:6]),
        " ".join(Random(1).sample(item, len(item))),
    ]
    texts = [
        f"{prose(50, n)} {passage} {prose(50, n + 10)}"
        for n, passage in enumerate(passages)
    ]
    texts.append(f"{prose(50_000, 7)} {passages[0]} {prose(25, 101)}")
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(1, passages[0]), (0, prose(25, 101))]
    )

    result_df = decontamination.flag_contamination(
        create_documents_df(spark, texts), benchmark_df
    )

    assert values(result_df) == [
        (0, True, 1, 1.0, 1, 50, 90),
        (1, True, 1, 1.0, 1, 50, 90),
        (2, True, 1, (2 * 30 - 9) / 80, 1, 50, 89),
        (3, True, 1, (2 * 37 - 6) / 80, 1, 50, 90),
        (4, False, 0, 0.0, None, None, None),
        (5, False, 0, 0.0, None, None, None),
        (6, True, 2, 1.0, 1, 50_000, 50_040),
    ]


def test_detects_edited_item_present_in_a_third_of_documents(spark):
    item = words(30, 100)
    edited = " ".join(word if i % 6 else "other" for i, word in enumerate(item))
    texts = [f"{prose(20, 200 + n)} {'' if n % 3 else edited}" for n in range(600)]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, texts), benchmark_df
    )
    assert values(clean_df, "doc_id") == [(n,) for n in range(600) if n % 3]


@pytest.mark.parametrize("copies", [1, 60, 1000])
def test_detects_item_with_every_fourth_word_replaced_regardless_of_copy_count(
    spark, copies
):
    items = [words(40, 100 + n) for n in range(8)]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        offset = item_id % 4
        similarity = (2 * 30 - (9 if offset in (0, 3) else 10)) / 80
        for copy_index in range(copies):
            # The first four items get identical edits in every copy; the rest vary per copy.
            replacement = "other" if item_id < 4 else f"other{copy_index}"
            edited = " ".join(
                replacement if i % 4 == offset else word for i, word in enumerate(item)
            )
            doc_id = len(texts)
            # Pad with numbers so a chance match in the surrounding text can't extend the alignment.
            passage = f"{doc_id} 0 {edited} 0 {doc_id}"
            texts.append(
                f"{prose(20, 1000 + doc_id)} {passage} {prose(20, 10_000 + doc_id)}"
            )
            expected.append((doc_id, item_id, similarity))
    clean_texts = [f"{prose(20, 200 + n)} {' '.join(items[0][1:4])}" for n in range(60)]
    documents_df = create_documents_df(spark, texts + clean_texts)
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )

    contaminated_df = decontamination.flag_contamination(
        documents_df, benchmark_df
    ).filter("contaminated")
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)

    assert values(contaminated_df, "doc_id", "item_id", "similarity") == expected
    assert values(clean_df, "doc_id") == [
        (len(texts) + n,) for n in range(len(clean_texts))
    ]


def test_edge_case_rows_are_flagged_by_their_own_text(spark, odd_documents):
    items = [
        (1, None),
        (2, ""),
        (3, "x y"),
        (None, prose(30, 1)),
        *[(4, prose(30, 3))] * 2,
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    result_df = decontamination.flag_contamination(odd_documents, benchmark_df)
    assert result_df.count() == odd_documents.count()
    assert values(result_df.filter("contaminated"), "doc_id", "n_items") == [
        (None, 1),
        (5, 1),
    ]
    clean_df = decontamination.drop_contaminated(odd_documents, benchmark_df)
    assert (
        clean_df.columns == odd_documents.columns
        and clean_df.count() == odd_documents.count() - 2
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "one two three")]), (["one two three"], [])]
)
def test_empty_corpus_or_benchmark_yields_no_contamination(spark, texts, items):
    result_df = decontamination.flag_contamination(
        create_documents_df(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert values(result_df, "contaminated") == [(False,)] * len(texts)


def test_job_flags_documents_containing_benchmark_items(spark, corpus):
    def normalize_text(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize_text(row["text"]) for row in stored(corpus, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in stored(corpus, "documents")
    }
    expected = sorted(
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    )
    contaminated_df = jobs.benchmark_contamination(spark, corpus).filter("contaminated")
    assert expected and values(contaminated_df, "doc_id") == expected
