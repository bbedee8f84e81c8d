"""Licence notice detection using a positional inverted index of rare words.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
Each template is then indexed by the two rarest words of its first key phrase (the anchor), along
with their offsets. The second pass looks up those words in each document. Every posting implies a
start position for its template's anchor. Where both postings of a template agree, its key phrases
are verified and the match is scored by the fraction of template words found nearby.

Both passes use only built-in Spark functions. The index is a literal whose size depends only on the
templates, so the second pass needs no shuffle, and even a notice that appears in a third of all
documents does not create a hot key.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    lower,
    map_keys,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.expressions import bind, nested_literal
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_ENTRY_SCHEMA = (
    "struct<label string, base boolean, lead int, length int, anchor array<string>,"
    " phrases array<string>, weights map<string, double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack_words: int = 8,
) -> DataFrame:
    """Add `n_words` and `notices`, an array of `(word, label, base, score)` in text order.

    `word` is the zero-based position of the template's first key phrase. All other key phrases must
    occur within the template's span, padded by `slack_words` on each side. `score` is the
    IDF-weighted fraction of template words found in that window and must be at least `min_score`.

    Overlapping notices are all returned, in template order when they start at the same position.
    Null or empty text has no words and no notices. Only the text is read, so null ids and duplicate
    rows are scanned like any other row.
    """
    entries, postings = _build_inverted_index(
        templates, _compute_idf(documents, templates)
    )

    def find_notices(words: Column) -> Column:
        def verify(candidate: Column) -> Column:
            entry = nested_literal(entries, f"array<{_INDEX_ENTRY_SCHEMA}>")[
                candidate % len(entries)
            ]
            start = floor(candidate / len(entries)).cast("int")
            return _verify_candidate(words, entry, start, slack_words)

        matches = transform(_find_candidates(words, postings, len(entries)), verify)
        accepted = F.filter(matches, lambda notice: notice["score"] >= min_score)
        return struct(
            size(words).cast("long").alias("n_words"), accepted.alias("notices")
        )

    scanned_df = documents.withColumn("notices", bind(_tokenize_text(), find_notices))
    return scanned_df.withColumns(
        {name: col("notices")[name] for name in ("n_words", "notices")}
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _tokenize_text() -> Column:
    """Split the text into lowercase words, masking the Kelvin sign as it lowercases to ASCII."""
    text = replace(
        text_or_empty(), lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}")
    )
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _compute_idf(
    documents: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the IDF of each template word, using an empty-string sentinel to count documents."""
    vocabulary = sorted(
        {word for template in templates for word in _words(template.wording)}
    )
    known_words = F.filter(_tokenize_text(), lambda word: word.isin(vocabulary))
    words_df = documents.select(
        explode(array_append(array_distinct(known_words), "")).alias("word")
    )
    doc_counts = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_counts[""]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> tuple[list[dict], dict]:
    """Return one entry per template and the `(template, offset)` postings for each indexed word."""
    entries, postings = [], defaultdict(list)
    for template_id, template in enumerate(templates):
        phrases = [
            _words(phrase) for phrase in re.findall(r"\[(.*?)]", template.wording)
        ]
        if not phrases or len(phrases[0]) < 2:
            raise ValueError(
                f"{template.wording!r} needs a first key phrase of at least two words"
            )
        anchor, words = phrases[0], _words(template.wording)
        for offset, word in sorted(enumerate(anchor), key=lambda item: -idf[item[1]])[
            :2
        ]:
            postings[word].append({"template": template_id, "offset": offset})
        total_idf = sum(idf[word] for word in sorted(set(words)))
        entries.append(
            {
                "label": template.label,
                "base": template.base,
                "lead": len(_words(template.wording.partition("[")[0])),
                "length": len(words),
                "anchor": anchor,
                "phrases": [f" {' '.join(phrase)} " for phrase in phrases[1:]],
                "weights": {word: idf[word] / total_idf for word in words},
            }
        )
    return entries, postings


def _find_candidates(words: Column, postings: dict, num_templates: int) -> Column:
    """Return candidates where both postings agree, encoded as `start * num_templates + template`."""
    index = nested_literal(
        postings, "map<string, array<struct<template int, offset long>>>"
    )
    positions = transform(words, lambda word, pos: when(word.isin(list(postings)), pos))
    votes = transform(
        array_compact(positions),
        lambda pos: transform(
            index[words[pos]],
            lambda posting: (pos - posting["offset"]) * num_templates
            + posting["template"],
        ),
    )
    return bind(
        sort_array(flatten(votes)),
        lambda sorted_votes: F.filter(
            sorted_votes,
            lambda vote, i: (vote >= 0) & (vote == get(sorted_votes, i + 1)),
        ),
    )


def _verify_candidate(
    words: Column, entry: Column, start: Column, slack_words: int
) -> Column:
    """Return the scored notice anchored at `start`, or null if any key phrase is missing."""
    template_start = start - entry["lead"]
    window_start = greatest(template_start - slack_words, lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        template_start + entry["length"] + slack_words - window_start,
    )
    window_text = concat_ws(" ", lit(""), window_words, lit(""))
    anchor_matches = F.slice(words, start + 1, size(entry["anchor"])) == entry["anchor"]
    missing_words = array_except(map_keys(entry["weights"]), window_words)
    score = aggregate(
        missing_words, lit(1.0), lambda acc, word: acc - entry["weights"][word]
    )
    return when(
        anchor_matches
        & forall(entry["phrases"], lambda phrase: window_text.contains(phrase)),
        struct(
            start.cast("long").alias("word"),
            entry["label"].alias("label"),
            entry["base"].alias("base"),
            score.alias("score"),
        ),
    )
