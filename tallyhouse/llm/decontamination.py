"""Detect exact and fuzzy benchmark contamination in training documents with seed-based alignment.

Every word n-gram of the benchmark items is a seed. Frequent n-grams are not filtered out, because a
widely leaked item makes its own n-grams frequent. Passages around seed hits are joined to the items
on the seed. Pairs that share too few words to reach the minimum score are pruned, and the rest are
scored with Smith-Waterman alignment, which tolerates word substitutions, insertions and deletions.

Text is tokenized into lowercase alphanumeric words, so matching ignores punctuation and formatting.
Neither table has to fit in memory: only a fixed-size bitset is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
)

from tallyhouse.llm.alignment import MATCH, align, score_upper_bounds
from tallyhouse.llm.corpus import (
    document_key,
    pack_with_key,
    text_or_empty,
    get_column_type,
)
from tallyhouse.llm.letters import EncodedTexts, encode_texts, mix_bits
from tallyhouse.llm.workers import to_list_array, concat_ranges, ship_library
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.scratch import Scratch, materialize

# The bitset has 2^27 slots (16 MB). As it fills up, more false positives reach the exact join.
_SLOT_BITS = 27


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    Measured in words, an alignment scores 1 per matching word and -0.5 per edit. The minimum score
    is `min_similarity` times the item's word count, capped at `enough_words` and never below
    `least_words` (or the full length of a shorter item).

    A match must contain `seed_words` consecutive words of the item. Matching does not depend on
    other documents or on how often the item occurs in the corpus.
    """

    seed_words: int = 3
    min_similarity: float = 0.4
    least_words: int = 8
    enough_words: int = 20


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best alignment of each document with each item `(item_id, text)` it matches.

    The result has the document's `key`, `item_id`, `score`, `similarity` (1 for a full exact
    match), and the zero-based word span `[start_word, end_word)` in the document. Texts and items
    that are null or shorter than `seed_words` words never match. Duplicate rows count once, and
    null ids are preserved. Ties between alignments go to the earliest one found.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    with Scratch(spark, "decontamination") as scratch:
        items = scratch.store(_prepare_benchmark_items(benchmark, config.seed_words))
        seeds = scratch.store(_build_seed_index(items))
        reach = 2 * (items.agg(F.max("length")).first()[0] or 0)
        passages = texts.mapInArrow(
            partial(
                _extract_candidate_passages,
                _broadcast_seed_bitset(seeds),
                config.seed_words,
                reach,
            ),
            f"key {get_column_type(texts, 'key')}, offset long,"
            " words array<int>, seeds array<long>, places array<long>",
        )
        passages = scratch.store(
            passages.withColumn("passage", monotonically_increasing_id())
        )
        return materialize(
            _select_best_alignments(
                _build_candidate_pairs(passages, seeds, items), config
            ),
            "copies",
        )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best benchmark match for every row.

    Matches come from `find_benchmark_matches`, and ties go to the greatest `item_id`. Clean
    documents have similarity 0 and a null item and span.
    """
    best_match = F.max(struct("similarity", "item_id", "start_word", "end_word"))
    matches = find_benchmark_matches(documents, benchmark, config)
    match_summary = matches.groupBy("key").agg(
        count("*").alias("n_items"), best_match.alias("closest")
    )
    document_keys = documents.select(document_key().alias("key"))
    return join_skewed_aggregate(document_keys, match_summary, ["key"], "left").select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("closest.similarity", lit(0.0)).alias("similarity"),
        "closest.item_id",
        "closest.start_word",
        "closest.end_word",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_matches`, leaving the columns unchanged."""
    contaminated_keys = find_benchmark_matches(documents, benchmark, config).select(
        "key"
    )
    return (
        pack_with_key(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


class _Ngrams(NamedTuple):
    """Hashed n-grams for a chunk of texts.

    `words` concatenates the word hashes of all texts. For each n-gram, `places` holds its start
    index in `words` and `owners` holds the index of its text.
    """

    words: np.ndarray
    word_counts: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    owners: np.ndarray


def _extract_ngrams(
    encoded: EncodedTexts, ngram_size: int, slots: np.ndarray | None = None
) -> _Ngrams:
    """Extract hashed word n-grams, optionally filtered by the `slots` bitset."""
    words, word_counts = encoded.words()
    hashes = np.zeros(max(len(words) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes = mix_bits(hashes ^ words[offset : offset + len(hashes)].view(np.uint32))
    positions = concat_ranges(
        np.cumsum(word_counts) - word_counts,
        np.maximum(word_counts - ngram_size + 1, 0),
    )
    if slots is not None:
        slot = (hashes[positions] >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        positions = positions[slots[slot >> 6] >> (slot & 63) & 1 == 1]
    text_indices = np.searchsorted(np.cumsum(word_counts), positions, side="right")
    return _Ngrams(
        words, word_counts, hashes[positions].view(np.int64), positions, text_indices
    )


def _broadcast_seed_bitset(seeds: DataFrame) -> Broadcast:
    """Broadcast a bitset of seed hashes that tasks use to prefilter their n-grams."""
    slots = seeds.select(shiftrightunsigned("seed", 64 - _SLOT_BITS).alias("slot"))
    bitmasks = (
        slots.groupBy(shiftright("slot", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << _SLOT_BITS - 6, np.int64)
    bitset[bitmasks["index"].to_numpy()] = bitmasks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate the items and add a surrogate key and ordered word and n-gram hashes."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for encoded in encode_texts(batch["text"]):
                ngrams = _extract_ngrams(encoded, seed_words)
                ngram_counts = np.bincount(
                    ngrams.owners, minlength=len(ngrams.word_counts)
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"][encoded.rows],
                        "length": ngrams.word_counts,
                        "item_words": to_list_array(ngrams.words, ngrams.word_counts),
                        "ngrams": to_list_array(ngrams.hashes, ngram_counts),
                    }
                )

    id_type = get_column_type(benchmark, "item_id")
    schema = (
        f"item_id {id_type}, length long, item_words array<int>, ngrams array<long>"
    )
    distinct_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    return distinct_items.mapInArrow(tokenize_batches, schema).withColumn(
        "item", monotonically_increasing_id()
    )


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Index the first occurrence of each n-gram per item as `(seed, item, length, item_place)`."""
    return (
        items.select("item", "length", posexplode("ngrams").alias("item_place", "seed"))
        .groupBy("seed", "item", "length")
        .agg(F.min("item_place").alias("item_place"))
    )


def _extract_candidate_passages(
    slots: Broadcast, seed_words: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passages within `reach` words of a bitset hit, with the hits' hashes and positions."""
    for batch in batches:
        for encoded in encode_texts(batch["text"]):
            words, word_counts, seeds, positions, text_indices = _extract_ngrams(
                encoded, seed_words, slots.value
            )
            if not len(positions):
                continue
            is_boundary = (np.diff(text_indices) != 0) | (
                np.diff(positions) > 2 * reach
            )
            first_hit = np.flatnonzero(np.r_[True, is_boundary])
            last_hit = np.flatnonzero(np.r_[is_boundary, True])
            text_ends = np.cumsum(word_counts)[text_indices[first_hit]]
            text_starts = text_ends - word_counts[text_indices[first_hit]]
            starts = np.maximum(positions[first_hit] - reach, text_starts)
            lengths = np.minimum(positions[last_hit] + reach, text_ends) - starts
            hit_counts = last_hit - first_hit + 1
            yield pa.record_batch(
                {
                    "key": batch["key"][encoded.rows].take(text_indices[first_hit]),
                    "offset": starts - text_starts,
                    "words": to_list_array(
                        words[concat_ranges(starts, lengths)], lengths
                    ),
                    "seeds": to_list_array(seeds, hit_counts),
                    "places": to_list_array(
                        positions - np.repeat(starts, hit_counts), hit_counts
                    ),
                }
            )


def _build_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each benchmark item with the passage windows that share a seed with it.

    Each shared seed implies a start position for the item. Positions are bucketed by item length,
    and each bucket yields one alignment window, padded by the item length on both sides.
    """
    hits = passages.select("passage", inline(arrays_zip("seeds", "places")))
    implied_start = col("places") - col("item_place")
    windows = (
        hits.join(seeds, col("seeds") == col("seed"))
        .groupBy("passage", "item", "length", floor(implied_start / col("length")))
        .agg(
            greatest(F.min(implied_start) - col("length"), lit(0)).alias("start"),
            (F.max(implied_start) + 2 * col("length")).alias("end"),
        )
    )
    start = col("start").cast("int")
    end = col("end").cast("int")
    return (
        windows.join(passages, "passage")
        .select(
            "key",
            "item",
            (col("offset") + start).alias("offset"),
            F.slice("words", start + 1, end - start).alias("words"),
        )
        .join(items, "item")
    )


def _select_best_alignments(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    @arrow_udf("score long, start long, end long")
    def align_pairs(
        items: pa.Array, passages: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        candidate_rows = np.flatnonzero(
            score_upper_bounds(items, passages) >= min_scores.to_numpy()
        )
        results = np.zeros((3, len(items)), np.int64)
        if len(candidate_rows):
            results[:, candidate_rows] = align(
                items.take(candidate_rows), passages.take(candidate_rows)
            )
        return pa.StructArray.from_arrays(list(results), ["score", "start", "end"])

    length = col("length")
    required_words = greatest(
        least(length * config.min_similarity, lit(config.enough_words)),
        least(length, lit(config.least_words)),
    )
    sort_key = struct(
        (-col("found.score") / (MATCH * length)).alias("rank"),
        (col("offset") + col("found.start")).alias("start_word"),
        (col("offset") + col("found.end")).alias("end_word"),
        "found.score",
    )
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for the filter.
    alignment = align_pairs.asNondeterministic()(
        "item_words", "words", MATCH * required_words
    )
    return (
        pairs.withColumn("found", alignment)
        .filter(col("found.score") >= MATCH * required_words)
        .groupBy("key", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "key",
            "item_id",
            "best.score",
            (-col("best.rank")).alias("similarity"),
            "best.start_word",
            "best.end_word",
        )
    )
