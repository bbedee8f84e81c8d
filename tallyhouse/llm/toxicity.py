"""Toxicity scoring with a bag-of-subwords classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): each
character n-gram of each word has an embedding, a text is the mean of its embeddings, and a linear
softmax layer classifies that mean. The embeddings and classifier are trained jointly. An unseen
misspelling still shares most n-grams, and therefore most embeddings, with the original word.

Spark extracts subword features from a bounded sample, and NumPy fits the model. Scoring is a single
pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.letters import EncodedTexts, encode_texts
from tallyhouse.llm.optimize import Adam, softmax
from tallyhouse.llm.workers import to_list_array, flatten, ship_library
from tallyhouse.sources.scratch import Scratch

SHORTEST_SUBWORD, LONGEST_SUBWORD = 3, 6
BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS

# Smooth every mean with this many neutral subwords (about two sentences). Otherwise a single n-gram
# shared by a harmless word and an insult would dominate the score of a very short text.
NEUTRAL_SUBWORDS = 500

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Fitting holds at most 2 x `examples_per_label` x `vocabulary` values."""

    examples_per_label: int = 4000
    vocabulary: int = 4096
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.2
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray  # Hash buckets that have an embedding; all others are neutral.
    vectors: np.ndarray  # Shape: (buckets, dimensions).
    weights: np.ndarray  # Shape: (dimensions, 2), one column per label.
    bias: np.ndarray


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `config.examples_per_label` texts per label are sampled by hash, then reweighted to the
    original class distribution. Other labels and null ids are ignored. Texts are deduplicated, and
    a text or id with conflicting labels is treated as toxic. With fewer than two classes, every
    text is scored with the smoothed fraction of toxic examples.
    """
    ship_library(documents.sparkSession)
    with Scratch(documents.sparkSession, "toxicity") as scratch:
        doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
        doc_labels = doc_labels.filter(
            col("doc_id").isNotNull() & col("label").isin(0, 1)
        )
        doc_labels = scratch.store(
            doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        )
        examples = scratch.store(_sample_examples(documents, doc_labels, config))
        sample_counts = _count_labels(examples)
        buckets, relevance = _select_predictive_buckets(
            examples, sample_counts, config.vocabulary
        )
        schema = "digest long, label int, subwords array<int>, shares array<float>"
        bags = (
            examples.mapInArrow(partial(_build_subword_bags, buckets), schema)
            .toArrow()
            .sort_by("digest")
        )
        class_weights = np.maximum(
            1, _count_labels(doc_labels) / config.examples_per_label
        )
    return ToxicityModel(buckets, *_fit(bags, relevance, class_weights, config))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the text is toxic.

    The score depends only on the text, so duplicate rows and null ids are scored like any other. A
    text without letters or digits gets the score of the neutral vector.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Mean pooling and the output layer are both linear, so precompute each bucket's log-odds.
        log_odds = np.zeros(NUM_BUCKETS, np.float32)
        log_odds[model.buckets] = model.vectors @ (
            model.weights[:, 1] - model.weights[:, 0]
        )
        for texts in batches:
            logits = np.tile(model.bias, (len(texts), 1))
            for encoded in encode_texts(texts):
                buckets = _hash_subwords(encoded)
                position_log_odds = log_odds.take(buckets).sum(axis=0)
                totals = np.add.reduceat(
                    position_log_odds, encoded.starts, dtype=np.float64
                )
                logits[encoded.rows, 1] += totals / _bag_sizes(encoded, buckets)
            yield pa.array(softmax(logits)[:, 1])

    return documents.withColumn("score", toxicity_udf(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    scored = score(documents.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _hash_subwords(encoded: EncodedTexts) -> np.ndarray:
    """Return the hash bucket for each subword length and position, or 0 where no subword starts.

    A subword may begin or end with a separator, which marks the word boundary.
    """
    size = len(encoded.codes)
    codes = np.r_[encoded.codes, np.zeros(LONGEST_SUBWORD, np.uint32)]
    buckets = np.empty((LONGEST_SUBWORD - SHORTEST_SUBWORD + 1, size), np.uint32)
    hashes = np.full(size, _HASH_MULTIPLIER)
    within_word = np.ones(size, bool)
    for offset in range(LONGEST_SUBWORD):
        hashes = (
            hashes ^ hashes >> 15 ^ codes[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset >= 2:
            within_word &= codes[offset - 1 : offset - 1 + size] != 0
        if offset + 1 >= SHORTEST_SUBWORD:
            buckets[offset + 1 - SHORTEST_SUBWORD] = (
                hashes >> 32 - BUCKET_BITS
            ) * within_word
    return buckets


def _bag_sizes(encoded: EncodedTexts, buckets: np.ndarray) -> np.ndarray:
    subwords_per_position = (buckets != 0).sum(axis=0, dtype=np.uint8)
    return (
        np.add.reduceat(subwords_per_position, encoded.starts, dtype=np.int64)
        + NEUTRAL_SUBWORDS
    )


def _count_subwords(
    encoded: EncodedTexts, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, bucket) pairs and their counts, ordered by text."""
    length_indices, positions = np.nonzero(buckets)
    pairs = (
        encoded.owners(positions) << BUCKET_BITS | buckets[length_indices, positions]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> BUCKET_BITS, pairs & NUM_BUCKETS - 1, counts


def _sample_examples(
    documents: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample at most one labelled text per id, picking ids first to avoid shuffling other texts."""
    clean, toxic = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.examples_per_label)
        for label in (0, 1)
    )
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("digest", xxhash64("text"))
    )


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )


def _select_predictive_buckets(
    examples: DataFrame, sample_counts: np.ndarray, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most predictive of toxicity and their relevance, sorted by bucket."""
    doc_frequencies = (
        examples.mapInArrow(
            _count_texts_per_bucket, "bucket int, clean long, toxic long"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    top_buckets = (
        doc_frequencies.select(
            "bucket", _relevance(*sample_counts.tolist()).alias("relevance")
        )
        .filter(col("relevance") > 0)
        .orderBy(desc("relevance"), "bucket")
        .limit(vocabulary)
        .toArrow()
        .sort_by("bucket")
    )
    return top_buckets["bucket"].to_numpy(), top_buckets["relevance"].to_numpy()


def _relevance(num_clean: int, num_toxic: int) -> Column:
    """Return the square root of the divergence between a bucket's per-class document frequencies.

    The result is null if the bucket's rate is higher in clean texts, so that harmless words cannot
    offset toxic ones.
    """
    pooled_rate = (col("clean") + col("toxic")) / max(num_clean + num_toxic, 1)
    clean_rate = (col("clean") + pooled_rate) / (num_clean + 1)
    toxic_rate = (col("toxic") + pooled_rate) / (num_toxic + 1)
    return when(
        toxic_rate > clean_rate + 1e-9,
        sqrt((toxic_rate - clean_rate) * log(toxic_rate / clean_rate)),
    )


def _count_texts_per_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    text_counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for encoded in encode_texts(batch["text"]):
            text_indices, buckets, _ = _count_subwords(encoded, _hash_subwords(encoded))
            np.add.at(
                text_counts, (labels[encoded.rows][text_indices], buckets), np.int32(1)
            )
    seen_buckets = np.flatnonzero(text_counts.any(axis=0))
    clean, toxic = text_counts[:, seen_buckets].astype(np.int64)
    yield pa.record_batch(
        {"bucket": seen_buckets.astype(np.int32), "clean": clean, "toxic": toxic}
    )


def _build_subword_bags(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as indices into `vocabulary` and their weights in the mean embedding."""
    in_vocabulary = np.zeros(NUM_BUCKETS, bool)
    in_vocabulary[vocabulary] = True
    for batch in batches:
        for encoded in encode_texts(batch["text"]):
            all_buckets = _hash_subwords(encoded)
            text_indices, buckets, counts = _count_subwords(
                encoded, all_buckets * in_vocabulary[all_buckets]
            )
            lengths = np.bincount(text_indices, minlength=len(encoded.starts))
            frequencies = counts / _bag_sizes(encoded, all_buckets)[text_indices]
            subword_indices = np.searchsorted(vocabulary, buckets)
            yield pa.record_batch(
                {
                    "digest": batch["digest"][encoded.rows],
                    "label": batch["label"][encoded.rows],
                    "subwords": to_list_array(
                        subword_indices.astype(np.int32), lengths
                    ),
                    "shares": to_list_array(frequencies.astype(np.float32), lengths),
                }
            )


def _fit(
    bags: pa.Table,
    relevance: np.ndarray,
    class_weights: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit embeddings, softmax weights and bias by minimising L2-regularised cross-entropy.

    Each embedding is scaled by its bucket's relevance, so regularisation keeps subwords that occur
    in toxic texts only by chance near zero, even with few examples.
    """
    labels = bags["label"].to_numpy()
    subword_indices, lengths = flatten(bags["subwords"].combine_chunks())
    frequencies, _ = flatten(bags["shares"].combine_chunks())
    text_indices = np.repeat(np.arange(len(labels)), lengths)
    feature_scales = NEUTRAL_SUBWORDS * relevance / relevance.max(initial=1e-12)
    inputs = frequencies * feature_scales[subword_indices]
    targets = np.eye(2)[labels]
    sample_weights = (class_weights / class_weights.min())[labels, None]

    def sparse_matmul(
        values: np.ndarray,
        col_indices: np.ndarray,
        row_indices: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(row_indices, inputs * v[col_indices], num_rows)
                for v in values.T
            ]
        )

    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(feature_scales), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.log(1 + (sample_weights * targets).sum(axis=0))
    optimizer = Adam([embeddings, weights, bias], config.learning_rate, config.steps)
    for _ in range(config.steps):
        logits = (
            sparse_matmul(
                embeddings @ weights, subword_indices, text_indices, len(labels)
            )
            + bias
        )
        errors = sample_weights * (softmax(logits) - targets)
        subword_gradients = sparse_matmul(
            errors, text_indices, subword_indices, len(feature_scales)
        )
        optimizer.step(
            subword_gradients @ weights.T + config.penalty * embeddings,
            embeddings.T @ subword_gradients + config.penalty * weights,
            # One empty pseudo-example per label keeps the bias finite.
            errors.sum(axis=0) + 2 * softmax(bias) - 1,
        )
    return embeddings * feature_scales[:, None], weights, bias
