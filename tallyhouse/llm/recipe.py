"""Production parameters shared by the jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm import mixing, toxicity
from tallyhouse.llm.corpus import read_table

TOXICITY_THRESHOLD = 0.7

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2

NUM_SHARDS = 24


def held_out() -> Column:
    """Return whether a document is in the one-third split held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the held-out split."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~held_out())
    return toxicity.train(read_table(spark, corpus_dir, "documents"), train_labels)


def build_source_mix(documents: DataFrame) -> mixing.SourceMix:
    weights = mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.SourceMix(documents, weights, BUDGET_SHARE, MAX_REPEATS)
