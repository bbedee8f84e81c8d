"""Process raw documents into shuffled training shards.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

`CORPUS_DIR` contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the full
output of the previous stage, and all but the last preserve their input columns, regardless of name.
Every column is nullable, null text is treated as empty, text is never truncated, and every stage
accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, recipe, sharding, simhash, toxicity
from tallyhouse.llm.corpus import read_table
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Identical texts, even if empty, get the same result."""
    model = recipe.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, recipe.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text reproduces a benchmark item. Rows with empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of the word count. Upsampled rows keep their id."""
    return recipe.build_source_mix(docs).documents()


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) pair to every row, including duplicates."""
    return sharding.shuffle_into_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Stage outputs are checkpointed as Parquet in shared storage, so losing an executor recomputes
    only part of one stage. Each checkpoint is released once the next is written.
    """
    scratch = Scratch(spark, "pipeline")
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    docs = scratch.store(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in middle_stages:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="a new folder for the shards")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    sharding.write_shards(run(spark, options.corpus_dir), options.output_dir)


if __name__ == "__main__":
    main()
