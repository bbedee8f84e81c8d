"""Corpus table access and the column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text with nulls as empty strings and invalid UTF-8 sequences replaced."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return the document join key. Its text hash disambiguates null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def pack_with_key(documents: DataFrame) -> DataFrame:
    """Return `(key, row)` per document, nesting its columns in a struct to avoid name clashes."""
    return documents.select(document_key().alias("key"), struct("*").alias("row"))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
