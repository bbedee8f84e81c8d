"""Jobs that run each operator on a full table in a corpus directory with production parameters.

Each job returns a compact report with one row per input row. See the operators' docstrings for how
nulls, duplicate rows and other edge cases are handled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm import (
    decontamination,
    embeddings,
    licenses,
    recipe,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.pages import extraction
from tallyhouse.llm.pages.layouts import generate_labelled_pages
from tallyhouse.llm.pii import candidates, detection
from tallyhouse.llm.pii.examples import generate_annotated_sentences

# Storage overhead per document in addition to its text: the 64-bit id.
_ID_BYTES = 8


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    model = recipe.train_toxicity_model(spark, corpus_dir)
    return toxicity.score(read_table(spark, corpus_dir, "documents"), model).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95, and mark one per cluster as kept."""
    result = embeddings.find_near_duplicates(
        read_table(spark, corpus_dir, "embeddings")
    )
    return result.vectors.withColumn(
        "audited_recall", lit(result.recall).cast("double")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.flag_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many times to sample each document so every source gets its share of words."""
    return recipe.build_source_mix(read_table(spark, corpus_dir, "documents")).report()


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List the licenses detected in each document, and count and locate the base phrases."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    base_notices = _filter_base_findings("notices")
    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint every document and cluster those linked by a Hamming distance of at most 3."""
    documents = read_table(spark, corpus_dir, "documents")
    result = simhash.near_duplicates(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return result.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of equally many rows, with each one's size and checksum.

    A null text has no bytes. `grown_shard` is null because another shard means a new shuffle.
    """
    documents = read_table(spark, corpus_dir, "documents")
    text = coalesce("text", lit(""))
    return sharding.shuffle_into_shards(documents, recipe.NUM_SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's PII spans by kind, and count and hash the base spans."""
    detector = detection.train(generate_annotated_sentences(spark))
    findings = detection.find_pii(read_table(spark, corpus_dir, "documents"), detector)
    kinds = lit(list(candidates.KINDS))
    ranked_spans = transform(
        "spans",
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("span")),
    )
    spans = findings.select("doc_id", sort_array(ranked_spans)["span"].alias("spans"))
    return _build_span_report(
        spans, [generator.kind for generator in candidates.GENERATORS if generator.base]
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's credential spans, and count and hash the base spans."""
    documents = read_table(spark, corpus_dir, "documents")
    findings = secret_scan.scan_secrets(
        documents, secret_scan.find_common_identifiers(documents)
    )
    spans = findings.select("doc_id", col("secrets").alias("spans"))
    return _build_span_report(
        spans, [pattern.kind for pattern in secret_scan.PATTERNS if pattern.base]
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each web page's main content, removing menus, ads, comments and other boilerplate."""
    model = extraction.train(generate_labelled_pages(spark))
    pages = extraction.extract(read_table(spark, corpus_dir, "pages"), model)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _filter_base_findings(findings_col: str) -> Column:
    return F.filter(findings_col, lambda finding: finding["base"])


def _build_span_report(documents: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return size(
            F.filter(_filter_base_findings("spans"), lambda span: span["kind"] == kind)
        ).cast("long")

    return documents.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(_filter_base_findings("spans")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
