"""Training for the block labelling model, and single-pass text extraction without a shuffle."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, udf, xxhash64

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.pages import crf
from tallyhouse.llm.pages.blocks import Block, parse_blocks
from tallyhouse.llm.pages.features import BlockFeatures, extract_features
from tallyhouse.llm.workers import ship_library

BLOCK_SEPARATOR = "\n\n"


def train(labelled_df: DataFrame, max_pages: int = 2000) -> crf.Crf:
    """Train a CRF on `(html, text)` rows, where `text` is the expected output of `extract`.

    At most `max_pages` pages are used, sampled by hash. Nulls are treated as empty strings. A model
    trained on no pages extracts no text.
    """
    ship_library(labelled_df.sparkSession)

    @udf(
        "features array<string>, relations array<int>, labels array<int>", useArrow=True
    )
    def build_example(html: str, text: str) -> tuple:
        blocks, elements = parse_blocks(html)
        features, relations = extract_features(blocks, elements)
        return (
            ["\n".join(names) for names in features],
            relations,
            _label_blocks(blocks, text),
        )

    pages_df = labelled_df.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    sample_df = pages_df.orderBy(xxhash64("html", "text")).limit(max_pages)
    rows = (
        sample_df.select(build_example("html", "text").alias("page"))
        .select("page.*")
        .collect()
    )
    page_features = [
        BlockFeatures([names.split("\n") for names in row.features], row.relations)
        for row in rows
    ]
    return crf.fit(page_features, [row.labels for row in rows])


def extract(pages_df: DataFrame, model: crf.Crf) -> DataFrame:
    """Add `text`, the blocks of `html` that the model labels as main text, joined by blank lines.

    Pages are parsed in full regardless of length, nesting depth or malformed markup. Null or empty
    HTML and pages without main text produce an empty string. Only the HTML is read, so null ids and
    duplicate rows are processed like any other row.
    """
    ship_library(pages_df.sparkSession)

    @arrow_udf("string")
    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py(), model) for html in html_batch), pa.string()
        )

    return pages_df.withColumn("text", extract_batch(text_or_empty("html")))


def extract_main_text(html: str, model: crf.Crf) -> str:
    blocks, elements = parse_blocks(html)
    labels = model.decode(extract_features(blocks, elements))
    return BLOCK_SEPARATOR.join(
        block.text for block, label in zip(blocks, labels) if label
    )


def _label_blocks(blocks: list[Block], text: str) -> list[int]:
    """Label blocks 1 if they are part of `text`, preferring lower link density among duplicates."""
    remaining_counts = Counter(
        " ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)
    )
    labels = [0] * len(blocks)
    for i, block in sorted(enumerate(blocks), key=lambda item: item[1].link_share):
        labels[i] = int(remaining_counts[block.text] > 0)
        remaining_counts[block.text] -= 1
    return labels
