"""Train a PII detector and use it to find and redact PII."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    format_string,
    greatest,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.expressions import bind, nested_literal, prefix_scan
from tallyhouse.llm.pii import boosting
from tallyhouse.llm.pii.candidates import KINDS, generate_candidates

# Decision thresholds evaluated during calibration. Ties go to the first one listed.
_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)


@dataclass(frozen=True)
class PiiDetector:
    trees: boosting.BoostedTrees
    thresholds: dict[str, float]  # Minimum probability for redacting a span, by kind.


def train(
    examples: DataFrame,
    max_candidates: int = 100_000,
    num_trees: int = 60,
    depth: int = 5,
    false_negative_cost: float = 2.0,
) -> PiiDetector:
    """Train a detector on texts with all PII annotated in `spans` as `(kind, start, end)`.

    A candidate is labeled positive if it exactly matches an annotated span. At most
    `max_candidates` are used, sampled by text hash. Candidates from three quarters of the texts
    train the trees. The rest are held out to calibrate probabilities and tune each kind's
    threshold, weighting a false negative as `false_negative_cost` false positives. Null texts and
    span lists are treated as empty. Raises `ValueError` if either split has no candidates.
    """
    span = col("span")
    is_annotated = exists(
        "spans",
        lambda annotation: (annotation["kind"] == span["kind"])
        & (annotation["start"] == span["start"])
        & (annotation["end"] == span["end"]),
    )
    rows = (
        examples.select(
            xxhash64("text").alias("lot"),
            "spans",
            explode(generate_candidates(text_or_empty())).alias("span"),
        )
        .select(
            "lot",
            "span.kind",
            "span.features",
            is_annotated.eqNullSafe(True).alias("label"),
        )
        .orderBy("lot", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    is_held_out = np.array([row.lot % 4 == 0 for row in rows], bool)
    if is_held_out.all() or not is_held_out.any():
        raise ValueError(
            "too few examples with candidates to fit and calibrate a detector"
        )
    _, kinds, features, labels = map(np.array, zip(*rows))
    model = boosting.fit(features[~is_held_out], labels[~is_held_out], num_trees, depth)
    kinds, features, labels = (
        kinds[is_held_out],
        features[is_held_out],
        labels[is_held_out],
    )
    model = boosting.calibrate(model, features, labels)
    predictions = (
        boosting.sigmoid(model.margins(features)) >= np.array(_THRESHOLDS)[:, None]
    )
    costs = false_negative_cost * (labels & ~predictions) + (~labels & predictions)
    return PiiDetector(
        model,
        {
            kind: _THRESHOLDS[costs[:, kinds == kind].sum(axis=1).argmin()]
            for kind in KINDS
        },
    )


def find_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans`, an array of `(kind, start, end, base, probability)` ordered by start offset.

    Offsets are in code points and `end` is exclusive. Base spans are always included. Any other
    span must meet its kind's threshold and not be contained in an earlier span. Ties on start are
    ordered by longest first, then base spans, then highest probability. Null or empty text has no
    spans. Only the text is used, so null ids and duplicate rows get no special handling.
    """
    return documents.withColumn("spans", _detect_spans(text_or_empty(), detector))


def redact(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    def redact_text(spans: Column) -> Column:
        inputs = struct(
            split(text_or_empty(), "").alias("chars"),
            _running_max_ends(spans).alias("to"),
        )
        redacted = bind(
            inputs, lambda bound: _redact_spans(spans, bound["chars"], bound["to"])
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return documents.withColumn(
        "text", bind(_detect_spans(text_or_empty(), detector), redact_text)
    )


def _detect_spans(text: Column, detector: PiiDetector) -> Column:
    thresholds = nested_literal(detector.thresholds, "map<string, double>")
    scored_spans = transform(
        generate_candidates(text),
        lambda span: span.withField(
            "probability", detector.trees.probability(span["features"])
        ).dropFields("features"),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["base"] | (span["probability"] >= thresholds[span["kind"]]),
    )
    sortable_spans = transform(
        accepted_spans,
        lambda span: struct(
            -span["start"],
            span["end"],
            span["base"],
            span["probability"],
            span.alias("span"),
        ),
    )

    def drop_nested_spans(spans: Column) -> Column:
        spans_or_null = zip_with(
            spans,
            _running_max_ends(spans),
            lambda span, max_end: when(span["base"] | (span["end"] > max_end), span),
        )
        return array_compact(spans_or_null)

    return bind(sort_array(sortable_spans, asc=False)["span"], drop_nested_spans)


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _redact_spans(spans: Column, chars: Column, max_ends: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(chars, start + 1, end - start), "")

    def redact_span(span: Column, i: Column) -> Column:
        placeholder = format_string("[%s]", upper(span["kind"]))
        gap = slice_text(max_ends[i], span["start"])
        return when(span["start"] >= max_ends[i], concat(gap, placeholder))

    trailing_text = slice_text(element_at(max_ends, -1), size(chars))
    return concat_ws("", transform(spans, redact_span), trailing_text)
