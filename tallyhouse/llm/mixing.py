"""Source mixing to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source has a queue of its documents in shuffled order, with one epoch per allowed repeat. A
document's virtual finish time is its queue's cumulative word count, including the document itself,
divided by the source's target. All queues are merged by finish time and truncated at the budget, so
every prefix of the resulting stream also has the target source proportions.

Only keys and sizes are sorted. Range partitions are not aligned with sources, so a skewed source is
spread over many tasks. Sources are never collected to the driver, so there can be as many sources
as documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import word_count
from tallyhouse.sources.scratch import Scratch, materialize


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, cycling `pattern` over sources in code point order, nulls last."""
    sources_df = documents.select("source").distinct().withColumn("size", lit(1))
    scratch = Scratch(documents.sparkSession, "weights")
    ranked_df = _with_cumulative_offset(sources_df, [asc_nulls_last("source")], scratch)
    weights = lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source", weights[col("before") % len(pattern)].alias("weight")
    )


class SourceMix:
    """Samples documents so that each source gets its share of a word budget.

    `weights` has columns `(source, weight)`. The budget is `budget_share` times the corpus word
    count. Each target is capped at `max_repeats` times the source's word count, and the excess is
    redistributed to the other sources in proportion to their weights. Documents are never split;
    the one that crosses the budget is included if at least half of it fits.

    Null is treated as a regular source. A source with no words or no positive weight has a target
    of 0 and contributes no documents. If a source has several weights, the maximum is used. Null
    and empty texts have size 0. Duplicate rows (same id, source and text) are each counted and are
    selected together. Ordering and tie-breaking use a hash of those three columns and `seed`, so
    the sample does not depend on input partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_repeats: int = 1,
        seed: int = 0,
    ):
        if budget_share < 0 or max_repeats < 1:
            raise ValueError(
                "budget_share must not be negative, and max_repeats must be positive"
            )
        self._documents = documents
        self._ticket = xxhash64("doc_id", "text", lit(seed)).alias("ticket")
        sizes_df = documents.select(
            _source_join_key(), self._ticket, "doc_id", word_count().alias("size")
        )
        self._sizes = materialize(sizes_df, "sizes")
        with Scratch(documents.sparkSession, "mixing") as scratch:
            sources_df = scratch.store(_weighted_sources(self._sizes, weights))
            budget = budget_share * (
                sources_df.agg(F.sum("source_size")).first()[0] or 0
            )
            self._targets = materialize(
                _targets(sources_df, budget, max_repeats), "targets"
            )
            queued_df = _compute_finish_times(
                self._sizes, self._targets, max_repeats, scratch
            )
            stream_df = _with_cumulative_offset(
                queued_df, ["finish", "turn", "epoch", "queue"], scratch
            )
            selected_df = stream_df.filter(col("before") + col("size") / 2 <= budget)
            self._taken = materialize(
                selected_df.select("queue", "ticket", "epoch", "before"), "taken"
            )

    def report(self) -> DataFrame:
        """Return each input row's size, source size, source target, and selected words and copies."""
        copy_counts_df = self._taken.groupBy("queue", "ticket").agg(
            count("*").alias("copies")
        )
        return (
            self._sizes.join(self._targets, "queue")
            .join(copy_counts_df.hint("rebalance"), ["queue", "ticket"], "left")
            .fillna(0, ["copies"])
            .withColumn("taken", col("copies") * col("size"))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "queue.source",
            )
        )

    def documents(self) -> DataFrame:
        """Return one row per selected copy, with the input columns unchanged."""
        return self._copies().select("row.*")

    def stream(self) -> DataFrame:
        """Return `documents` with each copy's zero-based `epoch` and stream offset `words_before`."""
        input_row = col("row").dropFields("epoch", "words_before")
        copies_df = self._copies().withColumn("row", input_row)
        return copies_df.select("row.*", "epoch", col("before").alias("words_before"))

    def _copies(self) -> DataFrame:
        keyed_df = self._documents.select(
            _source_join_key(), self._ticket, struct("*").alias("row")
        )
        return keyed_df.join(self._taken, ["queue", "ticket"])


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("queue")


def _weighted_sources(sizes_df: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights_df = weights.filter((weight > 0) & (weight < float("inf")))
    return (
        sizes_df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights_df.groupBy(_source_join_key()).agg(
                F.max(weight).alias("weight")
            ),
            "queue",
            "left",
        )
        .fillna(0.0, ["weight"])
    )


def _targets(sources_df: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate word targets by water-filling until the budget is met or all sources are capped."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _compute_finish_times(
    sizes_df: DataFrame, targets_df: DataFrame, max_repeats: int, scratch: Scratch
) -> DataFrame:
    """Return each candidate copy with its virtual `finish` time, which is 1 at the source's target."""
    copies_df = (
        sizes_df.groupBy("queue", "ticket")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_repeats - 1))))
        .withColumn("turn", xxhash64("ticket", "epoch", "queue"))
    )
    # Sort by queue first, so per-queue offsets can be derived from one global running total.
    copy_offsets_df = _with_cumulative_offset(
        copies_df, ["queue", "epoch", "turn", "ticket"], scratch
    )
    queues_df = targets_df.withColumn("size", col("source_size") * max_repeats)
    queue_offsets_df = _with_cumulative_offset(queues_df, ["queue"], scratch).filter(
        col("target") > 0
    )
    queue_offsets_df = scratch.store(
        queue_offsets_df.select("queue", "target", col("before").alias("head"))
    )
    cumulative_words = col("before") - col("head") + col("size")
    return copy_offsets_df.join(queue_offsets_df, "queue").select(
        *copies_df.columns, (cumulative_words / col("target")).alias("finish")
    )


def _with_cumulative_offset(
    df: DataFrame, sort_cols: list[Column | str], scratch: Scratch
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size`. `sort_cols` must define a total order.

    Rows are range-partitioned and summed within each partition. Only the totals, one per shuffle
    partition, go through a single task. The partitioned data is materialized because the range
    boundaries are sampled and could change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*sort_cols).withColumn(
        "part", spark_partition_id()
    )
    partitioned_df = scratch.store(partitioned_df)
    totals_df = partitioned_df.groupBy("part").agg(F.sum("size").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    offsets_df = totals_df.select("part", partition_offset.alias("before"))
    window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "part")
        .withColumn("before", col("before") + F.sum("size").over(window) - col("size"))
        .drop("part")
    )
