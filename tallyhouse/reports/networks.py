"""Relationships between firms, inferred from shared users."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    stack,
    struct,
)

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.operators.cleaning import clean_platform_events
from tallyhouse.operators.graphs import connected_components, resolve_chains
from tallyhouse.operators.ranking import first_row_per_group
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.scratch import materialize

# Minimum number of migrating users to infer an acquisition; a single user is just a job change.
MIN_SUCCESSOR_VOTES = 2


def memberships(events: DataFrame, run_date: date) -> DataFrame:
    """Return one row per user-firm pair, materialized so that events are scanned only once."""
    user_firms = (
        clean_platform_events(events, run_date)
        .groupBy("user_id", "firm_id")
        .agg(
            count("*").alias("queries"),
            F.min("created").alias("joined"),
            F.max("created").alias("last_seen"),
        )
    )
    return materialize(user_firms, "memberships")


def linked_groups(user_firms: DataFrame) -> DataFrame:
    """Assign each firm to a connected component based on shared users, with component totals.

    Each of a user's firms gets an edge only to that user's minimum firm ID, which yields the same
    components as generating all pairwise edges.
    """
    home_firms = user_firms.groupBy("user_id").agg(F.min("firm_id").alias("home"))
    edges = join_skewed_aggregate(user_firms, home_firms, ["user_id"])
    components = connected_components(edges.select("firm_id", "home").toDF("a", "b"))
    firms = (
        edges.groupBy("firm_id")
        .agg(
            count_if(col("firm_id") == col("home")).alias("home_users"),
            F.sum("queries").alias("queries"),
        )
        .join(components.withColumnRenamed("node", "firm_id"), "firm_id", "left")
        .withColumn("group_id", coalesce("component", "firm_id"))
    )
    totals = firms.groupBy("group_id").agg(
        count("*").alias("group_firms"),
        F.sum("home_users").alias("group_users"),
        F.sum("queries").alias("group_queries"),
    )
    return join_skewed_aggregate(firms, totals, ["group_id"]).select(
        "firm_id", *totals.columns
    )


def successor_chains(user_firms: DataFrame) -> DataFrame:
    """Infer each firm's direct and final successor from user migrations after its last event."""
    firms = user_firms.groupBy("firm_id").agg(
        F.max("last_seen").alias("ended"), F.sum("queries").alias("queries")
    )
    candidates = (
        _next_firms(
            join_skewed_aggregate(
                user_firms, firms.select("firm_id", "ended"), ["firm_id"]
            )
        )
        .groupBy("firm_id", "successor_id")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= MIN_SUCCESSOR_VOTES)
    )
    top_candidates = first_row_per_group(
        candidates, ["firm_id"], [desc("votes"), asc("successor_id")]
    )
    successors = materialize(top_candidates.drop("votes"), "successors")
    resolved = resolve_chains(successors.toDF("node", "next")).withColumnRenamed(
        "node", "firm_id"
    )
    chains = (
        firms.join(successors, "firm_id", "left")
        .join(resolved, "firm_id", "left")
        .withColumns(
            {"final_firm_id": coalesce("end", "firm_id"), "hops": zero_if_null("hops")}
        )
    )
    totals = chains.groupBy("final_firm_id").agg(
        F.sum("queries").alias("combined_queries")
    )
    return join_skewed_aggregate(chains, totals, ["final_firm_id"]).select(
        "firm_id", "successor_id", "final_firm_id", "hops", "combined_queries"
    )


def _next_firms(user_firms: DataFrame) -> DataFrame:
    """For each membership, find the first firm the user joined after that firm's `ended` time.

    Membership starts and firm ends are stacked into one timeline per user to avoid a self-join.
    A user may belong to any number of firms that all end at once, so timelines are range
    partitioned into similar row counts to limit skew. Each end row takes the next start in its own
    partition, falling back to the earliest start in any chronologically later partition. The
    partitions are materialized because their boundaries are sampled and could change on recompute.
    """
    start = struct("joined", "firm_id")
    timelines = user_firms.select(
        "user_id",
        "firm_id",
        stack(lit(2), "joined", start, "ended", lit(None)).alias("time", "joining"),
    )
    # End rows sort before start rows on ties, so a simultaneous start does not count as later.
    sort_order = desc("time"), isnotnull("joining"), col("firm_id")
    partitioned = timelines.repartitionByRange("user_id", *sort_order)
    partitioned = materialize(
        partitioned.withColumn("part", spark_partition_id()), "timelines"
    )
    frame = Window.unboundedPreceding, -1
    cross_partition_window = (
        Window.partitionBy("user_id").orderBy("part").rowsBetween(*frame)
    )
    later_partition_starts = (
        partitioned.groupBy("user_id", "part")
        .agg(F.min("joining").alias("joining"))
        .select(
            "user_id",
            "part",
            F.min("joining").over(cross_partition_window).alias("in_later_part"),
        )
        .dropna(subset="in_later_part")
    )
    local_window = (
        Window.partitionBy("user_id", "part").orderBy(*sort_order).rowsBetween(*frame)
    )
    next_start = coalesce("in_same_part", "in_later_part")
    return (
        partitioned.withColumn("in_same_part", F.min("joining").over(local_window))
        .filter(isnull("joining"))
        .join(later_partition_starts, ["user_id", "part"], "left")
        .select("firm_id", next_start.firm_id.alias("successor_id"))
        .filter(isnotnull("successor_id"))
    )
