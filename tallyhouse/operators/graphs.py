"""Graph traversals as iterative joins. The iteration count is logarithmic in the chain length.

Each iteration is checkpointed to the shared scratch directory, so query plans stay short and a
lost executor costs at most one iteration. A checkpoint is freed as soon as the next is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.arithmetic import zero_if_null
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.scratch import Scratch


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve acyclic `(node, next)` edges to their terminal nodes, as `(node, end, hops)`.

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    scratch = Scratch(edges.sparkSession, "chains")
    paths = scratch.store(
        edges.select(
            "node",
            col("next").alias("end"),
            lit(1).alias("hops"),
            lit(False).alias("done"),
        )
    )
    while not paths.filter(~col("done")).isEmpty():
        successor_paths = paths.toDF("end", "onward_end", "onward_hops", "onward_done")
        extended_paths = (
            paths.filter(~col("done"))
            .join(successor_paths, "end", "left")
            .select(
                "node",
                coalesce("onward_end", "end").alias("end"),
                (col("hops") + zero_if_null("onward_hops")).alias("hops"),
                coalesce("onward_done", lit(True)).alias("done"),
            )
        )
        paths = scratch.replace(paths, paths.filter("done").unionByName(extended_paths))
    return paths.drop("done")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given undirected edges `(a, b)`.

    Returns `(node, component)` for all nodes except those minimum nodes. Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which never increase the edge count and need only a minimum per node, not its adjacency list.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    scratch = Scratch(input_edges.sparkSession, "components")
    edges = scratch.store(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.replace(edges, _small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_skewed_aggregate(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_skewed_aggregate(edges, _min_neighbours(edges), ["high"])
        .select(source_node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
