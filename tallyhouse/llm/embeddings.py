"""Near-duplicate detection for embeddings with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbors found so far. Since a neighbor's neighbor is
likely to be a neighbor, each iteration (`sweep`) compares a vector's neighbors with each other (the
local join) and keeps the best candidates. Random projection trees initialize the lists and supply
new candidates. A link is a pair whose cosine similarity reaches the threshold. A list that holds
only links doubles in capacity until it includes a non-link, so links are never truncated. Iteration
stops when the links converge and an audit against exact search confirms the recall.

Shuffling a vector costs more than comparing it, so only the top of a tree is built with a shuffle,
which partitions similar vectors into blocks. Each task then builds several trees per block.

Large duplicate clusters are not expanded into pairs. Identical vectors collapse into one node. Near
duplicates within half the threshold angle of their centroid form a core. By the triangle inequality
they are all linked, so those links are only counted and the search covers links leaving the core.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import literal_dataframe
from tallyhouse.llm.vectors import (
    COSINES_AT_ONCE,
    Comparisons,
    group_by_dimension,
    compare_within_groups,
    cosines,
    tree_paths,
)
from tallyhouse.llm.workers import (
    to_list_array,
    run_starts,
    ship_library,
    slice_by_size,
    union_sets,
    rebatch_by_key,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.sources.scratch import Scratch, materialize

# Local join pivots (hosts) are sampled so each vector has about this many of them per iteration.
_HOSTS_PER_VECTOR = 4

# The columns of a comparison group member, and a cutoff (`bar`) below any possible cosine.
_MEMBER_COLUMNS = ("node", "core", "bar", "vector")
_NO_COSINE_CUTOFF = -2.0

_CANDIDATE_SCHEMA = "node long, other long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Each iteration partitions the vectors `dealings` times into blocks of at most `block_size`,
    which a task holds in memory, and builds `trees` trees per block. The recall audit compares a
    hash-based sample of `audit_size` vectors with all vectors. Sampling continues until
    `audit_linked` sampled vectors have links or the input is exhausted, so the rarer the links,
    the closer the audit's cost gets to an all-pairs comparison.
    """

    threshold: float = 0.95
    neighbours: int = 8
    dealings: int = 3
    block_size: int = 8192
    trees: int = 8
    leaf_size: int = 128
    tile_size: int = 1024
    settled_share: float = 0.001
    audit_size: int = 1024
    min_recall: float = 0.98
    max_sweeps: int = 40
    seed: int = 0
    audit_linked: int = 150


@dataclass(frozen=True)
class NearDuplicateResult:
    """Result of `find_near_duplicates`.

    `vectors` has `vec_id`, `n_links` (number of directly linked vectors), `component_id` (smallest
    id in the connected component), `kept`, `representative_id` (smallest id with an identical
    vector) and `core_id`. Vectors with the same `core_id` are all linked to each other. `links` has
    all other links as `(a, b, cosine)` between representatives, with a < b. `recall` is the mean
    recall of those links over the audited vectors that have any, or None if no vector has any.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float | None


def find_near_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NearDuplicateResult:
    """Link `(vec_id, embedding)` rows whose double-precision cosine reaches the threshold.

    Vectors that are null, empty or zero, or that contain a null or non-finite component, are never
    linked, nor are vectors of different dimensions. The result has one row per id: a duplicate id
    resolves to its greatest valid vector, and a null id is never linked. Raises `RuntimeError` if
    the audited recall is still too low after `max_sweeps` iterations.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    vector = col("embedding")
    valid_vector = when(col("vec_id").isNotNull() & _is_valid_vector(vector), vector)
    with Scratch(spark, "descent") as scratch:
        vectors = scratch.store(
            embeddings.groupBy("vec_id").agg(F.max(valid_vector).alias("vector"))
        )
        nodes = scratch.store(
            vectors.filter(col("vector").isNotNull())
            .groupBy("vector")
            .agg(F.min("vec_id").cast("long").alias("node"), count("*").alias("copies"))
        )
        nodes = nodes.withColumn("core", col("node"))
        candidates = scratch.store(
            _find_initial_candidates(nodes, config, gather_crowds=True)
        )
        cores = _find_cores(nodes, candidates.filter(isnull("cosine")), config, scratch)
        if cores is not None:
            nodes_with_cores = nodes.drop("core").join(cores, "node", "left")
            nodes = scratch.store(
                nodes_with_cores.withColumn("core", coalesce("core", "node"))
            )
            candidates = scratch.replace(
                candidates, _find_initial_candidates(nodes, config)
            )
        graph = scratch.replace(candidates, _select_top_neighbors(candidates, config))
        links, recall = _run_nn_descent(nodes, graph, cores, config, scratch)
        links = materialize(links, "links")
        return NearDuplicateResult(
            materialize(_summarize(vectors, nodes, links), "vectors"), links, recall
        )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & exists(vector, lambda x: x != 0)


def _find_initial_candidates(
    nodes: DataFrame, config: NNDescentConfig, gather_crowds: bool = False
) -> DataFrame:
    return _find_leaf_candidates(
        nodes.withColumn("bar", lit(_NO_COSINE_CUTOFF)), config, 0, gather_crowds
    )


def _find_cores(
    nodes: DataFrame,
    cluster_edges: DataFrame,
    config: NNDescentConfig,
    scratch: Scratch,
) -> DataFrame | None:
    """Return `(node, core)` for all core members, using the smallest member id as the core id.

    Cores are found within the dense clusters connected by the `(node, other)` pairs in
    `cluster_edges`. Returns None if there are no such clusters.
    """

    @arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        similarities = np.zeros(len(vectors))
        for (rows, left), (_, right) in zip(
            group_by_dimension(vectors), group_by_dimension(centroids)
        ):
            similarities[rows] = cosines(left[:, None], right[:, None]).ravel()
        return pa.array(np.nan_to_num(similarities))

    if cluster_edges.isEmpty():
        return None
    components = connected_components(
        cluster_edges.select("node", "other").toDF("a", "b")
    )
    members = nodes.join(cluster_edges, "node", "left_semi").join(
        components, "node", "left"
    )
    members = scratch.store(
        members.withColumn("component", coalesce("component", "node"))
    )
    centroids = (
        members.select("component", posexplode("vector"))
        .groupBy("component", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + config.threshold) / 2) + 1e-9
    with_centroids = join_skewed_aggregate(members, centroids, ["component"])
    core_nodes = with_centroids.filter(
        cosine_similarity.asNondeterministic()("vector", "centre") >= half_angle_cosine
    )
    core_nodes = scratch.store(core_nodes.select("component", "node"))
    core_ids = core_nodes.groupBy("component").agg(F.min("node").alias("core"))
    return scratch.store(
        join_skewed_aggregate(core_nodes, core_ids, ["component"]).select(
            "node", "core"
        )
    )


def _run_nn_descent(
    nodes: DataFrame,
    graph: DataFrame,
    cores: DataFrame | None,
    config: NNDescentConfig,
    scratch: Scratch,
) -> tuple[DataFrame, float | None]:
    """Refine the graph `(node, other, cosine, sweep)`; return its links and the audited recall."""
    is_link = col("cosine") >= config.threshold
    ground_truth = scratch.store(_compute_ground_truth(nodes, config))
    for iteration in range(1, config.max_sweeps + 1):
        # Once a neighbor list is full, a candidate must beat its lowest similarity.
        cutoff = when(count("*") >= config.neighbours, F.min("cosine"))
        cutoffs = graph.groupBy("node").agg(cutoff.alias("bar"))
        nodes_with_cutoffs = nodes.join(cutoffs, "node", "left").fillna(
            _NO_COSINE_CUTOFF, ["bar"]
        )
        group_members = _build_neighbor_groups(graph, config, iteration)
        if cores is not None:
            group_members = group_members.union(
                _build_core_boundary_groups(graph.filter(is_link), cores, config)
            )
        group_pairs = _find_group_candidates(
            group_members.join(nodes_with_cutoffs, "node"), config, iteration
        )
        leaf_pairs = _find_leaf_candidates(nodes_with_cutoffs, config, iteration)
        graph = scratch.replace(
            graph,
            _select_top_neighbors(graph.union(group_pairs).union(leaf_pairs), config),
        )
        last_updates = (
            graph.filter(is_link).groupBy("node").agg(F.max("sweep").alias("sweep"))
        )
        n_linked, n_changed = last_updates.agg(
            count("*"), count_if(col("sweep") == iteration)
        ).first()
        if (
            n_changed <= config.settled_share * n_linked
            or iteration == config.max_sweeps
        ):
            recall = _compute_recall(graph.filter(is_link), ground_truth)
            if recall is None or recall >= config.min_recall:
                links = graph.filter(is_link & (col("node") < col("other")))
                return links.drop("sweep").toDF("a", "b", "cosine"), recall
    raise RuntimeError(
        f"recall stayed below {config.min_recall}; allow more trees or sweeps"
    )


def _select_top_neighbors(
    candidates: DataFrame, config: NNDescentConfig, k: int | None = None
) -> DataFrame:
    """Keep the top `k` neighbors per node, doubling the limit while all of them are links."""
    k = k or config.neighbours
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
    running_link_count = count_if(col("cosine") >= config.threshold).over(rank_window)
    doublings = greatest(ceil(log2((running_link_count + 1) / k)), lit(0))
    return (
        candidates.repartition("node")
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.min("sweep").alias("sweep"))
        .withColumn("fits", row_number().over(rank_window) <= k * F.pow(2, doublings))
        .filter("fits")
        .drop("fits")
    )


def _find_leaf_candidates(
    nodes: DataFrame,
    config: NNDescentConfig,
    iteration: int,
    gather_crowds: bool = False,
) -> DataFrame:
    """Find this iteration's candidate pairs among vectors that share a leaf; see `_search_block`.

    Vectors are sorted by tree path and split into fixed-size blocks and leaves, so the sizes do
    not depend on how the vectors cluster.
    """

    @arrow_udf("array<long>")
    def compute_paths(vectors: pa.Array) -> pa.Array:
        paths = np.zeros((len(vectors), config.dealings), np.int64)
        for rows, matrix in group_by_dimension(vectors):
            for tree in range(config.dealings):
                paths[rows, tree] = tree_paths(matrix, [config.seed, iteration, tree])
        return to_list_array(paths.ravel(), np.full(len(paths), config.dealings))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            block_ids = batch["group"].to_numpy()
            starts = run_starts(block_ids)
            for start, end in zip(starts, [*starts[1:], len(block_ids)]):
                seed = [config.seed, iteration, block_ids[start]]
                for block in _Members.of(batch[start:end]):
                    yield from _search_block(block, config, seed, gather_crowds)

    block_index = floor(monotonically_increasing_id() % (1 << 33) / config.block_size)
    return (
        nodes.select("*", posexplode(compute_paths("vector")).alias("dealing", "path"))
        .repartitionByRange("dealing", "path", "node")
        .sortWithinPartitions("dealing", "path", "node")
        .select(
            (block_index * config.dealings + col("dealing")).alias("group"),
            *_MEMBER_COLUMNS,
        )
        .mapInArrow(search_blocks, _CANDIDATE_SCHEMA)
        .withColumn("sweep", lit(iteration))
    )


def _build_neighbor_groups(
    graph: DataFrame, config: NNDescentConfig, iteration: int
) -> DataFrame:
    """Return `(group, node)` rows grouping each pivot node with its forward and reverse neighbors.

    Every node with a link in a short neighbor list is a pivot. The rest are sampled per iteration,
    since long lists overlap heavily and a list without a link rarely leads to one. Each
    neighborhood is split into tiles, and each pair of tiles forms one comparison group.
    """
    # Links are already stored in both directions. Cap the other edges, whose in-degree is unbounded.
    non_links = graph.filter(col("cosine") < config.threshold)
    order = [desc("cosine"), asc("node")]
    nearest = top_n_per_group(non_links, ["other"], order, config.neighbours, "rank")
    reverse_edges = nearest.select("other", "node", "cosine", "sweep")
    short_list_size = 2 * config.neighbours
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, position = col("size"), col("seat")
    sample_bucket = pmod(xxhash64("node", lit(config.seed), lit(iteration)), size)
    member_ids = when(position == 0, array("other", "node")).otherwise(array("other"))
    tile = floor(position / config.tile_size)
    last_tile = floor((size - 1) / config.tile_size)
    group_id = xxhash64("node", least(tile, "partner"), greatest(tile, "partner"))
    return (
        _select_top_neighbors(graph.union(reverse_edges), config, short_list_size)
        .withColumns(
            {
                "size": count("*").over(full_window),
                "seat": row_number().over(rank_window) - 1,
            }
        )
        .withColumn("linked", F.max("cosine").over(full_window) >= config.threshold)
        .filter(
            (col("linked") & (size <= short_list_size))
            | (sample_bucket < _HOSTS_PER_VECTOR)
        )
        .withColumn("partner", explode(sequence(lit(0), last_tile)))
        .select(group_id.alias("group"), explode(member_ids).alias("node"))
    )


def _build_core_boundary_groups(
    links: DataFrame, cores: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return tiled `(group, node)` rows pairing each node linked to a core with all its members."""
    boundary_nodes = links.join(cores, "node").select("other", "core").distinct()
    members = cores.withColumn("side", lit(0)).union(
        boundary_nodes.withColumn("side", lit(1))
    )
    side, tiles = col("side"), col("tiles")
    tile_counts = array(*(ceil(count_if(side == n) / config.tile_size) for n in (0, 1)))
    cores_with_boundary = (
        members.groupBy("core").agg(tile_counts.alias("tiles")).filter(tiles[1] > 0)
    )
    tile = pmod(xxhash64("node"), tiles[side])
    tile_pair = when(side == 0, array(tile, "partner")).otherwise(
        array("partner", tile)
    )
    return (
        join_skewed_aggregate(members, cores_with_boundary, ["core"])
        .withColumn("partner", explode(sequence(lit(0), tiles[1 - side] - 1)))
        .select(xxhash64(tile_pair, "core").alias("group"), "node")
    )


def _find_group_candidates(
    group_members: DataFrame, config: NNDescentConfig, iteration: int
) -> DataFrame:
    """Within each group, find every member's links and its nearest non-links above its cutoff."""

    def run_local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            for members in _Members.of(batch):
                rows = np.arange(len(members.nodes))
                for comparisons in compare_within_groups(
                    members.matrix, rows, members.groups, members.cores
                ):
                    yield members.offers(
                        *comparisons.pairs(comparisons.cosines >= config.threshold)
                    )
                    yield members.near_misses(comparisons, config)

    return (
        group_members.select("group", *_MEMBER_COLUMNS)
        .repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(run_local_join, _CANDIDATE_SCHEMA)
        .withColumn("sweep", lit(iteration))
    )


class _Members(NamedTuple):
    """Group members with vectors of the same dimension, stored as the rows of `matrix`."""

    groups: np.ndarray
    nodes: np.ndarray
    cores: np.ndarray
    bars: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Iterator["_Members"]:
        for rows, matrix in group_by_dimension(batch["vector"]):
            yield cls(
                *(column.to_numpy()[rows] for column in batch.columns[:4]), matrix
            )

    def offers(
        self,
        rows: np.ndarray,
        neighbors: np.ndarray,
        similarities: np.ndarray | pa.Array,
    ) -> pa.RecordBatch:
        columns = [self.nodes[rows], self.nodes[neighbors], similarities]
        return pa.record_batch(columns, ["node", "other", "cosine"])

    def near_misses(
        self, comparisons: Comparisons, config: NNDescentConfig
    ) -> pa.RecordBatch:
        """Return each row's nearest neighbors above its cutoff but below the link threshold."""
        nearest = comparisons.nearest(config.neighbours)
        above_cutoff = nearest.cosines > self.bars[nearest.rows, None]
        return self.offers(
            *nearest.pairs(above_cutoff & (nearest.cosines < config.threshold))
        )


def _search_block(
    block: _Members, config: NNDescentConfig, seed: list[int], gather_crowds: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's links and nearest neighbors, deduplicated across all its leaves.

    With `gather_crowds`, a vector linked to at least half a leaf is marked as dense, and links
    between dense vectors are omitted. Each dense vector instead gets one row with a null cosine
    that points to the first vector of its cluster in the block.
    """
    all_rows = np.arange(len(block.nodes))
    leaves = np.zeros((config.trees, len(all_rows)), np.int32)
    shape = len(all_rows), config.trees * config.neighbours
    candidates = Comparisons(
        all_rows, np.zeros(shape, np.int64), np.full(shape, -np.inf)
    )
    is_dense = np.zeros(len(all_rows), bool)
    cluster_roots = all_rows.copy()
    for tree, leaf_ids in enumerate(leaves):
        order = tree_paths(block.matrix, [*seed, tree + 1]).argsort(kind="stable")
        leaf_ids[order] = all_rows // config.leaf_size
        previous_leaves = leaves[:tree]
        for comparisons in compare_within_groups(
            block.matrix, order, leaf_ids[order], block.cores
        ):
            is_link = comparisons.cosines >= config.threshold
            rows, neighbors, similarities = comparisons.pairs(is_link)
            is_new = (previous_leaves[:, rows] != previous_leaves[:, neighbors]).all(
                axis=0
            )
            if gather_crowds:
                is_dense[comparisons.rows] |= (
                    2 * is_link.sum(axis=1) >= config.leaf_size
                )
                both_dense = is_dense[rows] & is_dense[neighbors]
                union_sets(cluster_roots, rows[both_dense], neighbors[both_dense])
                is_new &= ~both_dense
            yield block.offers(rows[is_new], neighbors[is_new], similarities[is_new])

            rows, neighbors, similarities = comparisons.nearest(config.neighbours)
            is_new = (
                previous_leaves[:, rows, None] != previous_leaves[:, neighbors]
            ).all(axis=0)
            slots = rows[:, None], tree * config.neighbours + np.arange(
                neighbors.shape[1]
            )
            candidates.others[slots], candidates.cosines[slots] = neighbors, np.where(
                is_new, similarities, -np.inf
            )
    yield block.near_misses(candidates, config)
    yield block.offers(
        all_rows[is_dense],
        cluster_roots[is_dense],
        pa.nulls(is_dense.sum(), pa.float64()),
    )


def _compute_ground_truth(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Compute exact `(node, true_links)` counts for sampled nodes with links outside their core.

    The sample size doubles each round, up to `block_size`. The hash is one-to-one on node ids, so
    each node is sampled at most once.
    """
    vectors = nodes.select("node", "core", "vector")
    hashed = unsampled = vectors.withColumn("lot", xxhash64("node", lit(config.seed)))
    link_counts, sample_size = [], config.audit_size
    while (sample := unsampled.orderBy("lot").limit(sample_size).toArrow()).num_rows:
        link_counts += _count_exact_links(vectors, sample, config)
        if len(link_counts) >= config.audit_linked or sample.num_rows < sample_size:
            break
        unsampled = hashed.filter(col("lot") > sample["lot"][-1].as_py())
        sample_size = max(sample_size, min(2 * sample_size, config.block_size))
    return literal_dataframe(
        nodes.sparkSession, link_counts, "node long, true_links long"
    )


def _count_exact_links(
    vectors: DataFrame, sample: pa.Table, config: NNDescentConfig
) -> list[dict]:
    """Return `node` and `true_links` for each sampled vector with links outside its core."""
    node_ids = sample["node"].to_numpy()
    core_ids = sample["core"].to_numpy()
    matrices = group_by_dimension(sample["vector"].combine_chunks())
    sc = vectors.sparkSession.sparkContext
    queries_by_dimension = sc.broadcast(
        {m.shape[1]: (query_rows, m) for query_rows, m in matrices}
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(node_ids), np.int64)
        for batch in batches:
            for rows, matrix in group_by_dimension(batch["vector"]):
                query_rows, queries = queries_by_dimension.value.get(
                    matrix.shape[1], (rows[:0], matrix[:0])
                )
                other_cores = batch["core"].to_numpy()[rows]
                for block in slice_by_size(
                    np.full(len(rows), len(query_rows)), COSINES_AT_ONCE
                ):
                    is_link = cosines(queries, matrix[block]) >= config.threshold
                    link_counts[query_rows] += (
                        is_link & (core_ids[query_rows, None] != other_cores[block])
                    ).sum(axis=1)
        yield pa.record_batch(
            {"node": node_ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    partial_counts = vectors.mapInArrow(count_links, "node long, links long")
    totals = (
        partial_counts.groupBy("node").agg(F.sum("links").alias("true_links")).toArrow()
    )
    queries_by_dimension.destroy()
    return totals.to_pylist()


def _compute_recall(links: DataFrame, ground_truth: DataFrame) -> float | None:
    recall_sum = (
        links.join(broadcast(ground_truth), "node")
        .agg(F.sum(1 / col("true_links")))
        .first()[0]
    )
    n_audited = ground_truth.count()
    return min(round((recall_sum or 0) / n_audited, 9), 1.0) if n_audited else None


def _summarize(vectors: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    directed_edges = links.select("a", "b").union(links.select("b", "a"))
    neighbor_counts = (
        directed_edges.join(nodes.select(col("node").alias("b"), "copies"), "b")
        .groupBy(col("a").alias("node"))
        .agg(F.sum("copies").alias("reached"))
    )
    components = connected_components(
        links.select("a", "b").union(nodes.select("node", "core"))
    )
    core_sizes = nodes.groupBy("core").agg(F.sum("copies").alias("copies"))
    with_core_sizes = join_skewed_aggregate(
        nodes.select("node", "core"), core_sizes, ["core"]
    )
    node_stats = with_core_sizes.join(neighbor_counts, "node", "left").join(
        components, "node", "left"
    )
    representative_id = coalesce("node", "vec_id")
    component_id = coalesce("component", representative_id)
    vector_to_node = vectors.join(nodes, "vector", "left").select("vec_id", "node")
    return (
        join_skewed_aggregate(vector_to_node, node_stats, ["node"], "left")
        .fillna({"copies": 1, "reached": 0})
        .select(
            "vec_id",
            (col("copies") - 1 + col("reached")).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            representative_id.alias("representative_id"),
            coalesce("core", "vec_id").alias("core_id"),
        )
    )
