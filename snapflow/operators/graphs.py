"""Connected components and shortest paths for many graphs at once, one graph per key.

Both algorithms are iterative and use the same approach regardless of graph size. Each iteration is
checkpointed to shared scratch storage, so losing an executor recomputes at most one iteration.

Edges are read several times, so callers should materialize them if they are expensive to compute.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflow.operators.rows import keep_first, allow_skew_join
from snapflow.session import materialize, successive_tables

BLOCK_EDGES = 10_000

_EDGE = ("source", "target", "duration", "departs")
_ARRIVAL = ("time", "hops", "node")


def connected_components(edges_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the keys, `node` and `component` (the component's minimum node) for every node.

    `edges_df` must contain the keys, `source` and `target`, all non-null. Edges are undirected. Use
    a self-loop to include an isolated node.

    Large-star and small-star steps (Kiveris et al., 2014) turn each component into a star around
    its minimum node. The number of iterations is logarithmic in the length of the longest path.
    """

    def select_edges(df: DataFrame, *endpoints: Column | str) -> DataFrame:
        return (
            df.select(*keys, *endpoints)
            .toDF(*keys, "node", "other")
            .where("node != other")
        )

    def with_min_neighbour(edges: DataFrame) -> DataFrame:
        min_neighbours = edges.groupBy("node", *keys).agg(
            F.least("node", F.min("other")).alias("lowest")
        )
        return edges.join(allow_skew_join(min_neighbours), ["node", *keys])

    def add_reverse_edges(edges: DataFrame) -> DataFrame:
        return edges.union(select_edges(edges, "other", "node"))

    def has_converged(edges: DataFrame) -> bool:
        by_node = add_reverse_edges(edges).groupBy("node", *keys)
        bounds = by_node.agg(
            F.min("other").alias("lowest"), F.max("other").alias("highest")
        )
        return bounds.where("lowest < node AND lowest != highest").count() == 0

    edges = select_edges(
        edges_df, F.greatest("source", "target"), F.least("source", "target")
    )
    checkpoint = successive_tables("stars")
    while not has_converged(edges):
        neighbours = with_min_neighbour(add_reverse_edges(edges))
        large_stars = select_edges(neighbours.where("other > node"), "other", "lowest")
        small_stars = select_edges(
            with_min_neighbour(large_stars),
            F.explode(F.array("node", "other")),
            "lowest",
        )
        edges = checkpoint(small_stars.distinct())
    nodes = edges_df.select(*keys, F.explode(F.array("source", "target")).alias("node"))
    labelled = edges.union(nodes.withColumn("other", F.col("node")))
    return labelled.groupBy(*keys, "node").agg(F.min("other").alias("component"))


def shortest_paths(
    edges: DataFrame,
    origins: DataFrame,
    keys: Sequence[str],
    cluster_by: Column | None = None,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return the keys, `origin`, `node`, earliest arrival `time` and `hops` per reachable node.

    `edges` contains the keys, `source`, `target`, a positive `duration` and `departs`. An edge with
    a null `departs` can be traversed at any time; otherwise `source` must be reached by `departs`.
    `origins` has one row per key, with `origin` and the `start` time. If no edge has a departure
    time, `hops` is the minimum edge count among the fastest paths. Times are BIGINT.

    Edges are partitioned into blocks of about `block_edges`. Each iteration runs a full search
    within each block and propagates only improved boundary nodes to other blocks, so a path costs
    one iteration per block crossing rather than per edge. `cluster_by` groups edges that tend to be
    traversed together, such as by route or minute. Clusters are kept in order and co-located as far
    as the block size allows.
    """
    block_keys = ["block", *keys]
    blocks = materialize(
        _assign_edge_blocks(edges, keys, cluster_by, block_edges), "edge-blocks"
    )
    entry_nodes = blocks.select(*block_keys, F.col("source").alias("node")).distinct()
    origins = materialize(origins.select(*keys, "origin", "start"), "origins")
    zero_hops = F.lit(0).cast("bigint")
    sentinel_block = F.lit(-1).cast("bigint")
    reached = origins.select(sentinel_block, *keys, "start", zero_hops, "origin").toDF(
        *block_keys, *_ARRIVAL
    )
    schema = reached.schema

    def relax_block(frontier: pa.Table, local_edges: pa.Table) -> pa.Table:
        arrivals = dict(
            zip(_ARRIVAL, zip(*_shortest_paths_in_block(frontier, local_edges)))
        )
        key_columns = {
            name: pa.repeat(frontier[name][0], len(arrivals["node"]))
            for name in block_keys
        }
        return pa.table(key_columns | arrivals)

    checkpoint = successive_tables("paths")
    improved = reached
    while True:
        propagated = improved.withColumnRenamed("block", "found_in").join(
            entry_nodes, ["node", *keys]
        )
        frontier = propagated.where("block != found_in").select(*block_keys, *_ARRIVAL)
        if frontier.isEmpty():
            break
        active_blocks = blocks.join(frontier, block_keys, "left_semi").toDF(
            *blocks.columns
        )
        candidates = (
            frontier.groupBy(block_keys)
            .cogroup(active_blocks.groupBy(block_keys))
            .applyInArrow(relax_block, schema)
        )
        existing = reached.withColumn("is_new", F.lit(False))
        arrivals = existing.union(candidates.withColumn("is_new", F.lit(True)))
        best = checkpoint(
            keep_first(arrivals, ["node", *keys], "time", "hops", "is_new")
        )
        reached = best.drop("is_new")
        improved = best.where("is_new")
    return reached.join(origins, list(keys)).select(
        *keys, "origin", "node", "time", "hops"
    )


def _assign_edge_blocks(
    edges: DataFrame, keys: Sequence[str], cluster_by: Column | None, block_size: int
) -> DataFrame:
    """Hash edges into consecutive offset ranges, one per cluster, and split into equal blocks."""
    clustered = edges.select(
        *keys,
        *_EDGE,
        F.struct(F.lit(0) if cluster_by is None else cluster_by).alias("line"),
    )
    end_offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("line"))
    clusters = (
        clustered.groupBy(*keys, "line").count().withColumn("line_end", end_offset)
    )
    offset = F.col("line_end") - 1 - F.pmod(F.xxhash64(*_EDGE), F.col("count"))
    return clustered.join(clusters, [*keys, "line"]).select(
        F.floor(offset / block_size).alias("block"), *keys, *_EDGE
    )


def _shortest_paths_in_block(frontier: pa.Table, edges: pa.Table) -> list[tuple]:
    """Run multi-source Dijkstra on one block and return the earliest arrival per reachable node."""

    def iter_rows(table: pa.Table, columns: Sequence[str]) -> zip:
        return zip(*(table[name].to_pylist() for name in columns))

    adjacency = defaultdict(list)
    for source, *edge in iter_rows(edges, _EDGE):
        adjacency[source].append(edge)
    visited = {}
    queue = sorted(iter_rows(frontier, _ARRIVAL))
    while queue:
        time, hops, node = arrival = heapq.heappop(queue)
        if node in visited:
            continue
        visited[node] = arrival
        for target, duration, departs in adjacency[node]:
            departure_time = time if departs is None else departs
            if target not in visited and time <= departure_time:
                heapq.heappush(queue, (departure_time + duration, hops + 1, target))
    return list(visited.values())
