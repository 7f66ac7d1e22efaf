"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

Each node routes points farther than `limit` from its vantage point to the outer branch, and points
within `limit + radius` to the inner branch, so the branches overlap. By the triangle inequality,
any two points within `radius` of each other share a branch, so there is no need to search across
branches.

The top of the tree is built from a sample and partitions the fingerprints into overlapping shards.
Each task keeps splitting its own shard. The sample only affects load balance, never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.proximity import component_labels

_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 250_000
_LEAF_POINTS = 256
_VANTAGE_TRIES = 8
# Maximum fraction of a node's pairs that may remain after a split. In a dense cluster the branches
# overlap so much that splitting saves no work, but it is still worth distributing across tasks.
_WORTH_SPLITTING, _WORTH_SHARDING = 0.85, 0.97
_NODE = np.dtype([("vantage", np.uint64), ("limit", np.int16), ("inner", np.int32)])


def find_close_pairs(
    fingerprints: DataFrame,
    radius: int,
    spanning: bool = False,
    shard_size: int = 250_000,
) -> DataFrame:
    """Return the (`source`, `target`) pairs of fingerprints that differ in at most `radius` bits.

    `fingerprints` must have distinct BIGINT values in `fingerprint`. With `spanning`, each shard
    emits only one edge per fingerprint, linking it to the smallest fingerprint in its connected
    component. This preserves the components and keeps the output small even when they are dense.
    """
    sc = fingerprints.sparkSession.sparkContext
    points = fingerprints.select("fingerprint")
    num_points = max(points.count(), 1)
    num_shards = max(num_points / shard_size, 2 * sc.defaultParallelism)
    sample_modulus = max(
        num_points // min(int(num_shards * _SAMPLE_PER_SHARD), _MAX_SAMPLE), 4
    )
    sample = points.where(
        F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0
    ).toArrow()
    tree = sc.broadcast(_build_tree(_to_uint64(sample["fingerprint"]), radius))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, members in _route_to_leaves(
                tree.value, _to_uint64(batch["fingerprint"]), radius
            ):
                yield pa.record_batch(
                    {"shard": shard, "fingerprint": members.view(np.int64)}
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        edges = pairs_within(_to_uint64(shard["fingerprint"]), radius, spanning).view(
            np.int64
        )
        return pa.table({"source": edges[0], "target": edges[1]})

    sharded = points.mapInArrow(assign_shards, "shard INT, fingerprint BIGINT")
    return (
        sharded.groupBy("shard")
        .applyInArrow(search_shard, "source BIGINT, target BIGINT")
        .distinct()
    )


def pairs_within(points: np.ndarray, radius: int, spanning: bool = False) -> np.ndarray:
    """Return the close pairs among distinct `points` as a 2 x N array, possibly with duplicates."""
    reduce_pairs = _spanning_pairs if spanning else np.asarray
    results = [np.empty((2, 0), np.uint64)]
    stack = [np.sort(points)]
    while stack:
        members = stack.pop()
        if len(members) > _LEAF_POINTS and (
            split := _choose_split(members, radius, _WORTH_SPLITTING)
        ):
            stack += _partition_points(members, *split, radius)
            continue
        for start in range(0, len(members), _LEAF_POINTS):
            block = members[start : start + _LEAF_POINTS]
            candidates = members[start:]
            matches = np.flatnonzero(
                np.bitwise_count(block[:, None] ^ candidates) <= radius
            )
            if len(matches) > len(block):
                pairs = candidates[np.stack(np.divmod(matches, len(candidates)))]
                results.append(reduce_pairs(pairs[:, pairs[0] < pairs[1]]))
    return reduce_pairs(np.concatenate(results, axis=1))


def _choose_split(
    points: np.ndarray, radius: int, max_fraction: float
) -> tuple[int, int] | None:
    """Return a vantage point and limit that leave under `max_fraction` of the pairs, or None."""
    for vantage in points[:: -(-len(points) // _VANTAGE_TRIES)]:
        cum_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + radius
        ).cumsum()
        inner = cum_counts[radius:] / len(points)
        outer = 1 - cum_counts[:65] / len(points)
        pair_fraction = inner**2 + outer**2
        if pair_fraction.min() < max_fraction:
            return vantage, int(pair_fraction.argmin())
    return None


def _partition_points(
    points: np.ndarray, vantage: int, limit: int, radius: int
) -> list[np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return [points[distances <= limit + radius], points[distances > limit]]


def _build_tree(sample: np.ndarray, radius: int) -> np.ndarray:
    """Build the top tree as a node array. The outer child is at `inner + 1`; leaves have `inner` 0."""
    nodes, stack = {}, [(0, np.sort(sample))]
    num_nodes = 1
    while stack:
        node_id, members = stack.pop()
        if len(members) > _SAMPLE_PER_SHARD and (
            split := _choose_split(members, radius, _WORTH_SHARDING)
        ):
            nodes[node_id] = (*split, num_nodes)
            stack += enumerate(_partition_points(members, *split, radius), num_nodes)
            num_nodes += 2
    return np.array(
        [nodes.get(node_id, (0, 0, 0)) for node_id in range(num_nodes)], _NODE
    )


def _route_to_leaves(
    tree: np.ndarray, points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (leaf ids, points) for the points that reach a leaf at each level of the tree."""
    node_ids = np.zeros(len(points), np.int32)
    while len(points):
        is_leaf = tree["inner"][node_ids] == 0
        yield node_ids[is_leaf], points[is_leaf]
        nodes = tree[node_ids[~is_leaf]]
        points = points[~is_leaf]
        distances = np.bitwise_count(points ^ nodes["vantage"])
        is_inner = distances <= nodes["limit"] + radius
        is_outer = distances > nodes["limit"]
        node_ids = np.concatenate(
            [nodes["inner"][is_inner], nodes["inner"][is_outer] + 1]
        )
        points = np.concatenate([points[is_inner], points[is_outer]])


def _spanning_pairs(pairs: np.ndarray) -> np.ndarray:
    points, endpoints = np.unique(pairs, return_inverse=True)
    roots = points[component_labels(len(points), *endpoints.reshape(pairs.shape))]
    return np.stack([roots, points])[:, roots != points]


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
