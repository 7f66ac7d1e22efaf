"""Distance-based clustering of the positions within each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from snapflow.functions.geo import EARTH_RADIUS_M


def proximity_groups(latitudes: Column, longitudes: Column, within_m: float) -> Column:
    """Label each position in the coordinate arrays with the index of its cluster's first position.

    Clusters are connected components, with edges between positions at most `within_m` metres apart.
    """

    @F.arrow_udf("array<bigint>")
    def assign_clusters(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        row_ids = pc.list_parent_indices(latitude).to_numpy()
        lat, lon = (
            np.radians(coords.flatten().to_numpy()) for coords in (latitude, longitude)
        )
        points = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        edges = _spanning_edges(
            row_ids, points, 2 * np.sin(within_m / EARTH_RADIUS_M / 2)
        )
        offsets = latitude.offsets.to_numpy() - latitude.offsets[0].as_py()
        labels = component_labels(len(row_ids), *edges)
        return pa.ListArray.from_arrays(offsets, labels - offsets[row_ids])

    return assign_clusters(latitudes, longitudes)


def component_labels(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest zero-based node id in its connected component."""
    labels = np.arange(node_count)
    while not np.array_equal(left := labels[sources], right := labels[targets]):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents
    return labels


def _spanning_edges(
    row_ids: np.ndarray, points: np.ndarray, max_chord: float
) -> np.ndarray:
    """Return edges that span each cluster, without comparing all pairs in a row or dense region.

    Points are bucketed into cubes whose diagonal is the distance threshold, so points in the same
    cube are connected without a distance check. Only cubes at most two grid steps apart can be
    connected, and one edge per pair of cubes is enough.
    """
    cubes = np.column_stack(
        [row_ids, np.floor(points * np.sqrt(3) / max_chord).astype(np.int64)]
    )
    order = np.lexsort(cubes.T[::-1])
    is_cube_start = np.diff(cubes[order], axis=0, prepend=-1).any(axis=1)
    bounds = np.append(np.flatnonzero(is_cube_start), len(order))
    representatives = order[is_cube_start]
    has_multiple_points = np.diff(bounds) > 1

    def is_near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[left] - points[right], axis=-1) <= max_chord

    def has_near_pair(cube_a: int, cube_b: int) -> bool:
        candidates = order[bounds[cube_b] : bounds[cube_b + 1]]
        return any(
            is_near(i, candidates).any()
            for i in order[bounds[cube_a] : bounds[cube_a + 1]]
        )

    edges = [np.stack([order, representatives[np.cumsum(is_cube_start) - 1]])]
    for pairs in _neighbouring_cubes(cubes[representatives]):
        is_connected = is_near(*representatives[pairs])
        # Most cubes hold one point. Only multi-point cubes can have a closer pair to check.
        unresolved = np.flatnonzero(
            ~is_connected & has_multiple_points[pairs].any(axis=0)
        )
        is_connected[unresolved] = [
            has_near_pair(*pair) for pair in pairs[:, unresolved].T
        ]
        edges.append(representatives[pairs[:, is_connected]])
    return np.concatenate(edges, axis=1)


def _neighbouring_cubes(cubes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for sorted cubes in the same row, at most two grid steps apart.

    Each cube is compared with successive cubes until they are out of range on the first axis.
    """
    active, offset = np.arange(len(cubes)), 1
    while len(active := active[active + offset < len(cubes)]):
        deltas = np.abs(cubes[active + offset] - cubes[active])
        in_range = (deltas[:, 0] == 0) & (deltas[:, 1] <= 2)
        matches = active[in_range & (deltas[:, 2:] <= 2).all(axis=1)]
        yield np.stack([matches, matches + offset])
        active, offset = active[in_range], offset + 1
