"""Polyline simplification: reduce a track to the fewest points within a distance tolerance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snapflow.functions.geo import EARTH_RADIUS_M

# These limit memory usage per search step, not the search range.
_ORIGIN_BATCH_SIZE = 4_096
_PAIR_BATCH_SIZE = 32_768


def simplify_track(latitudes: Column, longitudes: Column, tolerance_m: float) -> Column:
    """Return the indexes of the fewest points to keep from a track's two coordinate arrays.

    The endpoints are always kept, and every dropped point is within `tolerance_m` of the
    great-circle segment between the retained points on either side of it.
    """

    @F.arrow_udf("array<int>")
    def simplify(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        lat, lon = np.radians([latitude.flatten(), longitude.flatten()])
        points = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        lengths = latitude.value_lengths().to_numpy()
        bounds = np.append(0, lengths.cumsum())
        vertices = _find_min_vertex_paths(points, bounds, tolerance_m / EARTH_RADIUS_M)
        indexes = vertices - bounds[:-1].repeat(lengths)[vertices]
        return pa.ListArray.from_arrays(
            vertices.searchsorted(bounds), indexes.astype("i4")
        )

    return simplify(latitudes, longitudes)


def _find_min_vertex_paths(
    points: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run a breadth-first search on all tracks' shortcut graphs at once (Imai and Iri, 1988)."""
    track_ends = (bounds[1:] - 1).repeat(np.diff(bounds))
    parents = np.full(len(points), -1)
    frontier = bounds[:-1]
    parents[frontier] = frontier
    while len(frontier := frontier[parents[track_ends[frontier]] < 0]):
        next_frontier = []
        for batch in np.array_split(frontier, 1 + len(frontier) // _ORIGIN_BATCH_SIZE):
            for origins, targets, is_farthest in _find_valid_rays(
                points, batch, track_ends, tolerance
            ):
                for ray in np.flatnonzero(parents[targets] < 0):
                    origin, target = origins[ray], targets[ray]
                    if parents[target] < 0 and (
                        is_farthest[ray]
                        or _is_overshoot_within_tolerance(
                            points[origin : target + 1], tolerance
                        )
                    ):
                        parents[target] = origin
                        next_frontier.append(target)
        frontier = np.array(next_frontier)
    path = [bounds[1:] - 1]
    while len(non_roots := path[-1][parents[path[-1]] != path[-1]]):
        path.append(parents[non_roots])
    return np.sort(np.concatenate(path))


def _find_valid_rays(
    points: np.ndarray, origins: np.ndarray, track_ends: np.ndarray, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield rays from origins through later points, within `tolerance` of all points in between.

    Each point defines a cone of valid bearings, and a ray must lie in the cones of all preceding
    points (Chan and Chin, 1996). The scan from each origin has no fixed lookahead limit: it
    continues until the intersection of the cones is empty or the track ends.
    """
    east = np.cross([0, 0, 1], points[origins])
    east /= np.linalg.norm(east, axis=1, keepdims=True)
    basis = east + 1j * np.cross(points[origins], east)
    # Per-origin state: the first constraining direction, the cone around it, and the max distance.
    heading = np.zeros((len(origins), 1), complex)
    low, high, max_distance = (
        np.full((len(origins), 1), initial) for initial in (-np.inf, np.inf, 0.0)
    )
    num_scanned = 0
    while len(origins):
        steps = min(_PAIR_BATCH_SIZE // len(origins), 8 + num_scanned)
        targets = origins[:, None] + np.arange(num_scanned + 1, num_scanned + steps + 1)
        deltas = points.take(targets, axis=0, mode="clip") - points[origins, None]
        offset = np.einsum("opd,od->op", deltas, basis)
        distance = np.linalg.norm(deltas, axis=2)
        is_constraint = distance > tolerance
        first_constraint = np.take_along_axis(
            offset * is_constraint, is_constraint.argmax(1, keepdims=True), 1
        )
        heading = np.where(heading == 0, first_constraint, heading)
        bearing = np.angle(offset * heading.conj())
        half_angle = np.where(
            is_constraint,
            np.arcsin(tolerance / np.maximum(distance, tolerance)),
            np.inf,
        )
        low = np.maximum(low, np.maximum.accumulate(bearing - half_angle, axis=1))
        high = np.minimum(high, np.minimum.accumulate(bearing + half_angle, axis=1))
        max_distance = np.maximum(max_distance, np.maximum.accumulate(distance, axis=1))
        is_valid = (
            (low <= bearing)
            & (bearing <= high)
            & (max_distance <= distance + tolerance)
        )
        valid_rays = np.nonzero(is_valid & (targets <= track_ends[origins, None]))
        yield origins[valid_rays[0]], targets[valid_rays], (distance == max_distance)[
            valid_rays
        ]

        is_active = (low[:, -1] <= high[:, -1]) & (targets[:, -1] < track_ends[origins])
        origins, basis, heading = (
            origins[is_active],
            basis[is_active],
            heading[is_active],
        )
        low, high, max_distance = (
            state[is_active, -1:] for state in (low, high, max_distance)
        )
        num_scanned += steps


def _is_overshoot_within_tolerance(points: np.ndarray, tolerance: float) -> bool:
    """Check that all points beyond the shortcut's endpoint are within `tolerance` of it."""
    deltas = points - points[-1]
    overshoots = deltas[deltas @ deltas[0] <= 0]
    return np.einsum("pd,pd->p", overshoots, overshoots).max() <= tolerance**2
