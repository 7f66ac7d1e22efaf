"""Slow, plain Python versions of what the jobs compute, to check them against."""

import math
import random
from itertools import combinations

from pyspark.sql import DataFrame

from tests.builders import in_order, snapshot, values, vehicle

EARTH_RADIUS_M = 6_371_000


def random_snapshots(seed: int, per_feed: int = 30) -> list[dict]:
    """Made-up vehicle snapshots whose keys rest, move, vanish, return, repeat and hold nulls."""
    chance = random.Random(seed)
    keys = [("v1", "t1"), ("v1", None), (None, None), ("v2", "t1")]
    rows = []
    for data_id in ("f", "g"):
        version, latitudes = 0, dict.fromkeys(keys, 51.0)
        for _ in range(per_feed):
            latitudes[chance.choice(keys)] = chance.choice([51.0, 52.0, None])
            listed = [key for key in keys if chance.random() < 0.9]
            listed += chance.sample(keys, chance.randint(0, 1))
            entities = [
                vehicle(*key, latitudes[key], sent=chance.choice([5] * 8 + [6, "soon"]))
                for key in listed
            ]
            rows.append(
                snapshot(version, chance.choice([entities] * 14 + [[], None]), data_id)
            )
            version += chance.choice([1, 30, 30, 1_800, 3_600, 200_000])
    return rows


def deduplicate_snapshot(row: dict) -> dict[tuple, tuple]:
    """A vehicle snapshot as the report time and latitude that count for each trip and vehicle."""
    state = {}
    for entity in row["entity"] or []:
        report = entity["vehicle"]
        key = (report["trip"]["tripId"], report["vehicle"]["id"])
        sent = (
            int(report["timestamp"]) if (report["timestamp"] or "").isdigit() else None
        )
        if key not in state or (sent or -1) >= (state[key][0] or -1):
            state[key] = (sent, report["position"]["latitude"])
    return state


def build_reference_history(
    snapshots: list[dict], track_time: bool = True
) -> list[tuple]:
    """The vehicle history, one snapshot after the other, in the form of `history_values`."""
    rows, open_rows = [], {}
    distinct = {(row["data_id"], row["version"]): row for row in snapshots}
    for (data_id, version), row in sorted(distinct.items()):
        before = open_rows.get(data_id, {})
        still_open = {}
        for key, (sent, latitude) in deduplicate_snapshot(row).items():
            old = before.get(key)
            if (
                old
                and old["latitude"] == latitude
                and (old["sent"] == sent or not track_time)
            ):
                still_open[key] = before.pop(key)
            else:
                still_open[key] = {
                    "key": (data_id, *key),
                    "start": version,
                    "end": None,
                }
                rows.append(still_open[key])
            still_open[key].update(sent=sent, latitude=latitude)
        for ended in before.values():
            ended["end"] = version
        open_rows[data_id] = still_open
    return in_order(
        (*r["key"], r["sent"], r["latitude"], r["start"], r["end"]) for r in rows
    )


def collect_history_rows(history: DataFrame) -> list[tuple]:
    """The rows of a vehicle history as tuples of key, report time, latitude, start and end."""
    return values(
        history,
        "data_id",
        "trip_id",
        "vehicle_id",
        "unix_seconds(position_update_ts)",
        "vehicle_latitude",
        "unix_seconds(__START_AT)",
        "unix_seconds(__END_AT)",
    )


def find_connected_components(nodes, links) -> dict:
    """The least node that each node is connected to."""
    groups = {node: {node} for node in nodes}
    for one, other in links:
        joined = groups[one] | groups[other]
        groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


def great_circle_distance_m(one: tuple, other: tuple) -> float:
    """The great-circle distance between two pairs of latitude and longitude."""
    return (
        EARTH_RADIUS_M
        * 2
        * math.asin(min(1, math.dist(_to_unit_vector(one), _to_unit_vector(other)) / 2))
    )


def distance_to_segment_m(place: tuple, start: tuple, end: tuple) -> float:
    """The distance from a place to the nearest point of a great-circle segment."""
    point, first, last = map(_to_unit_vector, (place, start, end))
    pole = _cross(first, last)
    if _dot(_cross(first, point), pole) > 0 and _dot(_cross(point, last), pole) > 0:
        return EARTH_RADIUS_M * abs(math.asin(_dot(point, pole) / math.hypot(*pole)))
    return min(
        great_circle_distance_m(place, start), great_circle_distance_m(place, end)
    )


def is_segment_within_tolerance(
    track: list[tuple], first: int, last: int, tolerance_m: float
) -> bool:
    """Whether all places between two of a track are close to the segment that joins those."""
    ends = track[first], track[last]
    return all(
        distance_to_segment_m(place, *ends) <= tolerance_m
        for place in track[first + 1 : last]
    )


def min_simplified_point_count(track: list[tuple], tolerance_m: float) -> int:
    """The least number of places that describe a track, by trying every shortcut."""
    needed = list(range(1, len(track) + 1))
    for first, last in combinations(range(len(track)), 2):
        if needed[first] + 1 < needed[last] and is_segment_within_tolerance(
            track, first, last, tolerance_m
        ):
            needed[last] = needed[first] + 1
    return needed[-1]


def _to_unit_vector(place: tuple) -> tuple:
    north, east = map(math.radians, place)
    return (
        math.cos(north) * math.cos(east),
        math.cos(north) * math.sin(east),
        math.sin(north),
    )


def _cross(a: tuple, b: tuple) -> tuple:
    return (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )


def _dot(a: tuple, b: tuple) -> float:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]
