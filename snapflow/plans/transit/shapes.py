"""Infer route shapes, which the feeds do not publish, from the GPS traces of many trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.geo import distance_m
from snapflow.functions.times import LOCAL_ZONE
from snapflow.operators.entities import stop_updates, with_service_day
from snapflow.operators.quantiles import integer_quantile
from snapflow.operators.rows import keep_last, force_shuffle_join
from snapflow.operators.time_joins import interval_join
from snapflow.plans.transit.arrivals import (
    CALL_FIELDS,
    CALL_KEY,
    LISTING_ORDER,
    TRIP_KEY,
    is_observed,
    build_legs,
)
from snapflow.plans.transit.places import compute_median_positions, extract_trip_reports
from snapflow.session import materialize
from snapflow.sources.recordings import read_table, read_trips
from snapflow.sources.registry import with_agency

_DIRECTION_KEY = ["agency_id", "route_id", "last_stop_id"]
_LEG_KEY = [*_DIRECTION_KEY, "stop_sequence"]
_POINT_COLUMNS = ("latitude", "longitude")

# Time bin width for joining reports to legs, a few times the typical leg duration.
_LEG_TIME_BIN_S = 600
# A point this much further from its neighbours than they are apart is an outlier, not a road bend.
_SPIKE_THRESHOLD_M = 500


def infer_shapes(
    trip_snapshots: DataFrame,
    vehicle_snapshots: DataFrame,
    feeds: DataFrame,
    segment_duration_s: int = 15,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Infer the shape of each route and direction as points with a 1-based `point_index`.

    Direction is identified by the terminal stop, `last_stop_id`. Each leg is split into segments
    that typically take `segment_duration_s`, and each point is the median position of a segment's
    reports. Segments without reports produce no point.
    """
    legs = materialize(
        with_agency(_extract_directed_legs(trip_snapshots, zone), feeds),
        "directed-legs",
    )
    matched_reports = _match_reports_to_legs(
        extract_trip_reports(vehicle_snapshots, feeds), legs, segment_duration_s
    )
    return _build_paths(
        compute_median_positions(
            matched_reports, [*_LEG_KEY, "leg_part"], count_as="reports"
        )
    )


def _extract_directed_legs(snapshots: DataFrame, zone: str) -> DataFrame:
    """Return the legs of trips with a known route and `last_stop_id`, even if that stop is skipped.

    First stops have no arrival time, so they fall back to the departure time.
    """
    fields = ("trip_id", "route_id", "stop_sequence", "stop_id", "arrival", "departure")
    updates = stop_updates(with_service_day(snapshots, zone), *fields).where(
        "trip_id IS NOT NULL"
    )
    last_stop = F.max_by("stop_id", F.struct(*LISTING_ORDER)).over(
        Window.partitionBy(*TRIP_KEY)
    )
    calls = (
        keep_last(updates, CALL_KEY, *LISTING_ORDER)
        .withColumns(
            {"last_stop_id": last_stop, "arrival": F.coalesce("arrival", "departure")}
        )
        .dropna(subset=["route_id", "stop_sequence", "last_stop_id"])
    )
    return build_legs(calls.where(is_observed()), "last_stop_id")


def _match_reports_to_legs(
    reports: DataFrame, legs: DataFrame, segment_duration_s: int
) -> DataFrame:
    """Join each report to its trip's current leg and derive `leg_part` from the elapsed time."""
    segment_count = F.ceil(
        integer_quantile("duration", 0.5) / segment_duration_s
    ).alias("parts")
    report_time = F.col("report_time")
    departure_time = F.col("departs")
    duration = F.col("duration")
    return interval_join(
        force_shuffle_join(reports),
        legs.join(legs.groupBy(_LEG_KEY).agg(segment_count), _LEG_KEY),
        ["trip_id", "agency_id"],
        at=report_time,
        start=departure_time,
        end=departure_time + duration,
        widths=[_LEG_TIME_BIN_S],
    ).withColumn(
        "leg_part", F.floor((report_time - departure_time) * F.col("parts") / duration)
    )


def _build_paths(points: DataFrame) -> DataFrame:
    """Remove spikes where the median is an outlier report, then number each path's points."""
    path_window = Window.partitionBy(_DIRECTION_KEY).orderBy(
        "stop_sequence", "leg_part"
    )
    neighbours = {
        "before": F.lag(F.struct(*_POINT_COLUMNS)).over(path_window),
        "after": F.lead(F.struct(*_POINT_COLUMNS)).over(path_window),
    }
    prev_point, next_point = (
        (f"{side}.latitude", f"{side}.longitude") for side in neighbours
    )
    nearest_distance = F.least(
        distance_m(prev_point, _POINT_COLUMNS), distance_m(_POINT_COLUMNS, next_point)
    )
    excess_distance = F.zeroifnull(nearest_distance) - F.zeroifnull(
        distance_m(prev_point, next_point)
    )
    # Run two passes, since one of two consecutive outliers can mask the other.
    for _ in range(2):
        points = points.withColumns(neighbours).where(
            excess_distance <= _SPIKE_THRESHOLD_M
        )
    point_index = F.row_number().over(path_window).alias("point_index")
    return points.select(
        *_DIRECTION_KEY, point_index, "stop_sequence", *_POINT_COLUMNS, "reports"
    )


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each route's shape in both directions from noisy GPS traces."""
    return infer_shapes(
        read_trips(spark, data_dir, *CALL_FIELDS, "departure"),
        read_table(spark, data_dir, "vehicle_snapshots"),
        read_table(spark, data_dir, "feeds"),
    )
