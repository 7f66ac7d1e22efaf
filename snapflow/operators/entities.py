"""Flatten nested snapshots into one row per entity.

Each function preserves the snapshot's columns other than `header` and `entity`. Request only the
fields a job needs, so the rest are pruned from the Parquet scan and from every shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.functions.times import LOCAL_ZONE, epoch_instant, epoch_seconds, local_day

_VEHICLE_PATHS = {
    "entity_id": "id",
    "report": "vehicle",
    "trip_id": "vehicle.trip.tripId",
    "vehicle_id": "vehicle.vehicle.id",
    "position_update_ts": "vehicle.timestamp",
    "report_time": "vehicle.timestamp",
    "vehicle_latitude": "vehicle.position.latitude",
    "vehicle_longitude": "vehicle.position.longitude",
}
_TRIP_PATHS = {
    "entity_id": "id",
    "trip_id": "tripUpdate.trip.tripId",
    "route_id": "tripUpdate.trip.routeId",
    "trip_relationship": "tripUpdate.trip.scheduleRelationship",
    "stops": "tripUpdate.stopTimeUpdate",
}
_ALERT_PATHS = {
    "alert_id": "id",
    "periods": "alert.activePeriod",
    "targets": "alert.informedEntity",
    "headers": "alert.headerText.translation",
    "descriptions": "alert.descriptionText.translation",
}
_STOP_PATHS = {
    "stop_id": "stopId",
    "stop_sequence": "stopSequence",
    "stop_relationship": "scheduleRelationship",
    "arrival_ts": "arrival.time",
    "arrival": "arrival.time",
    "delay": "arrival.delay",
    "departure_ts": "departure.time",
    "departure": "departure.time",
}
_CONVERSIONS = {
    **dict.fromkeys(
        ("position_update_ts", "arrival_ts", "departure_ts"), epoch_instant
    ),
    **dict.fromkeys(("report_time", "arrival", "departure"), epoch_seconds),
}

POSITION = ("vehicle_latitude", "vehicle_longitude")
VEHICLE_COLUMNS = (
    "entity_id",
    "trip_id",
    "vehicle_id",
    "position_update_ts",
    *POSITION,
)


def with_service_day(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `service_day`, the date of `version` in `zone`. Cheapest before exploding entities."""
    return snapshots.withColumn("service_day", local_day(F.col("version"), zone))


def vehicle_entities(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return one row per vehicle entity with `entity_index` and `fields` (default: `VEHICLE_COLUMNS`).

    The `report` field is the full nested struct, and `report_time` is `position_update_ts` in
    epoch seconds.
    """
    return _explode_entities(snapshots, _VEHICLE_PATHS, fields or VEHICLE_COLUMNS)


def trip_entities(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return one row per trip entity with `entity_index` and `fields` (default: all)."""
    return _explode_entities(snapshots, _TRIP_PATHS, fields or tuple(_TRIP_PATHS))


def alert_entities(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return one row per alert entity with `entity_index` and `fields` (default: all)."""
    return _explode_entities(snapshots, _ALERT_PATHS, fields or tuple(_ALERT_PATHS))


def stop_updates(
    snapshots: DataFrame, *fields: str, keep_stopless: bool = False
) -> DataFrame:
    """Return one row per stop update with `entity_index`, `stop_index` and trip or stop `fields`.

    `arrival_ts` and `departure_ts` are timestamps; `arrival` and `departure` are epoch seconds.
    """
    stop_columns = {
        name: F.col(f"stop.{_STOP_PATHS[name]}")
        for name in fields
        if name in _STOP_PATHS
    }
    explode_fn = F.posexplode_outer if keep_stopless else F.posexplode
    return (
        trip_entities(
            snapshots, *(name for name in fields if name not in stop_columns), "stops"
        )
        .select("*", explode_fn("stops").alias("stop_index", "stop"))
        .withColumns(_apply_conversions(stop_columns))
        .drop("stops", "stop")
    )


def _explode_entities(
    snapshots: DataFrame, paths: Mapping[str, str], fields: Sequence[str]
) -> DataFrame:
    """Zip and explode the per-field arrays, since exploding `entity` would read all of its fields."""
    return (
        snapshots.withColumns({name: F.col(f"entity.{paths[name]}") for name in fields})
        .select(
            "*", F.posexplode(F.arrays_zip(*fields)).alias("entity_index", "listed")
        )
        .drop("header", "entity", *fields)
        .withColumns(
            _apply_conversions({name: F.col(f"listed.{name}") for name in fields})
        )
        .drop("listed")
    )


def _apply_conversions(columns: Mapping[str, Column]) -> dict[str, Column]:
    return {
        name: _CONVERSIONS[name](column) if name in _CONVERSIONS else column
        for name, column in columns.items()
    }
