"""Schema definitions for feed documents.

Spark schemas, the binary download layout and the declared JSON paths all derive from a single
definition. Names, field numbers and enum values follow the public GTFS Realtime standard.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)


class Field(NamedTuple):
    """A document field. `type` is a scalar type name or the fields of a nested message.

    Scalar types are string, float, int32, uint32, uint64 and enum. For enums, `symbols` lists the
    names indexed by value from 0, with None for unassigned values.
    """

    name: str
    number: int
    type: "str | Message"
    repeated: bool = False
    symbols: tuple[str | None, ...] = ()

    @property
    def is_nested(self) -> bool:
        """Whether the field is a nested message rather than a scalar."""
        return isinstance(self.type, tuple)


Message = tuple[Field, ...]

HEADER = (
    Field("gtfsRealtimeVersion", 1, "string"),
    Field("incrementality", 2, "enum", symbols=("FULL_DATASET", "DIFFERENTIAL")),
    Field("timestamp", 3, "uint64"),
)

VEHICLE = (
    Field(
        "position", 2, (Field("latitude", 1, "float"), Field("longitude", 2, "float"))
    ),
    Field("timestamp", 5, "uint64"),
    Field("trip", 1, (Field("tripId", 1, "string"),)),
    Field("vehicle", 8, (Field("id", 1, "string"),)),
)

TRIP = (
    Field("routeId", 5, "string"),
    Field(
        "scheduleRelationship",
        4,
        "enum",
        symbols=("SCHEDULED", "ADDED", "UNSCHEDULED", "CANCELED"),
    ),
    Field("tripId", 1, "string"),
)
STOP_EVENT = (Field("time", 2, "uint64"),)
STOP_UPDATE = (
    Field("arrival", 2, STOP_EVENT),
    Field("departure", 3, STOP_EVENT),
    Field(
        "scheduleRelationship", 5, "enum", symbols=("SCHEDULED", "SKIPPED", "NO_DATA")
    ),
    Field("stopId", 4, "string"),
    Field("stopSequence", 1, "uint32"),
)
TRIP_UPDATE = (
    Field("trip", 1, TRIP),
    Field("stopTimeUpdate", 2, STOP_UPDATE, repeated=True),
)

PERIOD = (Field("end", 2, "uint64"), Field("start", 1, "uint64"))
TARGET = (
    Field("agencyId", 1, "string"),
    Field("routeId", 2, "string"),
    Field("stopId", 5, "string"),
)
TRANSLATION = (Field("language", 2, "string"), Field("text", 1, "string"))
TRANSLATED_TEXT = (Field("translation", 1, TRANSLATION, repeated=True),)
ALERT = (
    Field("activePeriod", 1, PERIOD, repeated=True),
    Field("informedEntity", 5, TARGET, repeated=True),
    Field("headerText", 10, TRANSLATED_TEXT),
    Field("descriptionText", 11, TRANSLATED_TEXT),
)

ALERT_CAUSES = (
    None,
    "UNKNOWN_CAUSE",
    "OTHER_CAUSE",
    "TECHNICAL_PROBLEM",
    "STRIKE",
    "DEMONSTRATION",
    "ACCIDENT",
    "HOLIDAY",
    "WEATHER",
    "MAINTENANCE",
    "CONSTRUCTION",
    "POLICE_ACTIVITY",
    "MEDICAL_EMERGENCY",
)
# Standard fields outside the declared schema, keyed by parent message path.
EXTRA_FIELDS = {
    "entity.vehicle": (Field("currentStopSequence", 3, "uint32"),),
    "entity.vehicle.position": (
        Field("bearing", 3, "float"),
        Field("speed", 5, "float"),
    ),
    "entity.vehicle.trip": (Field("directionId", 6, "uint32"),),
    "entity.vehicle.vehicle": (Field("label", 2, "string"),),
    "entity.tripUpdate.trip": (Field("directionId", 6, "uint32"),),
    "entity.tripUpdate.stopTimeUpdate.arrival": (Field("delay", 1, "int32"),),
    "entity.tripUpdate.stopTimeUpdate.departure": (Field("delay", 1, "int32"),),
    "entity.alert": (Field("cause", 6, "enum", symbols=ALERT_CAUSES),),
}

VEHICLE_POSITIONS = "vehicle_positions"
TRIP_UPDATES = "trip_updates"
SERVICE_ALERTS = "service_alerts"

_ENTITY_BODIES = {
    VEHICLE_POSITIONS: Field("vehicle", 4, VEHICLE),
    TRIP_UPDATES: Field("tripUpdate", 3, TRIP_UPDATE),
    SERVICE_ALERTS: Field("alert", 5, ALERT),
}
FEED_KINDS = tuple(_ENTITY_BODIES)

# Scalar types encoded as JSON numbers. All others, including 64-bit integers, are strings.
NUMBER_TYPES = {"float": DoubleType(), "int32": IntegerType(), "uint32": LongType()}


def validate_feed_kinds(kinds: Iterable[str]) -> None:
    """Raise a ValueError listing the valid feed kinds if any of `kinds` is unknown."""
    for kind in kinds:
        if kind not in FEED_KINDS:
            raise ValueError(
                f"Unknown feed kind {kind!r}. Valid kinds: {', '.join(FEED_KINDS)}."
            )


def document_layout(*kinds: str) -> Message:
    """Return the document layout (header and entities) for the given feed kinds."""
    validate_feed_kinds(kinds)
    entity = (Field("id", 1, "string"), *(_ENTITY_BODIES[kind] for kind in kinds))
    return (Field("header", 1, HEADER), Field("entity", 2, entity, repeated=True))


def with_fields(layout: Message, fields_by_path: Mapping[str, Message]) -> Message:
    """A layout with further fields in the messages at some paths, such as `entity.vehicle`."""
    for path, fields in fields_by_path.items():
        layout = _with_fields_at(layout, path.split("."), fields)
    return layout


def _with_fields_at(layout: Message, path: list[str], fields: Message) -> Message:
    if not path:
        return (*layout, *fields)
    for index, field in enumerate(layout):
        if field.is_nested and field.name == path[0]:
            extended_field = field._replace(
                type=_with_fields_at(field.type, path[1:], fields)
            )
            return (*layout[:index], extended_field, *layout[index + 1 :])
    raise ValueError(f"The layout has no message {path[0]!r} to add fields to.")


def without_fields(layout: Message, excluded_fields: Collection[Field]) -> Message:
    """Return `layout` with `excluded_fields` removed recursively."""
    return tuple(
        (
            field._replace(type=without_fields(field.type, excluded_fields))
            if field.is_nested
            else field
        )
        for field in layout
        if field not in excluded_fields
    )


def spark_schema(
    layout: Message, number_types: Mapping[str, DataType] = NUMBER_TYPES
) -> StructType:
    """Build a new Spark schema from `layout`. Scalars not in `number_types` become strings."""
    schema = StructType()
    for field in layout:
        if field.is_nested:
            data_type = spark_schema(field.type, number_types)
        else:
            data_type = number_types.get(field.type, StringType())
        schema.add(field.name, ArrayType(data_type) if field.repeated else data_type)
    return schema


def document_schema(*kinds: str) -> StructType:
    """Return the declared Spark schema (`header` and `entity`) for the given feed kinds."""
    return spark_schema(document_layout(*kinds))


def json_leaves(layout: Message, prefix: str = "") -> Iterator[tuple[str, str]]:
    """Yield the path, such as `entity[].id`, and JSON type of each scalar field in `layout`."""
    for field in layout:
        path = prefix + field.name + ("[]" if field.repeated else "")
        if field.is_nested:
            yield from json_leaves(field.type, path + ".")
        else:
            yield path, "number" if field.type in NUMBER_TYPES else "string"
