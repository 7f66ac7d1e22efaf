"""Test helpers for building synthetic feed documents, rows and tables."""

import json
import struct
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapflow.schemas import FEED_KINDS, Message, document_layout
from snapflow.sources.recordings import TABLE_SCHEMAS


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def vehicle(
    vehicle_id, trip_id="t", latitude=51.0, longitude=-114.0, sent=None, entity_id="e"
):
    """Build a vehicle position entity."""
    report = {
        "position": {"latitude": latitude, "longitude": longitude},
        "timestamp": None if sent is None else str(sent),
        "trip": {"tripId": trip_id},
        "vehicle": {"id": vehicle_id},
    }
    return {"id": entity_id, "vehicle": report}


def stop(sequence, stop_id, arrival=None, departure=None, relationship=None):
    """Build a stop time update for a trip entity."""
    return {
        "arrival": None if arrival is None else {"time": str(arrival)},
        "departure": None if departure is None else {"time": str(departure)},
        "scheduleRelationship": relationship,
        "stopId": stop_id,
        "stopSequence": sequence,
    }


def trip(trip_id, stops, route_id="r", relationship=None):
    """Build a trip update entity."""
    descriptor = {
        "routeId": route_id,
        "scheduleRelationship": relationship,
        "tripId": trip_id,
    }
    return {"id": trip_id, "tripUpdate": {"trip": descriptor, "stopTimeUpdate": stops}}


def document(version, entities) -> dict:
    """Build a feed document with `version` as its header timestamp."""
    return {
        "header": {"gtfsRealtimeVersion": "2.0", "timestamp": str(version)},
        "entity": entities,
    }


def snapshot(version, entities, data_id="f", delay=1) -> dict:
    """Build a snapshot row that lands `delay` seconds after its version."""
    row = {"data_id": data_id, "version": version, "landed_at": at(version + delay)}
    return row | document(version, entities)


def make_poll(poll_id, blob_id, body, data_id="f", polled_at=None, **overrides) -> dict:
    """Build a poll log row. `body` is a document dict or raw text."""
    return {
        "poll_id": poll_id,
        "data_id": data_id,
        "polled_at": at(10 * poll_id if polled_at is None else polled_at),
        "meta_status": 200,
        "meta_body": json.dumps({"blobId": blob_id}),
        "feed_status": 200,
        "feed_body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def download(download_id, content, blob_id=None, data_id="f") -> dict:
    """Build a feed download row. `content` is a document dict, bytes or None."""
    return {
        "download_id": download_id,
        "data_id": data_id,
        "blob_id": blob_id or f"b{download_id}",
        "fetched_at": at(download_id),
        "feed_bytes": encode(content) if isinstance(content, dict) else content,
    }


def make_envelope(blob_id, version, payload, data_id="f") -> dict:
    """Build a legacy collector's envelope row. `payload` is a document dict or raw text."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "update_ts": at(version),
        "data_id": data_id,
        "blob_id": blob_id,
        "payload": text,
    }


def write_landing_file(landing_dir, path: str, content) -> None:
    """Write a file to a landing directory. `content` is a document dict or raw text."""
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    text = content if isinstance(content, str) else json.dumps(content, indent=1)
    (landing_dir / path).write_text(text)


def feed(data_id="f", kind="vehicle_positions", agency_id="a") -> dict:
    """Build a feed registry row."""
    return {"data_id": data_id, "agency_id": agency_id, "feed_kind": kind}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using a source table's declared schema."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame using a source table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using a source table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as sorted tuples."""
    return in_order(tuple(row) for row in df.selectExpr(*expressions or "*").collect())


def apply_column_function(
    spark: SparkSession, column_fn: Callable, inputs: Iterable, data_type="string"
) -> list:
    """Apply a column function to the inputs and collect the results."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    results = df.select(column_fn(df.value).alias("result")).collect()
    return [row.asDict(recursive=True)["result"] for row in results]


def drop_unset_fields(value):
    """Recursively drop null and empty-list fields to match a document's JSON representation."""
    if isinstance(value, list):
        return [drop_unset_fields(element) for element in value]
    if isinstance(value, dict):
        return {
            key: drop_unset_fields(item)
            for key, item in value.items()
            if item not in (None, [])
        }
    return value


def encode_varint(number: int) -> bytes:
    """Encode an integer as a Protocol Buffers varint."""
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode(message: dict, layout: Message = document_layout(*FEED_KINDS)) -> bytes:
    """Serialize a document to Protocol Buffers wire format."""
    parts = []
    for field in layout:
        value = message.get(field.name)
        for item in [] if value is None else value if field.repeated else [value]:
            if field.type == "float":
                parts += [encode_varint(field.number * 8 + 5), struct.pack("<f", item)]
            elif field.type in ("int32", "uint32", "uint64", "enum"):
                number = field.symbols.index(item) if field.symbols else int(item)
                parts += [
                    encode_varint(field.number * 8),
                    encode_varint(number % 2**64),
                ]
            else:
                content = (
                    item.encode()
                    if field.type == "string"
                    else encode(item, field.type)
                )
                parts += [
                    encode_varint(field.number * 8 + 2),
                    encode_varint(len(content)),
                    content,
                ]
    return b"".join(parts)
