"""Download decoding tests. The downloads built here, including malformed ones, are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from snapflow.functions import protobuf
from snapflow.plans.ingest.bronze import BRONZE, register_bronze_view
from snapflow.plans.ingest.downloads import (
    DECODE_LOG,
    FULL_LAYOUT,
    REJECTED_DOWNLOADS,
    decode_downloads_to_bronze,
    decode_full_payloads,
    decode_vehicle_downloads,
    decode_vehicle_positions,
    extract_entity_details,
    load_downloads,
)
from snapflow.schemas import FEED_KINDS, Field, document_layout, with_fields
from snapflow.sources.recordings import table_path
from tests.builders import (
    document,
    download,
    encode,
    make_dataframe,
    in_order,
    stop,
    trip,
    values,
    vehicle,
    drop_unset_fields,
)

SIZE_COLUMNS = ("entity_count", "stop_update_count", "alert_text_chars")
TRANSLATED_TEXT = {"translation": [{"text": "🚌é"}, {"language": "fr"}]}
MIXED_FEED_DOCUMENT = document(
    60,
    [
        trip(
            "t",
            [stop(0, "a", 70, relationship="SKIPPED"), stop(1, "b")],
            relationship="ADDED",
        ),
        vehicle("v", latitude=51.04, longitude=0.0, sent=2**64 - 1),
        {"alert": {"headerText": TRANSLATED_TEXT, "descriptionText": TRANSLATED_TEXT}},
    ],
)


def test_each_download_is_logged_and_each_blob_is_stored_once(spark, store):
    contents = [
        MIXED_FEED_DOCUMENT,
        None,
        b"<html>" * 100,
        b"",
        document(10**10, None),
        document(0, None),
    ]
    rows = [
        *map(download, range(len(contents)), contents),
        download(9, document(61, None), "b0"),
    ]
    for _ in range(2):
        load_downloads(make_dataframe(spark, "feed_downloads", rows), store)

    assert values(store.read(DECODE_LOG), "download_id", "outcome", *SIZE_COLUMNS) == [
        (0, "ok", 3, 2, 4),
        (1, "undecodable", None, None, None),
        (2, "undecodable", None, None, None),
        (3, "missing_header_ts", None, None, None),
        (4, "bad_header_ts", None, None, None),
        (5, "ok", 0, 0, 0),
        (9, "ok", 0, 0, 0),
    ]
    payloads = dict(values(store.read(BRONZE), "blob_id", "string(payload)"))
    assert payloads.keys() == {"b0", "b5"}
    assert json.loads(payloads["b0"]) == drop_unset_fields(MIXED_FEED_DOCUMENT)
    rejected = values(
        store.read(REJECTED_DOWNLOADS), "download_id", "byte_count", "sample"
    )
    assert rejected[:3] == [(1, None, None), (2, 600, contents[2][:500]), (3, 0, b"")]


def test_positions_preserve_float32_values_and_distinguish_zero_from_unset(spark):
    headerless_document = {
        "entity": [{"id": "other"}, {"vehicle": {}}, {"vehicle": {"timestamp": "0"}}]
    }
    rows = [
        download(1, MIXED_FEED_DOCUMENT),
        download(2, encode(MIXED_FEED_DOCUMENT)[:-1]),
        download(3, headerless_document),
    ]
    positions_df = decode_vehicle_positions(
        make_dataframe(spark, "feed_downloads", rows)
    )
    timestamp_exprs = ("unix_seconds(snapshot_ts)", "unix_seconds(position_update_ts)")
    coordinate_cols = ("vehicle_latitude", "vehicle_longitude")
    assert values(
        positions_df, "download_id", "entity_index", *timestamp_exprs, *coordinate_cols
    ) == [
        (1, 1, 60, None, 51.040000915527344, 0.0),
        (3, 1, None, None, None, None),
        (3, 2, None, 0, None, None),
    ]


@pytest.fixture(scope="module")
def recorded_documents(recorded_feeds) -> dict[int, dict | None]:
    """Decode the recorded downloads with the standard protobuf runtime, keyed by download ID."""
    runtime = pytest.importorskip("tests.functions.protobuf_runtime")
    decode = runtime.make_reference_decoder(document_layout(*FEED_KINDS))
    rows = (
        pq.read_table(table_path(recorded_feeds, "feed_downloads"))
        .drop_null()
        .to_pylist()
    )
    return {row["download_id"]: decode(row["feed_bytes"]) for row in rows}


def get_values_at_path(value, path: str) -> list:
    """Return all non-null values at a dotted path, flattening any nested lists."""
    if isinstance(value, list):
        return [result for item in value for result in get_values_at_path(item, path)]
    if value is None or not path:
        return [] if value is None else [value]
    field_name, _, remaining_path = path.partition(".")
    return get_values_at_path(value.get(field_name), remaining_path)


def test_recorded_sizes_match_protobuf_runtime(
    spark, recorded_feeds, recorded_documents
):
    text_paths = [
        f"entity.alert.{field}.translation.text"
        for field in ("headerText", "descriptionText")
    ]
    valid_df = decode_downloads_to_bronze(spark, recorded_feeds).where("outcome = 'ok'")
    assert values(
        valid_df, "download_id", "unix_seconds(update_ts)", *SIZE_COLUMNS
    ) == in_order(
        (
            download_id,
            int(timestamp),
            len(get_values_at_path(payload, "entity")),
            len(get_values_at_path(payload, "entity.tripUpdate.stopTimeUpdate")),
            sum(
                len(text)
                for path in text_paths
                for text in get_values_at_path(payload, path)
            ),
        )
        for download_id, payload in recorded_documents.items()
        for timestamp in get_values_at_path(payload, "header.timestamp")
        if len(timestamp) <= 10
    )


def test_recorded_positions_match_protobuf_runtime(
    spark, recorded_feeds, recorded_documents
):
    column_paths = {
        "trip_id": "trip.tripId",
        "vehicle_id": "vehicle.id",
        "vehicle_latitude": "position.latitude",
        "vehicle_longitude": "position.longitude",
    }
    positions_df = decode_vehicle_downloads(spark, recorded_feeds)
    assert values(
        positions_df, "download_id", "entity_index", *column_paths
    ) == in_order(
        (
            download_id,
            index,
            *(
                min(get_values_at_path(report, path), default=None)
                for path in column_paths.values()
            ),
        )
        for download_id, payload in recorded_documents.items()
        for index, entity in enumerate(get_values_at_path(payload, "entity"))
        for report in get_values_at_path(entity, "vehicle")
    )


def test_custom_layout_fields_appear_in_bronze_view(spark, store):
    layout = with_fields(
        FULL_LAYOUT, {"entity.vehicle": (Field("stopId", 7, "string"),)}
    )
    early_stop_update = {"arrival": {"delay": -(2**31)}, "departure": {"delay": 0}}
    entities = [
        {"vehicle": {"stopId": "s", "position": {"speed": 12.3}}},
        {"tripUpdate": {"stopTimeUpdate": [early_stop_update]}},
        {"alert": {"cause": "STRIKE"}},
    ]
    rows = [download(1, encode(document(5, entities), layout))]
    load_downloads(make_dataframe(spark, "feed_downloads", rows), store, layout)
    register_bronze_view(store, "wide_bronze")
    load_downloads(make_dataframe(spark, "feed_downloads", rows), store, layout)
    ((payload,),) = values(
        spark.newSession().sql("SELECT string(payload) FROM wide_bronze")
    )
    assert json.loads(payload) == document(5, entities)


def test_recorded_details_match_protobuf_runtime(spark, recorded_feeds):
    decode = pytest.importorskip(
        "tests.functions.protobuf_runtime"
    ).make_reference_decoder(FULL_LAYOUT)
    downloads = pq.read_table(table_path(recorded_feeds, "feed_downloads")).drop_null()
    payloads_by_blob = {}
    for row in sorted(
        downloads.to_pylist(), key=lambda row: (row["fetched_at"], row["download_id"])
    ):
        payload = decode(row["feed_bytes"])
        if any(
            len(timestamp) <= 10
            for timestamp in get_values_at_path(payload, "header.timestamp")
        ):
            payloads_by_blob.setdefault((row["data_id"], row["blob_id"]), payload)

    def extract_expected_details(entity: dict) -> list:
        vehicle_paths = [
            "position.bearing",
            "position.speed",
            "currentStopSequence",
            "vehicle.label",
        ]
        paths = [
            "id",
            *(f"vehicle.{path}" for path in vehicle_paths),
            "tripUpdate.trip.directionId",
        ]
        stops = get_values_at_path(entity, "tripUpdate.stopTimeUpdate")
        delays = sorted(
            get_values_at_path(stops, "arrival.delay")
            + get_values_at_path(stops, "departure.delay")
        )
        field_values = [
            *(get_values_at_path(entity, path) for path in paths),
            delays[:1],
            delays[-1:],
        ]
        return [
            min(matches, default=None)
            for matches in [*field_values, get_values_at_path(entity, "alert.cause")]
        ]

    assert values(decode_full_payloads(spark, recorded_feeds)) == in_order(
        (*blob_key, index, *extract_expected_details(entity))
        for blob_key, payload in payloads_by_blob.items()
        for index, entity in enumerate(get_values_at_path(payload, "entity"))
    )


@pytest.fixture
def small_decoder(monkeypatch):
    """Patch the decoder to fail on batches over 1 MiB, unless the batch is a single message."""
    original_decode = protobuf.decode_array

    def decode_with_size_limit(messages, layout):
        if (
            len(messages) > 1
            and sum(map(len, messages.drop_null().to_pylist())) > 2**20
        ):
            raise MemoryError("too many bytes at once")
        return original_decode(messages, layout)

    monkeypatch.setattr(protobuf, "decode_array", decode_with_size_limit)


def make_large_document(num_vehicles: int) -> dict:
    return document(
        60, [vehicle("v", entity_id=str(i).ljust(5_000)) for i in range(num_vehicles)]
    )


def test_large_downloads_are_decoded_in_batches_and_stored_in_full(
    spark, store, small_decoder
):
    sizes = [40, 40, 400, 1, 40, 40]
    rows = [
        download(download_id, make_large_document(size))
        for download_id, size in enumerate(sizes)
    ]
    load_downloads(
        make_dataframe(spark, "feed_downloads", rows).coalesce(1), store, FULL_LAYOUT
    )
    details_df = extract_entity_details(store.read(BRONZE))
    assert values(details_df, "blob_id", "entity_index", "trim(entity_id)") == [
        (f"b{download_id}", i, str(i))
        for download_id, size in enumerate(sizes)
        for i in range(size)
    ]


def test_positions_keep_download_id_when_decoded_in_batches(spark, small_decoder):
    sizes = [400, 0, 40, 40, 0, 40, 400, 0]
    rows = [
        download(download_id, make_large_document(size) if size else None)
        for download_id, size in enumerate(sizes)
    ]
    positions_df = decode_vehicle_positions(
        make_dataframe(spark, "feed_downloads", rows).coalesce(1)
    )
    assert values(positions_df, "download_id", "entity_index", "trim(entity_id)") == [
        (download_id, i, str(i))
        for download_id, size in enumerate(sizes)
        for i in range(size)
    ]
