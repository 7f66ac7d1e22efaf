"""Tests for protobuf decoding. All messages, including corrupt ones, are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.functions.protobuf import decode_array
from snapflow.schemas import FEED_KINDS, Message, document_layout
from tests.builders import (
    document,
    encode,
    stop,
    trip,
    encode_varint,
    vehicle,
    drop_unset_fields,
)

LAYOUT = document_layout(*FEED_KINDS)
ALERT = {
    "alert": {
        "activePeriod": [{"end": "9"}],
        "headerText": {"translation": [{"text": "é"}]},
    }
}
TRIP = trip("t", [stop(1, "s", 7, 8, "SKIPPED")])
SAMPLE = drop_unset_fields(document(1_700_000_000, [vehicle("1", sent=0), TRIP, ALERT]))


def decode(*messages: bytes | None) -> list[dict | None]:
    return drop_unset_fields(
        decode_array(pa.array(messages, pa.binary()), LAYOUT).to_pylist()
    )


def documents(layout: Message) -> st.SearchStrategy:
    scalar_strategies = {
        "string": st.text(max_size=200),
        "uint64": st.integers(0, 2**64 - 1).map(str),
        "uint32": st.integers(0, 2**32 - 1),
        "float": st.floats(width=32, allow_nan=False),
    }
    field_strategies = {}
    for field in layout:
        if field.is_nested:
            strategy = documents(field.type)
        else:
            strategy = (
                st.sampled_from(field.symbols)
                if field.symbols
                else scalar_strategies[field.type]
            )
        field_strategies[field.name] = (
            st.lists(strategy, min_size=1, max_size=3) if field.repeated else strategy
        )
    return st.fixed_dictionaries({}, optional=field_strategies)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(documents(LAYOUT), max_size=4))
def test_arbitrary_documents_round_trip(originals):
    assert decode(*map(encode, originals)) == originals


def test_skips_unknown_fields_of_every_wire_type():
    group = (
        encode_varint(9 * 8 + 3)
        + encode({"entity": [{"id": "hidden"}]})
        + encode_varint(9 * 8 + 4)
    )
    unknown_fields = [
        b"\x48\xff\x01",
        b"\x49" + bytes(8),
        b"\x4a\x02\xff\xff",
        b"\x4d" + bytes(4),
        group,
    ]
    assert decode(*(field + encode(SAMPLE) + field for field in unknown_fields)) == [
        SAMPLE
    ] * len(unknown_fields)


@pytest.mark.parametrize("length", [2**7, 2**14, 2**21])
def test_preserves_field_order_at_varint_length_boundaries(length):
    message = {"entity": [{"id": "x" * size} for size in range(length - 6, length + 1)]}
    assert decode(encode(message), encode(message)[:-1], encode(SAMPLE)) == [
        message,
        None,
        SAMPLE,
    ]


def test_merges_duplicate_headers_keeping_the_last_value():
    payload = encode(document(1, None)) + encode({"header": {"timestamp": "2"}})
    assert decode(payload) == [
        {"header": {"gtfsRealtimeVersion": "2.0", "timestamp": "2"}}
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        None,
        encode(SAMPLE)[:-1],
        b"<html>Try later</html>",
        pytest.param(b"\x00\x00", id="field zero"),
        pytest.param(b"\x48" + b"\xff" * 10 + b"\x01", id="endless number"),
        pytest.param(b"\x12" + encode_varint(2**63), id="huge length"),
        pytest.param(b"\x4b", id="open group"),
        pytest.param(b"\x12\x04\x22\x02\x12\x05", id="nested field past its parent"),
        pytest.param(b"\x12\x03\x0a\x01\xff", id="not UTF-8"),
    ],
    ids=lambda payload: repr(payload)[:12],
)
def test_corrupt_message_decodes_to_null_without_affecting_others(damaged):
    assert decode(encode(SAMPLE), b"", damaged, encode(SAMPLE)) == [
        SAMPLE,
        {},
        None,
        SAMPLE,
    ]


def test_decoder_matches_standard_runtime_on_fuzzed_input():
    runtime = pytest.importorskip("tests.functions.protobuf_runtime")
    rng, fuzzed_payloads = random.Random(1), []
    for _ in range(5_000):
        payload = bytearray(encode(SAMPLE))
        for _ in range(rng.randint(1, 2)):
            payload[rng.randrange(len(payload))] = rng.randrange(rng.choice([64, 256]))
        fuzzed_payloads.append(bytes(payload))
    expected = list(map(runtime.make_reference_decoder(LAYOUT), fuzzed_payloads))
    assert 1_000 < expected.count(None) < 4_000
    assert list(map(repr, decode(*fuzzed_payloads))) == list(map(repr, expected))


def test_preserves_nan_and_infinite_coordinates():
    (decoded,) = decode(
        encode({"entity": [vehicle("1", latitude=math.nan, longitude=math.inf)]})
    )
    position = decoded["entity"][0]["vehicle"]["position"]
    assert math.isnan(position["latitude"]) and position["longitude"] == math.inf
