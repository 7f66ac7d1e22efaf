"""Tests for JSON document parsing. All documents, including malformed ones, are synthetic."""

import json

import pytest

from snapflow.functions.documents import (
    diagnostic_sample,
    is_object,
    parse_document,
    payload_entity_count,
    to_payload,
)
from snapflow.schemas import TRIP_UPDATES, VEHICLE_POSITIONS, document_schema
from tests.builders import (
    apply_column_function,
    document,
    stop,
    trip,
    vehicle,
    drop_unset_fields,
)

VALID_JSON_OBJECTS = [
    "{}",
    ' \n{"a":\n[1, {}]}\t',
    '{"header": 5}',
    '{"entity": "none"}',
]
INVALID_JSON_OBJECTS = [
    *("", "null", "[]", "[{}]", '"{}"', "<html>", "{", '{"a": 1', '{"a": tru, "b": 1}'),
    *("{}}", "{}{}", "{},{}", '{},"a":1', '{}],"a":[{}', "{} x"),
    *("{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\n"}'),
]


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    assert all(apply_column_function(spark, is_object, VALID_JSON_OBJECTS))
    assert apply_column_function(spark, is_object, [None, *INVALID_JSON_OBJECTS]) == [
        False
    ] * (1 + len(INVALID_JSON_OBJECTS))


@pytest.mark.parametrize("wrong", ["n/a", "51.0", "NaN", "", True, [1], {"a": 1}])
def test_numeric_type_mismatch_nulls_only_the_affected_field(spark, wrong):
    def make_document(value):
        trips = [trip("t", [stop(value, "a", 5), stop(2, "b", 6)])]
        return document(9, [vehicle("1", latitude=value, sent=5), *trips, vehicle("2")])

    (parsed,) = apply_column_function(
        spark,
        lambda text: parse_document(text, VEHICLE_POSITIONS, TRIP_UPDATES),
        [json.dumps(make_document(wrong))],
    )
    assert drop_unset_fields(parsed) == drop_unset_fields(make_document(None))


def test_malformed_entities_keep_their_index_and_unknown_fields_are_dropped(spark):
    text = '{"entity": [5, {"id": "a", "vehicle": [], "ID": "x"}], "header": {"timestamp": "7"}}'
    (parsed,) = apply_column_function(
        spark, lambda text: parse_document(text, VEHICLE_POSITIONS), [text]
    )
    assert drop_unset_fields(parsed) == {
        "header": {"timestamp": "7"},
        "entity": [None, {"id": "a"}],
    }


def test_payload_round_trip_is_lossless(spark):
    def round_trip(texts):
        return apply_column_function(
            spark, lambda text: to_payload(text).cast("string"), texts
        )

    assert list(map(json.loads, round_trip(VALID_JSON_OBJECTS))) == list(
        map(json.loads, VALID_JSON_OBJECTS)
    )
    assert round_trip(INVALID_JSON_OBJECTS) == INVALID_JSON_OBJECTS


def test_counts_entities_only_in_a_valid_array(spark):
    texts = ['{"entity": [{}, null, 3]}', '{"entity": {}}', "{}", '{"entity": [{}]']
    counts = apply_column_function(
        spark, lambda text: payload_entity_count(to_payload(text)), texts
    )
    assert counts == [3, 0, 0, 0]


def test_duplicate_keys_use_last_value_in_payload_and_parsed_document(spark):
    text = """{"header": {"timestamp": "1", "timestamp": "2"}, "entity": [],
        "entity": [{"id": "<a>", "vehicle": {"position": {"latitude": "n/a"}}},
                   {"x": 1, "x": 2}]}"""
    assert apply_column_function(
        spark, lambda text: payload_entity_count(to_payload(text)), [text]
    ) == [2]
    (payload,) = apply_column_function(
        spark, lambda text: to_payload(text).cast("string"), [text]
    )
    assert json.loads(payload) == json.loads(text)
    (parsed,) = apply_column_function(
        spark, lambda text: parse_document(text, VEHICLE_POSITIONS), [text]
    )
    assert (parsed["header"]["timestamp"], len(parsed["entity"])) == ("2", 2)


def test_diagnostic_sample_truncates_by_code_point(spark):
    assert apply_column_function(spark, diagnostic_sample, ["🚌" * 501, None]) == [
        "🚌" * 500,
        None,
    ]


def test_document_schema_returns_an_independent_copy():
    document_schema(VEHICLE_POSITIONS).add("extra", "string")
    assert document_schema(VEHICLE_POSITIONS).names == ["header", "entity"]
