"""Bronze ingestion tests. All polls and envelopes, including malformed ones, are synthetic."""

import json

from snapflow.plans.ingest.bronze import (
    BLOB_KEY,
    BRONZE,
    adopt_envelopes,
    compact_envelopes,
    load_changed_polls,
    merge_polls,
)
from snapflow.plans.ingest.polls import REJECTED_POLLS
from snapflow.plans.ingest.typed import REJECTED_DOCUMENTS, type_new_envelopes
from snapflow.schemas import FEED_KINDS, VEHICLE_POSITIONS, document_schema
from snapflow.sources.store import Store
from tests.builders import (
    document,
    make_envelope,
    feed,
    make_dataframe,
    make_poll,
    values,
    vehicle,
)
from tests.failures import crash_at_commit


def make_polls(blob_ids: str) -> list[dict]:
    """Build a valid poll per single-letter blob ID, with consecutive letters published a day apart."""
    return [
        make_poll(poll_id, blob_id, document(ord(blob_id) * 86_400, None))
        for poll_id, blob_id in enumerate(blob_ids)
    ]


def test_load_skips_only_consecutive_duplicates_and_is_idempotent(spark, store):
    polls_df = make_dataframe(
        spark, "feed_polls", make_polls("AABABBC") * 2 + [make_poll(9, "D", "<html>")]
    )
    for _ in range(2):
        load_changed_polls(polls_df, store)
        bronze_rows = values(store.read(BRONZE), "poll_id", "blob_id")
        assert bronze_rows == [(0, "A"), (2, "B"), (3, "A"), (4, "B"), (6, "C")]
        assert values(store.read(REJECTED_POLLS), "reason", "sample") == [
            ("bad_json", "<html>")
        ]


def test_load_skips_consecutive_duplicates_across_batches(spark, store):
    polls = make_polls("AAABBA")
    for batch in (polls[:2], polls[2:4], polls[4:]):
        load_changed_polls(make_dataframe(spark, "feed_polls", batch), store)
    assert values(store.read(BRONZE), "poll_id", "blob_id") == [
        (0, "A"),
        (3, "B"),
        (5, "A"),
    ]


def test_failed_blob_is_retried_unless_only_header_was_missing(spark, store):
    valid_payload = document(5, None)
    polls = [
        make_poll(1, "A", '{"head'),
        make_poll(2, "A", valid_payload),
        make_poll(3, "B", {}),
        make_poll(4, "B", valid_payload),
    ]
    load_changed_polls(make_dataframe(spark, "feed_polls", polls), store)
    assert values(store.read(BRONZE), "poll_id") == [(2,)]


def test_merge_keeps_full_payload_of_earliest_valid_poll(spark, store):
    earliest_payload = document(5, [vehicle("v")]) | {
        "undeclared": {"list": [1.5, "é"]}
    }
    polls = [
        make_poll(1, "A", document(5, []), polled_at=99),
        make_poll(2, "A", earliest_payload, polled_at=98),
    ]
    merge_polls(make_dataframe(spark, "feed_polls", polls), store)
    assert ("payload", "variant") in store.read(BRONZE).dtypes
    payloads = values(store.read(BRONZE), "string(payload)")
    assert [json.loads(text) for (text,) in payloads] == [earliest_payload]


def test_interrupted_merge_leaves_table_readable_and_can_be_rerun(spark, store):
    adopt_envelopes(
        make_dataframe(spark, "bronze_envelopes", [make_envelope("A", 1, {})] * 2),
        store,
    )
    polls_df = make_dataframe(spark, "feed_polls", make_polls("AB"))
    with crash_at_commit(2):
        merge_polls(polls_df, store, BLOB_KEY)
    reopened_store = Store(spark, store.root)
    assert values(reopened_store.read(BRONZE), "blob_id", "poll_id") == [("A", None)]
    for _ in range(2):
        merge_polls(polls_df, reopened_store, BLOB_KEY)
        assert values(reopened_store.read(BRONZE), "blob_id", "poll_id") == [
            ("A", None),
            ("B", 1),
        ]


def test_compaction_preserves_payloads_and_partitions_by_feed_and_day(spark, store):
    rows = [
        make_envelope("A", 1, '{"a":1}'),
        make_envelope("B", 1, "{x"),
        make_envelope("A", 86_400, "{}", "g"),
    ]
    expected = sorted((row["data_id"], row["blob_id"], row["payload"]) for row in rows)
    compact_envelopes(make_dataframe(spark, "bronze_envelopes", rows * 3), store)
    with crash_at_commit(2):
        compact_envelopes(store.read(BRONZE), store)
    compact_envelopes(store.read(BRONZE), store)
    assert (
        values(store.read(BRONZE), "data_id", "blob_id", "string(payload)") == expected
    )
    (folder,) = store.folders(BRONZE)
    assert spark.read.parquet(f"{folder}/data_id=g/update_day=1970-01-02").count() == 1


def test_each_envelope_is_routed_to_one_table_exactly_once(spark, store, tmp_path):
    payload = document(5, [vehicle("v", latitude="n/a", longitude=-114.5)])
    rows = [
        make_envelope("A", 5, payload),
        make_envelope("B", 5, "[]"),
        make_envelope("C", 5, payload, "other"),
    ]
    target_path = str(tmp_path / "typed")
    for batch in (rows[:2], rows):
        compact_envelopes(make_dataframe(spark, "bronze_envelopes", batch), store)
        type_new_envelopes(
            spark, store.root, target_path, make_dataframe(spark, "feeds", [feed()])
        )
    typed_store = Store(spark, target_path)
    positions = values(
        typed_store.read(VEHICLE_POSITIONS),
        "version",
        "inline(entity.vehicle.position)",
    )
    assert positions == [(5, None, -114.5)]
    rejected = values(typed_store.read(REJECTED_DOCUMENTS), "blob_id", "reason")
    assert rejected == [("B", "bad_json"), ("C", "unknown_feed")]
    for kind in FEED_KINDS:
        assert typed_store.read(kind).select(
            "header", "entity"
        ).schema == document_schema(kind)
