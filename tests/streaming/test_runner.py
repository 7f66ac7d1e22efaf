from pathlib import Path

import pytest

from snapflow.plans.ingest.bronze import BRONZE
from snapflow.plans.ingest.polls import REJECTED_POLLS
from snapflow.sources.recordings import stream_rows
from snapflow.sources.store import Store, append
from snapflow.streaming import runner
from snapflow.streaming.polls import collect_polls
from snapflow.streaming.replicas import REPLICA_TABLE, replicate_changes
from tests.builders import at, document, feed, make_poll, values
from tests.failures import crash_at_commit

PARAMETRIZE_CRASH_POINTS = pytest.mark.parametrize(
    "once_published", [False, True], ids=["before", "after"]
)


def change(version: int, change_type: str, vehicle_id: str | None) -> dict:
    ids = {"change_id": version, "data_id": "f", "vehicle_id": vehicle_id}
    return ids | {"version": version, "change_type": change_type, "landed_at": at(0)}


@PARAMETRIZE_CRASH_POINTS
def test_batch_is_applied_exactly_once_after_crash(
    spark, deliver, target, once_published
):
    def copy_to_store(source):
        stream_df = stream_rows(spark, source, "feeds")
        runner.write_stream_to_store(
            stream_df,
            target,
            lambda batch_df, store: store.commit(append("t", batch_df)),
            True,
        )

    with crash_at_commit(1, once_published):
        copy_to_store(deliver("feeds", [feed("first")]))
    copy_to_store(deliver("feeds", [feed("second")]))
    assert values(Store(spark, target).read("t"), "data_id") == [
        ("first",),
        ("second",),
    ]


@PARAMETRIZE_CRASH_POINTS
def test_state_retains_tombstone_after_crash(spark, deliver, target, once_published):
    def apply_changes(*changes):
        replicate_changes(
            spark, deliver("vehicle_changes", changes), target, until_drained=True
        )

    apply_changes(change(1, "insert", None), change(2, "update", "stays"))
    with crash_at_commit(2, once_published):
        apply_changes(change(9, "delete", None))
    apply_changes(change(5, "update", None), change(0, "delete", "stays"))
    assert values(
        Store(spark, target).read(REPLICA_TABLE), "vehicle_id", "version"
    ) == [("stays", 2)]


def test_stream_without_input_creates_empty_tables(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    collect_polls(spark, str(tmp_path / "inbox"), target, until_drained=True)
    assert Store(spark, target).read(BRONZE).isEmpty()


def test_files_are_loaded_exactly_once_regardless_of_age(spark, deliver, target):
    def copy_to_store(source):
        stream_df = stream_rows(spark, source, "feeds")
        runner.write_stream_to_store(
            stream_df,
            target,
            lambda batch_df, store: store.commit(append("t", batch_df)),
            True,
        )

    copy_to_store(deliver("feeds", [feed("a")]))
    copy_to_store(deliver("feeds", [feed("backfilled")], modified_at=10**9))
    copy_to_store(deliver("feeds", [feed("c")]))
    assert values(Store(spark, target).read("t"), "data_id") == [
        ("a",),
        ("backfilled",),
        ("c",),
    ]


def test_replication_uses_rocksdb_state_store_and_restores_session_conf(
    spark, deliver, target
):
    original_conf = spark.conf.getAll
    replicate_changes(
        spark, deliver("vehicle_changes", [change(1, "insert", "v")]), target, True
    )
    assert "RocksDB" in Path(target, "_progress/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_live_collector_processes_new_polls_on_each_trigger(
    spark, deliver, target, start_live
):
    source = deliver(
        "feed_polls",
        [make_poll(1, "A", document(10**9, [])), make_poll(2, "B", None, "g")],
    )
    wait_until = start_live(collect_polls, spark, source, target)
    wait_until(lambda: Store(spark, target).commits == 1)
    duplicate_payload = document(10**9, [])
    old_payload = document(0, [])
    deliver(
        "feed_polls",
        [make_poll(3, "A", duplicate_payload), make_poll(4, "B", old_payload, "g")],
    )
    wait_until(lambda: Store(spark, target).commits == 2)
    store = Store(spark, target)
    assert values(store.read(BRONZE), "poll_id") == [(1,), (4,)]
    assert values(store.read(REJECTED_POLLS), "poll_id") == [(2,)]
