"""Arrival log tests using synthetic landing files."""

import os

import pytest

from snapflow.sources.arrivals import ArrivalLog
from snapflow.sources.landing import LandingFolder
from snapflow.sources.paths import SharedPath
from snapflow.sources.store import append
from snapflow.streaming.runner import write_stream_to_store
from tests.builders import write_landing_file, values
from tests.sources.test_landing import FILES_SCHEMA, EDGE_CASE_FEED_IDS


@pytest.fixture
def folder(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing", prefix="")


@pytest.fixture
def open_log(spark, tmp_path):
    return lambda: ArrivalLog(spark, str(tmp_path / "the arrivals"))


def collect_batches(stream, target) -> list[dict[str, str]]:
    """Drain a stream and return a path-to-text mapping for each non-empty micro-batch."""
    batches = []

    def record_batch(batch_df, store):
        batches.append(values(batch_df, "file_path", "file_text"))
        store.commit(append("files", batch_df.limit(0)))

    write_stream_to_store(stream, str(target), record_batch, until_drained=True)
    assert all(len(dict(batch)) == len(batch) for batch in batches)
    return [dict(batch) for batch in batches if batch]


def test_backlog_is_batched_by_modification_time_then_path(tmp_path, folder, open_log):
    for name, mtime in {"a": 9, "b": 5, "c": 5, "d": 5, "e": 1}.items():
        write_landing_file(tmp_path, f"landing/f/{name}.json", name)
        os.utime(tmp_path / f"landing/f/{name}.json", (mtime, mtime))
    batches = collect_batches(folder.stream(2, open_log()), tmp_path / "target")
    assert ["".join(batch.values()) for batch in batches] == ["be", "cd", "a"]


def test_distributed_listing_matches_spark_file_source(
    spark, tmp_path, folder, open_log
):
    folder.write(
        spark.createDataFrame(
            [(feed_id, "1.json", "é") for feed_id in EDGE_CASE_FEED_IDS], FILES_SCHEMA
        )
    )
    for path in (
        "2.json",
        "old/f/3.json",
        "f/_temporary/4.json",
        "f/.draft/5.json",
        "f/6.txt",
    ):
        write_landing_file(tmp_path, f"landing/{path}", path)
    (expected,) = collect_batches(folder.stream(), tmp_path / "by driver")
    assert len(expected) == len(EDGE_CASE_FEED_IDS) + 2
    assert collect_batches(
        folder.stream(arrivals=open_log()), tmp_path / "by tasks"
    ) == [expected]


def test_stream_skips_deleted_files(tmp_path, folder, open_log):
    write_landing_file(tmp_path, "landing/f/1.json", "gone")
    write_landing_file(tmp_path, "landing/f/2.json", "")
    stream = folder.stream(arrivals=open_log())
    (tmp_path / "landing/f/1.json").unlink()
    assert collect_batches(stream, tmp_path / "target") == [{"f/2.json": ""}]


def test_files_are_not_rediscovered_after_log_compaction(
    tmp_path, folder, open_log, monkeypatch
):
    monkeypatch.setattr("snapflow.sources.arrivals._MAX_UNMERGED", 1)
    for version in range(4):
        write_landing_file(tmp_path, f"landing/f/{version}.json", "text")
        folder.announce(open_log())
    batches = collect_batches(folder.stream(arrivals=open_log()), tmp_path / "target")
    assert batches == [{f"f/{version}.json": "text"} for version in range(4)]


def test_crash_between_log_writes_does_not_lose_or_duplicate_files(
    tmp_path, folder, open_log
):
    def crash(*_):
        raise OSError("staged crash")

    for version in range(3):
        write_landing_file(tmp_path, f"landing/f/{version}.json", "text")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="staged crash"
    ):
        patch.setattr(SharedPath, "date_after", crash)
        folder.announce(open_log(), files_per_batch=1)
    batches = collect_batches(folder.stream(arrivals=open_log()), tmp_path / "target")
    assert list(map(list, batches)) == [["f/0.json"], ["f/1.json", "f/2.json"]]
