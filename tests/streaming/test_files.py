"""Streaming file ingestion tests. All input files, including malformed ones, are synthetic."""

import os
from functools import partial, partialmethod
from pathlib import Path
from random import Random

import pytest

from snapflow.plans.history.table import HistoryTable
from snapflow.plans.history.vehicles import DUPLICATE_ENTITIES, VEHICLE_HISTORY_SPEC
from snapflow.plans.ingest.typed import REJECTED_DOCUMENTS
from snapflow.schemas import TRIP_UPDATES, VEHICLE_POSITIONS
from snapflow.sources.landing import LandingFolder
from snapflow.sources.store import Store
from snapflow.streaming.files import (
    load_snapshot_files,
    serve_vehicle_files,
    version_snapshots,
)
from snapflow.streaming.history import LATE_SNAPSHOTS
from tests.builders import (
    document,
    feed,
    make_dataframe,
    write_landing_file,
    snapshot,
    trip,
    values,
    vehicle,
)
from tests.by_hand import build_reference_history, collect_history_rows
from tests.costs import collect_event_log_values
from tests.failures import crash_at_commit


@pytest.fixture
def feeds(spark):
    return make_dataframe(spark, "feeds", [feed("v"), feed("t", TRIP_UPDATES)])


def test_restart_loads_only_new_files_regardless_of_modification_time(
    spark, tmp_path, target, feeds
):
    root = tmp_path / "landing"
    write_landing_file(root, "v/1.json", document(1, [vehicle("a")]))
    write_landing_file(root, "t/1.json", document(1, [trip("x", [])]))
    write_landing_file(root, "t/2.json", '{"header": {')
    write_landing_file(root, "t/3.json", "")
    write_landing_file(root, "v/latest.json", document(9, []))
    load_snapshot_files(LandingFolder(spark, root), feeds, target, until_drained=True)
    write_landing_file(root, "v/0.json", document(0, []))
    os.utime(root / "v/0.json", (10**9, 10**9))
    load_snapshot_files(LandingFolder(spark, root), feeds, target, until_drained=True)

    store = Store(spark, target)
    assert values(store.read(VEHICLE_POSITIONS), "version") == [(0,), (1,)]
    assert values(store.read(TRIP_UPDATES), "entity.id") == [(["x"],)]
    rejected = values(store.read(REJECTED_DOCUMENTS), "version", "reason", "sample")
    assert rejected == [(2, "bad_json", '{"header": {'), (3, "bad_json", "")]


def count_source_log_files(target: str) -> int:
    """Count the file entries in the source checkpoint log, which the driver loads on startup."""
    logs = Path(target, "_progress/sources/0").glob("[0-9]*")
    return sum(log.read_text().count('"path"') for log in logs)


def test_source_log_tracks_batches_instead_of_individual_files(
    spark, tmp_path, target, feeds
):
    for version in range(50):
        write_landing_file(tmp_path, f"landing/v/{version}.json", document(version, []))
    folder = LandingFolder(spark, tmp_path / "landing")
    load_snapshot_files(folder, feeds, target, until_drained=True)
    assert Store(spark, target).read(VEHICLE_POSITIONS).count() == 50
    assert count_source_log_files(target) == 1


def test_migration_from_spark_file_source_loads_only_new_files(
    spark, tmp_path, target, feeds
):
    folder = LandingFolder(spark, tmp_path / "landing")
    original_stream = LandingFolder.stream
    write_landing_file(tmp_path, "landing/v/1.json", document(1, []))
    write_landing_file(tmp_path, "landing/v/2.json", "{")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            LandingFolder, "stream", lambda self, arrivals: original_stream(self)
        )
        load_snapshot_files(folder, feeds, target, until_drained=True)
    write_landing_file(tmp_path, "landing/v/3.json", document(3, []))
    load_snapshot_files(folder, feeds, target, until_drained=True)

    store = Store(spark, target)
    assert values(store.read(VEHICLE_POSITIONS), "version") == [(1,), (3,)]
    assert values(store.read(REJECTED_DOCUMENTS), "version") == [(2,)]


def test_unknown_feed_kind_error_lists_valid_kinds(spark, tmp_path, target, feeds):
    with pytest.raises(
        ValueError, match="'weather'.*vehicle_positions, trip_updates, service_al"
    ):
        load_snapshot_files(
            LandingFolder(spark, tmp_path), feeds, target, kinds=["weather"]
        )


def test_flat_view_stays_in_sync_with_registered_table(spark, tmp_path, target, feeds):
    folder = LandingFolder(spark, tmp_path / "landing")
    for version in (1, 2):
        write_landing_file(
            tmp_path,
            f"landing/v/{version}.json",
            document(version, [vehicle("a"), vehicle("b")]),
        )
        serve_vehicle_files(
            folder, feeds, target, "landed", "landed_flat", until_drained=True
        )
        assert spark.table("landed").count() == version
        assert spark.table("landed_flat").count() == 2 * version


def test_serves_flat_view_without_tracking_file_names_on_driver(
    spark, tmp_path, target, feeds
):
    folder = LandingFolder(spark, tmp_path / "landing")
    for versions in (range(20), range(20, 50)):
        for version in versions:
            write_landing_file(
                tmp_path, f"landing/v/{version}.json", document(version, [vehicle("a")])
            )
        serve_vehicle_files(
            folder, feeds, target, "many", "many_flat", until_drained=True
        )
    timestamps = values(spark.table("many_flat"), "unix_seconds(snapshot_ts)")
    assert timestamps == [(version,) for version in range(50)]
    assert count_source_log_files(target) == 2


def test_file_contents_are_not_collected_to_driver_when_registry_size_is_unknown(
    spark, tmp_path, target
):
    feeds_df = spark.createDataFrame([feed("v"), feed("t", TRIP_UPDATES)])
    for seed, path in enumerate(("v/1", "v/2", "t/1", "unregistered/1")):
        padding = {"undeclared": Random(seed).randbytes(500_000).hex()}
        write_landing_file(
            tmp_path, f"landing/{path}.json", document(seed, [vehicle("a")]) | padding
        )
    folder = LandingFolder(spark, tmp_path / "landing")
    view_names = ("long_files", "long_flat")
    run_pipeline = partial(
        serve_vehicle_files, folder, feeds_df, target, *view_names, until_drained=True
    )
    task_metrics = collect_event_log_values(
        spark, tmp_path, "Task Metrics", run_pipeline
    )

    assert values(spark.table("long_flat"), "data_id", "version") == [
        ("v", 1),
        ("v", 2),
    ]
    assert Store(spark, target).read(REJECTED_DOCUMENTS).isEmpty()
    assert max(metrics["Result Size"] for metrics in task_metrics) < 100_000


def state(version: int) -> list[dict]:
    return [vehicle("a", latitude=float(version))] * 2


def build_expected_history(*versions: int) -> list[tuple]:
    return build_reference_history(
        [snapshot(version, state(version), "v") for version in versions]
    )


def write_landing_file_at(root, version: int, landed: int) -> None:
    write_landing_file(root, ".draft", document(version, state(version)))
    os.utime(root / ".draft", (landed, landed))
    (root / "v").mkdir(exist_ok=True)
    (root / ".draft").rename(root / f"v/{version}.json")


def test_views_and_quarantine_update_while_stream_runs(
    spark, tmp_path, target, feeds, start_live
):
    root = tmp_path / "landing"
    other_session = spark.newSession()
    view_names = ("live_files", "live_flat", "live_history")
    wait_until = start_live(
        serve_vehicle_files, LandingFolder(spark, root), feeds, target, *view_names
    )
    assert [other_session.table(name).count() for name in view_names] == [0, 0, 0]
    for count, version in enumerate((30, 60), 1):
        write_landing_file_at(root, version, landed=version)
        wait_until(lambda: other_session.table("live_history").count() == count)
        assert [other_session.table(name).count() for name in view_names] == [
            count,
            2 * count,
            count,
        ]
    write_landing_file(root, "v/90.json", "")
    wait_until(lambda: Store(spark, target).read(REJECTED_DOCUMENTS).count() == 1)

    assert collect_history_rows(
        other_session.sql("SELECT * FROM live_history")
    ) == build_expected_history(30, 60)
    for name in view_names:
        assert other_session.catalog.getTable(name).description
        assert all(
            column.description for column in other_session.catalog.listColumns(name)
        )


@pytest.mark.parametrize("stage", [1, 2], ids=["bronze", "history"])
@pytest.mark.parametrize("once_published", [False, True], ids=["before", "after"])
def test_pipeline_resumes_after_crash_at_any_stage(
    spark, tmp_path, target, feeds, stage, once_published
):
    def run_pipeline():
        folder = LandingFolder(spark, tmp_path / "landing")
        serve_vehicle_files(
            folder, feeds, target, "kept_files", "kept_flat", "kept_history", True
        )

    run_pipeline()
    for landed, version in enumerate((30, 90, 60), 10**9):
        write_landing_file_at(tmp_path / "landing", version, landed)
    with crash_at_commit(Store(spark, target).commits + stage, once_published):
        run_pipeline()
    run_pipeline()

    store = Store(spark, target)
    assert values(spark.table("kept_files"), "version") == [(30,), (60,), (90,)]
    assert collect_history_rows(spark.table("kept_history")) == build_expected_history(
        30, 90
    )
    assert values(store.read(LATE_SNAPSHOTS), "version") == [(60,)]
    assert values(store.read(DUPLICATE_ENTITIES), "version") == [(30,), (90,)]
    HistoryTable(store, VEHICLE_HISTORY_SPEC).repair(store.read(LATE_SNAPSHOTS))
    assert collect_history_rows(spark.table("kept_history")) == build_expected_history(
        30, 60, 90
    )


def test_multi_batch_backlog_is_versioned_in_order(
    spark, tmp_path, target, feeds, monkeypatch
):
    monkeypatch.setattr(LandingFolder, "stream", partialmethod(LandingFolder.stream, 2))
    for landed, version in ((1, 20), (2, 30), (2, 40), (3, 70), (4, 60), (5, 80)):
        write_landing_file_at(tmp_path / "landing", version, landed)
    folder = LandingFolder(spark, tmp_path / "landing")
    serve_vehicle_files(
        folder, feeds, target, "cut_files", "cut_flat", "cut_history", True
    )

    assert len(set(values(spark.table("cut_files"), "commit_number"))) == 3
    assert collect_history_rows(spark.table("cut_history")) == build_expected_history(
        20, 30, 40, 70, 80
    )
    assert values(Store(spark, target).read(LATE_SNAPSHOTS), "version") == [(60,)]
    assert count_source_log_files(target) == 3


def test_versioning_limits_plan_size_and_leaves_no_staged_files(
    spark, tmp_path, target, feeds
):
    folder = LandingFolder(spark, tmp_path / "landing")
    for batch in ([(1, 20), (2, 40)], [(3, 30), (4, 60), (5, 50)]):
        for landed, version in batch:
            write_landing_file_at(tmp_path / "landing", version, landed)
        load_snapshot_files(
            folder, feeds, target, [VEHICLE_POSITIONS], until_drained=True
        )
        store = Store(spark, target)
        plans = collect_event_log_values(
            spark, tmp_path, "physicalPlanDescription", lambda: version_snapshots(store)
        )

    assert collect_history_rows(
        HistoryTable(store, VEHICLE_HISTORY_SPEC).rows()
    ) == build_expected_history(20, 40, 60)
    assert values(store.read(LATE_SNAPSHOTS), "version") == [(30,), (50,)]
    assert max(map(len, plans)) < 80_000
    assert not list(Path(target).glob("_staged/*"))
