import dataclasses
import random

import pytest

from snapflow.plans.history.audits import find_unmatched_snapshots
from snapflow.plans.history.table import HISTORY, HistoryTable
from snapflow.plans.history.trips_and_alerts import ALERTS
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.sources.recordings import read_table
from snapflow.sources.store import Store
from tests.builders import make_dataframe, snapshot, values, vehicle
from tests.by_hand import (
    build_reference_history,
    collect_history_rows,
    random_snapshots,
)
from tests.comparison import assert_same_rows
from tests.failures import crash_at_commit

MOVEMENT_SPEC = dataclasses.replace(
    VEHICLE_HISTORY_SPEC, untracked=("position_update_ts",)
)


@pytest.fixture
def snapshots(spark):
    return lambda rows: make_dataframe(spark, "vehicle_snapshots", rows)


def make_snapshots_at_latitudes(latitudes: dict[int, float]) -> list[dict]:
    return [
        snapshot(version, [vehicle("v", latitude=latitude)])
        for version, latitude in latitudes.items()
    ]


@pytest.mark.parametrize(
    "spec", [VEHICLE_HISTORY_SPEC, MOVEMENT_SPEC], ids=["all tracked", "time untracked"]
)
def test_advance_with_overlapping_batches_matches_full_backfill(store, snapshots, spec):
    rows = sorted(random_snapshots(seed=5), key=lambda row: row["version"])
    table = HistoryTable(store, spec)
    for batch_end in (1, 25, len(rows), len(rows)):
        table.advance(snapshots(rows[:batch_end]))
        expected = build_reference_history(
            rows[:batch_end], track_time=not spec.untracked
        )
        assert collect_history_rows(table.rows()) == expected
        assert collect_history_rows(table.current()) == [
            row for row in expected if row[-1] is None
        ]


def test_advance_does_not_rewrite_closed_rows(store, snapshots):
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    table.rebuild(snapshots(make_snapshots_at_latitudes({1: 10.0, 2: 20.0, 3: 30.0})))
    table.advance(snapshots(make_snapshots_at_latitudes({4: 40.0})))
    assert values(store.read(HISTORY, after=1), "vehicle_latitude") == [
        (30.0,),
        (40.0,),
    ]


def test_cursors_and_history_commit_atomically(spark, store, snapshots):
    rows = make_snapshots_at_latitudes({0: 10.0, 30: 20.0})
    HistoryTable(store, VEHICLE_HISTORY_SPEC).rebuild(snapshots(rows[:1]))
    with crash_at_commit(2):
        HistoryTable(store, VEHICLE_HISTORY_SPEC).advance(snapshots(rows))
    table = HistoryTable(Store(spark, store.root), VEHICLE_HISTORY_SPEC)
    assert values(table.cursors()) == [("f", 0)]
    assert collect_history_rows(table.rows()) == build_reference_history(rows[:1])
    table.advance(snapshots(rows))
    assert values(table.cursors()) == [("f", 30)]
    assert collect_history_rows(table.rows()) == build_reference_history(rows)


@pytest.mark.parametrize("seed", [6, 7])
def test_history_is_independent_of_snapshot_arrival_order(store, snapshots, seed):
    rows = random_snapshots(seed)
    random.Random(seed).shuffle(rows)
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    table.rebuild(snapshots(rows[:15]))
    for batch_start, batch_end in ((15, 35), (35, len(rows))):
        table.repair(snapshots(rows[batch_start:batch_end] * 2))
        table.advance(snapshots(rows[batch_start:batch_end]))
        assert collect_history_rows(table.rows()) == build_reference_history(
            rows[:batch_end]
        )
    commit_count = store.commits
    assert table.repair(snapshots(rows)).isEmpty()
    assert store.commits == commit_count


@pytest.mark.parametrize("seed", [8, 9])
def test_repair_merges_late_snapshots_with_untracked_columns(store, snapshots, seed):
    rows = random_snapshots(seed)
    random.Random(seed).shuffle(rows)
    table = HistoryTable(store, MOVEMENT_SPEC)
    table.rebuild(snapshots(rows[:30]))
    table.repair(snapshots(rows))
    table.advance(snapshots(rows))
    assert collect_history_rows(table.rows()) == build_reference_history(
        rows, track_time=False
    )
    assert table.repair(snapshots(rows)).isEmpty()


def test_corrections_replace_any_applied_versions(store, snapshots):
    rows, rng = random_snapshots(seed=10), random.Random(10)
    rows = list({(row["data_id"], row["version"]): row for row in rows}.values())
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    table.rebuild(snapshots(rows))
    corrected_rows = [*rng.sample(rows, 20), max(rows, key=lambda row: row["version"])]
    for row in corrected_rows:
        row["entity"] = rng.choice(rows)["entity"]
    table.repair(snapshots(corrected_rows), corrections=True)
    assert collect_history_rows(table.rows()) == (
        expected := build_reference_history(rows)
    )
    assert collect_history_rows(table.current()) == [
        row for row in expected if row[-1] is None
    ]


def test_advance_without_new_snapshots_does_not_commit(store, snapshots):
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    snapshots_df = snapshots(make_snapshots_at_latitudes({1: 1.0, 2: 2.0}))
    table.rebuild(snapshots_df)
    table.advance(snapshots_df)
    assert store.commits == 1


def test_repair_returns_only_changed_rows(store, snapshots):
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    table.rebuild(
        snapshots(make_snapshots_at_latitudes({10: 1.0, 20: 1.0, 30: 2.0, 40: 2.0}))
    )
    changes_df = table.repair(
        snapshots(make_snapshots_at_latitudes({15: 1.0, 35: 9.0}))
    )
    assert values(
        changes_df, "action", "unix_seconds(__START_AT)", "unix_seconds(__END_AT)"
    ) == [
        ("added", 30, 35),
        ("added", 35, 40),
        ("added", 40, None),
        ("removed", 30, None),
    ]


def test_rejects_updates_incompatible_with_stored_tracked_columns(store, snapshots):
    HistoryTable(store, MOVEMENT_SPEC).rebuild(
        snapshots(make_snapshots_at_latitudes({0: 1.0, 2: 1.0}))
    )
    with pytest.raises(ValueError, match="stored history tracks"):
        HistoryTable(store, VEHICLE_HISTORY_SPEC).advance(
            snapshots(make_snapshots_at_latitudes({3: 1.0}))
        )
    with pytest.raises(ValueError, match="rebuild it instead"):
        HistoryTable(store, MOVEMENT_SPEC).repair(
            snapshots(make_snapshots_at_latitudes({1: 1.0}))
        )


def test_audit_detects_modified_duplicate_and_missing_rows(store, snapshots):
    snapshots_df = snapshots(
        make_snapshots_at_latitudes({1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0})
        + [snapshot(5, [])]
    )
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    table.rebuild(snapshots_df)
    history_df = table.rows()
    assert find_unmatched_snapshots(
        history_df, snapshots_df, VEHICLE_HISTORY_SPEC
    ).isEmpty()

    corrupted_df = history_df.where("vehicle_latitude != 3").replace(1.0, 1.5)
    corrupted_df = corrupted_df.union(history_df.where("vehicle_latitude = 2"))
    assert values(
        find_unmatched_snapshots(corrupted_df, snapshots_df, VEHICLE_HISTORY_SPEC)
    ) == [
        ("f", 1, 1, 1),
        ("f", 2, 1, 2),
        ("f", 3, 1, 0),
    ]


def test_advance_and_repair_support_nested_columns(spark, store, awkward_feeds):
    alerts_df = read_table(spark, awkward_feeds, "alert_snapshots")
    table = HistoryTable(store, ALERTS)
    table.rebuild(alerts_df)
    expected_df = table.rows()
    table.rebuild(alerts_df.where("version % 3 = 0 AND version < 1730000000"))
    table.repair(alerts_df)
    table.advance(alerts_df)
    assert assert_same_rows(table.rows(), expected_df) > 0
