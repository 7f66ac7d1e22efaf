import dataclasses

import pytest

from snapflow.operators.history import (
    to_change_feed,
    build_change_history,
    current_rows,
    build_snapshot_history,
    point_in_time_join,
)
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from tests.builders import make_dataframe, in_order, snapshot, values, vehicle
from tests.by_hand import (
    build_reference_history,
    collect_history_rows,
    deduplicate_snapshot,
    random_snapshots,
)

MOVEMENT_SPEC = dataclasses.replace(
    VEHICLE_HISTORY_SPEC, untracked=("position_update_ts",)
)


def build_history(spark, rows, spec=VEHICLE_HISTORY_SPEC):
    return build_snapshot_history(
        make_dataframe(spark, "vehicle_snapshots", rows), spec
    )


def test_history_handles_unchanged_updated_deleted_and_reinserted_vehicle(spark):
    original = vehicle("v", latitude=51.0)
    updated = vehicle("v", latitude=52.0)
    states = {
        0: [original],
        30: [original],
        100: [updated],
        130: None,
        2**31: [updated],
    }
    history_df = build_history(spark, [snapshot(*state) for state in states.items()])
    assert [row[-3:] for row in collect_history_rows(history_df)] == [
        (51.0, 0, 100),
        (52.0, 100, 130),
        (52.0, 2**31, None),
    ]


@pytest.mark.parametrize("slice_s", [1, 3_600, 10**9])
@pytest.mark.parametrize(
    "spec", [VEHICLE_HISTORY_SPEC, MOVEMENT_SPEC], ids=["all tracked", "time untracked"]
)
def test_history_matches_applying_snapshots_sequentially(spark, spec, slice_s):
    rows = random_snapshots(seed=slice_s)
    history_df = build_history(
        spark, rows[::-1] + rows[::4], dataclasses.replace(spec, slice_s=slice_s)
    )
    assert collect_history_rows(history_df) == build_reference_history(
        rows, track_time=not spec.untracked
    )


@pytest.mark.parametrize(
    "spec", [VEHICLE_HISTORY_SPEC, MOVEMENT_SPEC], ids=["all tracked", "time untracked"]
)
def test_current_rows_match_open_history_rows(spark, spec):
    stationary_rows = [
        snapshot(day * 86_400, [vehicle("v", sent=day // 3)], "parked")
        for day in range(5)
    ]
    reinserted_rows = [
        snapshot(n, [vehicle(None, None)] if n != 1 else [], "back") for n in range(4)
    ]
    rows = random_snapshots(seed=2) + stationary_rows + reinserted_rows
    expected = build_reference_history(rows, track_time=not spec.untracked)
    current_df = current_rows(
        make_dataframe(spark, "vehicle_snapshots", rows + rows), spec
    )
    assert (
        collect_history_rows(current_df)
        == [row for row in expected if row[-1] is None]
        != []
    )


def test_point_in_time_join_reconstructs_each_snapshot(spark):
    rows = random_snapshots(seed=3)
    versions_df = make_dataframe(spark, "vehicle_snapshots", rows).selectExpr(
        "data_id", "version", "timestamp_seconds(version) AS moment"
    )
    joined_df = point_in_time_join(
        versions_df, build_history(spark, rows), ["data_id"], "moment"
    )
    assert values(
        joined_df, "data_id", "version", *VEHICLE_HISTORY_SPEC.keys, "vehicle_latitude"
    ) == in_order(
        (row["data_id"], row["version"], *key, latitude)
        for row in rows
        for key, (_, latitude) in deduplicate_snapshot(row).items()
    )


def test_history_round_trips_through_change_feed(spark):
    rows = random_snapshots(seed=4)
    changes_df = to_change_feed(
        build_history(spark, rows), VEHICLE_HISTORY_SPEC
    ).selectExpr("*", "0 AS change_id")
    upstream_df = changes_df.replace("update_postimage", "update", "change_type")
    assert collect_history_rows(
        build_change_history(upstream_df, VEHICLE_HISTORY_SPEC)
    ) == build_reference_history(rows)


def test_history_without_tracked_columns_versions_only_inserts_and_deletes(spark):
    untracked_spec = dataclasses.replace(
        VEHICLE_HISTORY_SPEC, untracked=tuple(VEHICLE_HISTORY_SPEC.tracked)
    )
    rows = [
        snapshot(hour * 3_600, [vehicle("v", latitude=float(hour))])
        for hour in range(5)
    ]
    history_df = build_history(spark, rows, untracked_spec)
    assert collect_history_rows(history_df) == [("f", "t", "v", None, 4.0, 0, None)]


@pytest.mark.parametrize("column", ["trip_id", "speed"])
def test_only_attributes_can_be_untracked(column):
    with pytest.raises(ValueError, match="The attributes are .*vehicle_latitude"):
        dataclasses.replace(VEHICLE_HISTORY_SPEC, untracked=(column,))
