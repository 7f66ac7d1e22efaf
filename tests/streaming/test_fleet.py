from snapflow.sources.store import Store
from snapflow.streaming.fleet import (
    SESSIONS,
    UNTRACKED_TRIPS,
    WINDOWS,
    count_fleet_windows,
    find_untracked_trips,
    track_sessions,
)
from snapflow.streaming.lateness import CARRYOVER, DROPPED_SNAPSHOTS
from tests.builders import feed, make_dataframe, snapshot, stop, trip, values, vehicle


def make_vehicle_snapshot(version, landed, trip_id="t", data_id="f"):
    return snapshot(version, [vehicle("v", trip_id)], data_id, delay=landed - version)


def test_windows_accept_data_within_lateness_limit_despite_clock_skew(
    spark, deliver, target
):
    def run_and_get_windows(*rows):
        count_fleet_windows(
            spark, deliver("vehicle_snapshots", rows), target, until_drained=True
        )
        windows_df = Store(spark, target).read(WINDOWS).where("data_id = 'f'")
        return values(windows_df, "unix_seconds(window_start)", "snapshots", "trips")

    future_snapshot = make_vehicle_snapshot(10**9, landed=899, data_id="g")
    assert run_and_get_windows(make_vehicle_snapshot(0, 1), future_snapshot) == [
        (0, 1, 1)
    ]
    assert run_and_get_windows(
        make_vehicle_snapshot(299, 899, "other"),
        make_vehicle_snapshot(298, 899, "overdue"),
    ) == [(0, 2, 2)]
    assert run_and_get_windows(
        make_vehicle_snapshot(5_100, 5_101), make_vehicle_snapshot(0, 1)
    ) == [(0, 2, 2), (5_100, 1, 1)]
    state_df = spark.read.format("statestore").load(f"{target}/_progress")
    assert values(state_df, "unix_seconds(key.window.start)") == [
        (5_100,),
        (10**9 - 100,),
    ]


def test_late_event_merges_sessions_and_carryover_stays_bounded(spark, deliver, target):
    def run_and_get_sessions(*rows):
        track_sessions(
            spark, deliver("vehicle_snapshots", rows), target, until_drained=True
        )
        bounds = ("unix_seconds(start_ts)", "unix_seconds(end_ts)")
        return values(
            Store(spark, target).read(SESSIONS), *bounds, "sightings", "trips"
        )

    assert run_and_get_sessions(
        make_vehicle_snapshot(0, 1), make_vehicle_snapshot(600, 601)
    ) == [(0, 0, 1, 1), (600, 600, 1, 1)]
    assert run_and_get_sessions(
        make_vehicle_snapshot(600, 601), make_vehicle_snapshot(300, 700, "other")
    ) == [(0, 600, 3, 2)]
    full_day_snapshots = [
        make_vehicle_snapshot(version, version) for version in range(900, 90_001, 300)
    ]
    assert run_and_get_sessions(*full_day_snapshots) == [(0, 90_000, 301, 2)]
    assert Store(spark, target).read(CARRYOVER).count() == 4
    assert run_and_get_sessions(make_vehicle_snapshot(90_301, 90_302)) == [
        (0, 90_000, 301, 2),
        (90_301, 90_301, 1, 1),
    ]


def test_sessions_include_lagging_feed_and_record_dropped_snapshots(
    spark, deliver, target
):
    def run(*rows):
        track_sessions(
            spark, deliver("vehicle_snapshots", rows), target, until_drained=True
        )

    run(
        make_vehicle_snapshot(5_000, 5_001),
        make_vehicle_snapshot(10, landed=10**9, data_id="slow"),
    )
    run(
        make_vehicle_snapshot(4_000, 4_000, data_id="slow"),
        make_vehicle_snapshot(4_000, 4_000),
    )
    store = Store(spark, target)
    sessions = values(store.read(SESSIONS), "data_id", "unix_seconds(start_ts)")
    assert sessions == [("f", 5_000), ("slow", 4_000)]
    dropped_rows = values(store.read(DROPPED_SNAPSHOTS), "data_id", "version", "reason")
    assert dropped_rows == [("f", 4_000, "out_of_order"), ("slow", 10, "overdue")]


def test_backlog_is_processed_in_bounded_batches_in_mtime_order(spark, deliver, target):
    for start in (2_400, 0, 3_600, 1_200):
        rows = [
            make_vehicle_snapshot(version, version)
            for version in range(start, start + 1_200, 300)
        ]
        source = deliver("vehicle_snapshots", rows, modified_at=10**9 + start)
    track_sessions(spark, source, target, until_drained=True, batch_bytes=1)
    store = Store(spark, target)
    assert store.commits == 4 and store.read(DROPPED_SNAPSHOTS).isEmpty()
    assert values(store.read(SESSIONS), "unix_seconds(end_ts)", "sightings") == [
        (4_500, 16)
    ]


def test_untracked_trip_is_retracted_when_matching_position_arrives(
    spark, deliver, target
):
    feeds_df = make_dataframe(spark, "feeds", [feed("f"), feed("t", "trip_updates")])

    def run(trip_rows, vehicle_rows):
        sources = deliver("trip_snapshots", trip_rows), deliver(
            "vehicle_snapshots", vehicle_rows
        )
        find_untracked_trips(spark, *sources, target, feeds_df, until_drained=True)
        return Store(spark, target)

    due_trips = [trip(trip_id, [stop(1, "s", 1_060)]) for trip_id in ("ghost", "slow")]
    too_early_snapshot = make_vehicle_snapshot(909, 910, "ghost")
    store = run(
        [snapshot(1_000, due_trips, "t"), snapshot(9_000, [], "t")],
        [too_early_snapshot],
    )
    assert values(store.read(UNTRACKED_TRIPS), "trip_id") == [("ghost",), ("slow",)]

    store = run(
        [],
        [
            make_vehicle_snapshot(1_090, 1_690, "slow"),
            make_vehicle_snapshot(9_000, 9_001),
        ],
    )
    assert values(store.read(UNTRACKED_TRIPS), "trip_id") == [("ghost",)]
    assert store.read(UNTRACKED_TRIPS, after=1).isEmpty()

    store = run([snapshot(1_000, due_trips, "t")], [])
    assert values(store.read(UNTRACKED_TRIPS), "trip_id") == [("ghost",)]
    assert (
        run([], [make_vehicle_snapshot(910, 911, "ghost")])
        .read(UNTRACKED_TRIPS)
        .isEmpty()
    )
