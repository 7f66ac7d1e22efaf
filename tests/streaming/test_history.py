from snapflow.plans.history.table import HistoryTable
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.sources.store import Store
from snapflow.streaming.history import LATE_SNAPSHOTS, maintain_history
from tests.builders import snapshot, values, vehicle
from tests.by_hand import build_reference_history, collect_history_rows
from tests.failures import crash_at_commit


def test_late_snapshots_are_quarantined_until_repair(spark, deliver, target):
    landed_at_by_version = {10: 11, 30: 31, 20: 32, 25: 50, 40: 60, 50: 60}
    rows = [
        snapshot(
            version, [vehicle("v", latitude=float(version))], delay=landed_at - version
        )
        for version, landed_at in landed_at_by_version.items()
    ]
    maintain_history(
        spark, deliver("vehicle_snapshots", rows[:3]), target, until_drained=True
    )
    source = deliver("vehicle_snapshots", rows[3:])
    with crash_at_commit(2):
        maintain_history(spark, source, target, until_drained=True)
    table_after_crash = HistoryTable(Store(spark, target), VEHICLE_HISTORY_SPEC)
    assert collect_history_rows(table_after_crash.rows()) == build_reference_history(
        rows[:2]
    )

    maintain_history(spark, source, target, until_drained=True)
    table = HistoryTable(Store(spark, target), VEHICLE_HISTORY_SPEC)
    late_df = table.store.read(LATE_SNAPSHOTS)
    assert values(late_df, "version") == [(20,), (25,)]
    assert collect_history_rows(table.rows()) == build_reference_history(
        rows[:2] + rows[4:]
    )
    table.repair(late_df)
    assert collect_history_rows(table.rows()) == build_reference_history(rows)
