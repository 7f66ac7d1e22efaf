"""Check that the cost of a small incremental batch stays roughly constant as the store grows."""

import re

import pytest

from snapflow.plans.history.table import HistoryTable
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.plans.ingest.bronze import merge_polls
from snapflow.plans.ingest.files import next_snapshot
from snapflow.plans.ingest.typed import load_typed_tables
from snapflow.sources.recordings import read_rows
from snapflow.sources.store import Store
from snapflow.streaming.alerts import append_notices
from snapflow.streaming.fleet import update_untracked
from tests.builders import (
    document,
    make_envelope,
    feed,
    make_dataframe,
    make_poll,
    snapshot,
    vehicle,
    write_table,
)
from tests.costs import measure_job_metrics


def collect(spark, store, numbers):
    polls = [
        make_poll(number, str(number), document(30 * number, [])) for number in numbers
    ]
    merge_polls(make_dataframe(spark, "feed_polls", polls), store)


def parse(spark, store, numbers):
    envelopes = [make_envelope(str(number), 30 * number, {}) for number in numbers]
    feeds_df = make_dataframe(spark, "feeds", [feed()])
    load_typed_tables(
        make_dataframe(spark, "bronze_envelopes", envelopes), feeds_df, store
    )


def listed(spark, numbers, *columns):
    base_columns = (
        "'f' AS data_id",
        "30 * id AS version",
        "timestamp_seconds(30 * id) AS landed_at",
    )
    return spark.range(numbers.start, numbers.stop).selectExpr(*base_columns, *columns)


def notify(spark, store, numbers):
    columns = ("string(id) AS alert_id", "'Detour' AS headline", "0 AS entity_index")
    append_notices(listed(spark, numbers, *columns), store)


def find_ghosts(spark, store, numbers):
    columns = ("'a' AS agency_id", "true AS is_due", "array('t') AS trip_ids")
    update_untracked(listed(spark, numbers, *columns), store)


@pytest.mark.parametrize("apply", [collect, parse, notify, find_ghosts])
def test_batch_shuffle_does_not_grow_with_store_size(spark, tmp_path, apply):
    def measure_shuffle(num_stored: int) -> int:
        store = Store(spark, tmp_path / str(num_stored))
        apply(spark, store, range(2_000 - num_stored, 2_000))
        return measure_job_metrics(
            spark, tmp_path, lambda: apply(spark, store, range(1_998, 2_003))
        ).shuffled

    assert 0 < measure_shuffle(2_000) <= 1.1 * measure_shuffle(200)


def test_catch_up_skips_processed_entities_and_files(spark, store, tmp_path):
    table = HistoryTable(store, VEHICLE_HISTORY_SPEC)
    source = tmp_path / "the source"

    def write_snapshots(hour: int, *data_ids: str) -> int:
        versions = range(3_600 * hour, 3_600 * (hour + 1), 30)
        rows = [
            snapshot(version, [vehicle("v")], data_id)
            for version in versions
            for data_id in data_ids
        ]
        write_table(source / f"{hour}.parquet", "vehicle_snapshots", rows)
        return len(rows)

    def catch_up() -> None:
        table.catch_up(str(source), "vehicle_snapshots")

    old_count = write_snapshots(0, "ended") + sum(
        write_snapshots(hour, "a", "it's", "z") for hour in range(1, 40)
    )
    catch_up()
    assert (
        measure_job_metrics(spark, tmp_path, catch_up).read <= 2 * 40
        and store.commits == 1
    )
    new_count = write_snapshots(40, "a", "new")
    assert measure_job_metrics(spark, tmp_path, catch_up).read < 6 * new_count
    assert table.current().count() == 5

    new_count = write_snapshots(41, "a", "z")
    snapshots_df = read_rows(spark, str(source), "vehicle_snapshots")
    key_scan_row_count = old_count + 2 * new_count
    metrics = measure_job_metrics(spark, tmp_path, lambda: table.advance(snapshots_df))
    assert metrics.read < key_scan_row_count + 5 * new_count


def test_path_filter_is_pushed_down_to_file_text_scan(spark, recorded_feeds, capsys):
    next_snapshot(spark, recorded_feeds).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*In\(file_path.*\nReadSchema: .*file_text", plan)
