"""History pipeline tests. All files and polls, including malformed ones, are synthetic."""

import pytest

from snapflow.plans.history.chains import (
    POSITIONS,
    REJECTED_FILES,
    apply_landed_files,
    run_poll_chain,
)
from snapflow.plans.history.table import CURSORS, HISTORY
from snapflow.plans.history.vehicles import DUPLICATE_ENTITIES
from snapflow.plans.ingest.bronze import BRONZE
from snapflow.sources.landing import LandingFolder
from snapflow.sources.store import Store
from tests.builders import (
    document,
    feed,
    make_dataframe,
    write_landing_file,
    make_poll,
    snapshot,
    values,
    vehicle,
    write_table,
)
from tests.by_hand import build_reference_history, collect_history_rows
from tests.failures import crash_at_commit

STATES = {
    30: [vehicle("v", latitude=1.0)] * 2,
    60: [vehicle("v", latitude=2.0)],
    100: [],
    130: [vehicle("v", latitude=2.0)],
}


def build_expected_history(*versions: int) -> list[tuple]:
    return build_reference_history(
        [snapshot(version, STATES[version]) for version in versions]
    )


@pytest.fixture
def run_chain(spark, store, tmp_path):
    """Return a function that runs the poll pipeline for the given versions and reopens the store."""

    def run_pipeline(*versions: int) -> Store:
        source_path = tmp_path / f"polls-{sum(versions)}.parquet"
        rows = [
            make_poll(version, f"blob {version}", document(version, STATES[version]))
            for version in versions
        ]
        write_table(source_path, "feed_polls", rows)
        run_poll_chain(
            spark,
            str(source_path),
            store.root,
            make_dataframe(spark, "feeds", [feed()]),
        )
        return Store(spark, store.root)

    return run_pipeline


def test_landed_files_are_applied_once_even_if_corrected_later(spark, store, tmp_path):
    root = tmp_path / "landing"
    folder = LandingFolder(spark, root, prefix="/")
    feeds_df = make_dataframe(spark, "feeds", [feed()])
    for version in (30, 100):
        write_landing_file(
            root, f"f/{version}.json", document(version, STATES[version])
        )
    write_landing_file(root, "f/60.json", "")
    write_landing_file(root, "f/latest.json", document(999, []))
    write_landing_file(root, "unregistered/1.json", document(1, STATES[30]))

    for _ in range(2):
        apply_landed_files(folder, feeds_df, store)
    assert store.commits == 1
    assert collect_history_rows(store.read(HISTORY)) == build_expected_history(30, 100)
    assert values(store.read(CURSORS)) == [("f", 100)]
    assert values(store.read(DUPLICATE_ENTITIES), "version", "reason") == [
        (30, "duplicate_key")
    ]
    assert values(store.read(REJECTED_FILES), "file_path", "reason") == [
        ("/f/60.json", "bad_json"),
        ("/f/latest.json", "bad_file_name"),
    ]

    for version in (60, 130):
        write_landing_file(
            root, f"f/{version}.json", document(version, STATES[version])
        )
    apply_landed_files(folder, feeds_df, store)
    assert collect_history_rows(store.read(HISTORY)) == build_expected_history(*STATES)


def test_duplicate_versions_resolve_to_max_path_and_latest_content_across_runs(
    spark, store, tmp_path
):
    def ingest_and_collect_history(*files):
        for file_stem, state_version in files:
            write_landing_file(
                tmp_path,
                f"landing/f/{file_stem}.json",
                document(0, STATES[state_version]),
            )
        folder = LandingFolder(spark, tmp_path / "landing")
        apply_landed_files(folder, make_dataframe(spark, "feeds", [feed()]), store)
        return collect_history_rows(store.read(HISTORY))

    ingest_and_collect_history(("30", 30), ("060", 30), ("130", 100))
    assert ingest_and_collect_history(
        ("60", 60), ("130", 130)
    ) == build_expected_history(30, 60, 130)
    assert ingest_and_collect_history(
        ("0060", 100), ("030", 100)
    ) == build_expected_history(30, 60, 130)


@pytest.mark.parametrize("stage", [2, 3], ids=["before flat", "before history"])
def test_poll_pipeline_recovers_after_crash(run_chain, stage):
    with crash_at_commit(stage):
        run_chain(*STATES)
    store = run_chain(*STATES)
    assert (store.read(BRONZE).count(), store.read(POSITIONS).count()) == (4, 4)
    assert collect_history_rows(store.read(HISTORY)) == build_expected_history(*STATES)


def test_poll_pipeline_handles_late_new_and_duplicate_polls(run_chain):
    store = run_chain(30, 100)
    store.compact(BRONZE)
    store.compact(POSITIONS)
    store = run_chain(30, 60, 130)
    assert store.read(POSITIONS).count() == 4
    assert collect_history_rows(store.read(HISTORY)) == build_expected_history(*STATES)
