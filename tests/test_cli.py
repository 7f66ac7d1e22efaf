import re
import shlex
from pathlib import Path

import pytest

from snapflow.catalog import discover_jobs
from snapflow.cli import COMMANDS, main
from snapflow.sources.store import Store
from tests.builders import (
    document,
    download,
    feed,
    write_landing_file,
    make_poll,
    snapshot,
    values,
    vehicle,
    write_table,
)
from tests.by_hand import build_reference_history, collect_history_rows

SNAPSHOTS = [
    snapshot(version, [vehicle("v", latitude=version / 4)]) for version in (1, 2, 3)
]


@pytest.fixture
def snapflow(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, expanding `@` to the test's temp directory."""
    monkeypatch.setattr("snapflow.cli.create_session", lambda settings: spark)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(
        discover_jobs()
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out


def test_run_writes_output_and_fails_if_it_exists(
    spark, snapflow, tmp_path, recorded_feeds
):
    command = f"run --job list_snapshot_files --data {recorded_feeds} --output @files"
    snapflow(command)
    assert not spark.read.parquet(str(tmp_path / "files")).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        snapflow(command)


def test_builds_history_from_polls_and_downloads_via_landing_files(
    spark, snapflow, tmp_path
):
    download_payload, *poll_payloads = (
        document(row["version"], row["entity"]) for row in SNAPSHOTS
    )
    write_table(tmp_path / "feeds", "feeds", [feed()])
    write_table(
        tmp_path / "downloads", "feed_downloads", [download(1, download_payload)]
    )
    polls = [
        make_poll(poll_id, str(poll_id), payload)
        for poll_id, payload in enumerate(poll_payloads)
    ]
    write_table(tmp_path / "polls/part.parquet", "feed_polls", polls)

    snapflow("load-downloads --source @downloads --target @bronze")
    snapflow("compact-bronze --store @bronze")
    snapflow("stream-polls --source @polls --target @bronze --until-drained")
    snapflow("export-bronze --store @bronze --landing @landing")
    snapflow("history-from-files --landing @landing --feeds @feeds --target @history")
    snapflow("compact --store @history --table history --sort-by __START_AT")
    snapflow("read --store @history --table history --output @plain")
    assert collect_history_rows(
        spark.read.parquet(str(tmp_path / "plain"))
    ) == build_reference_history(SNAPSHOTS)


def test_sql_command_queries_nested_payload_fields(snapflow, tmp_path, capsys):
    write_table(
        tmp_path / "polls",
        "feed_polls",
        [make_poll(1, "A", document(5, [vehicle("bus 7")]))],
    )
    snapflow("load-polls --source @polls --target @bronze")
    snapflow(
        "sql --store @bronze --query 'SELECT payload:entity[0].vehicle.vehicle FROM bronze'"
    )
    assert '{"id":"bus 7"}' in capsys.readouterr().out


def test_splice_late_merges_late_snapshots_into_history(spark, snapflow, tmp_path):
    late_snapshot = snapshot(0, [vehicle("early bird")], delay=99)
    write_table(
        tmp_path / "snapshots/1.parquet",
        "vehicle_snapshots",
        [*SNAPSHOTS, late_snapshot],
    )
    snapflow("stream-history --source @snapshots --target @history --until-drained")
    snapflow("splice-late --store @history")
    history_df = Store(spark, tmp_path / "history").read("history")
    assert collect_history_rows(history_df) == build_reference_history(
        [late_snapshot, *SNAPSHOTS]
    )


def test_verify_fails_until_history_is_up_to_date(spark, snapflow, tmp_path):
    options = "--source @snapshots --target @history --untracked entity_id"
    write_table(tmp_path / "snapshots/1.parquet", "vehicle_snapshots", SNAPSHOTS[:1])
    snapflow(f"history --action rebuild {options}")
    write_table(tmp_path / "snapshots/2.parquet", "vehicle_snapshots", SNAPSHOTS[1:])
    with pytest.raises(SystemExit, match="differs from 2"):
        snapflow(f"history --action verify {options}")
    snapflow(f"history --action advance {options}")
    snapflow(f"history --action verify {options}")
    assert values(Store(spark, tmp_path / "history").read("cursors")) == [("f", 3)]


def test_history_from_landing_files_and_typed_tables_is_queryable_by_name(
    spark, snapflow, tmp_path
):
    write_table(tmp_path / "feeds", "feeds", [feed()])
    options = "--source @typed --source-table vehicle_positions --target @h"
    for count, row in enumerate(SNAPSHOTS[:2], 1):
        write_landing_file(
            tmp_path,
            f"landing/f/{row['version']}.json",
            document(row["version"], row["entity"]),
        )
        snapflow(
            "stream-files --landing @landing --feeds @feeds --target @typed --until-drained"
        )
        snapflow(f"history --action advance {options}")
        if count == 1:
            snapflow("name --store @h --table history --name moves")
        assert collect_history_rows(spark.sql("FROM moves")) == build_reference_history(
            SNAPSHOTS[:count]
        )

    snapflow(
        "serve-files --landing @landing --feeds @feeds --target @served --until-drained"
    )
    assert collect_history_rows(
        spark.sql("FROM vehicle_history")
    ) == build_reference_history(SNAPSHOTS[:2])
