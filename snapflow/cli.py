"""Collect, flatten, version and analyse real-time transit feeds.

Sources are Parquet files or folders, read with their table's declared schema. Targets are stores:
folders of tables that are committed together. Spark settings come from spark-submit or --conf.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapflow.catalog import discover_jobs
from snapflow.operators.history import BOUND_COMMENTS, HistorySpec
from snapflow.plans.history import audits, chains, trips_and_alerts, vehicles
from snapflow.plans.history.table import HistoryTable
from snapflow.plans.ingest import bronze, downloads, files, typed
from snapflow.plans.ingest.flatten import POSITION_COMMENTS, SNAPSHOT_COMMENTS
from snapflow.schemas import FEED_KINDS
from snapflow.session import create_session
from snapflow.sources.landing import LandingFolder
from snapflow.sources.recordings import BATCH_BYTES, read_rows
from snapflow.sources.store import Store
from snapflow.streaming.alerts import send_notices
from snapflow.streaming.files import load_snapshot_files, serve_vehicle_files
from snapflow.streaming.fleet import (
    count_fleet_windows,
    find_untracked_trips,
    track_sessions,
)
from snapflow.streaming.history import LATE_SNAPSHOTS, maintain_history
from snapflow.streaming.polls import collect_polls, watch_stalls
from snapflow.streaming.replicas import replicate_changes, track_last_positions

# Maps each history subject to its spec and the table that defines its snapshot schema.
HISTORY_SOURCES = {
    "vehicles": (vehicles.VEHICLE_HISTORY_SPEC, "vehicle_snapshots"),
    "trips": (trips_and_alerts.TRIPS, "trip_snapshots"),
    "predictions": (trips_and_alerts.PREDICTIONS, "trip_snapshots"),
    "alerts": (trips_and_alerts.ALERTS, "alert_snapshots"),
}
LAYOUTS = {"declared": downloads.DECLARED_LAYOUT, "full": downloads.FULL_LAYOUT}


def list_jobs() -> None:
    """List the jobs that `run` accepts."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{_get_doc_summary(job)}")


def run_job(
    spark: SparkSession, job: str, data: str, output: str | None = None
) -> None:
    """Run a job on a folder of recorded tables."""
    _write_or_show(discover_jobs()[job](spark, data), output)


def adopt_envelopes(spark: SparkSession, source: str, target: str) -> None:
    """Import envelopes from a legacy collector into the bronze table."""
    bronze.adopt_envelopes(
        read_rows(spark, source, "bronze_envelopes"), Store(spark, target)
    )


def merge_polls(spark: SparkSession, source: str, target: str) -> None:
    """Merge a poll log into the bronze table, inserting only new blobs."""
    polls = read_rows(spark, source, "feed_polls")
    bronze.merge_polls(polls, Store(spark, target), bronze.BLOB_KEY)


def load_downloads(
    spark: SparkSession, source: str, target: str, layout: str = "declared"
) -> None:
    """Decode binary downloads into the bronze table."""
    downloads_df = read_rows(spark, source, "feed_downloads")
    downloads.load_downloads(downloads_df, Store(spark, target), LAYOUTS[layout])


def compact_bronze(spark: SparkSession, store: str) -> None:
    """Compact the bronze table, deduplicating blobs and organizing files by feed and day."""
    table_store = Store(spark, store)
    bronze.compact_envelopes(table_store.read(bronze.BRONZE), table_store)


def export_bronze(spark: SparkSession, store: str, landing: str) -> None:
    """Export the bronze table as one JSON file per feed and version."""
    files.export_envelopes(
        Store(spark, store).read(bronze.BRONZE), LandingFolder(spark, landing)
    )


def update_history(
    spark: SparkSession,
    action: str,
    source: str,
    target: str,
    subject: str = "vehicles",
    untracked: Sequence[str] = (),
    source_table: str | None = None,
) -> None:
    """Rebuild, advance, repair or verify a history table from a table of snapshots."""
    spec, table = _resolve_history_source(subject, untracked)
    history = HistoryTable(Store(spark, target), spec)
    if source_table:
        snapshots = Store(spark, source).read(source_table)
    else:
        snapshots = read_rows(spark, source, table)
    match action:
        case "rebuild":
            history.rebuild(snapshots)
        case "advance" if source_table:
            history.advance(snapshots)
        case "advance":
            history.catch_up(source, table)
        case "repair":
            history.repair(snapshots).groupBy("action").count().show()
        case "verify":
            if mismatches := audits.find_unmatched_snapshots(
                history.rows(), snapshots, spec
            ).count():
                raise SystemExit(
                    f"The history differs from {mismatches} of the snapshots."
                )


def splice_late(spark: SparkSession, store: str, subject: str = "vehicles") -> None:
    """Repair a history table with the late-arriving snapshots saved by its streaming job."""
    history = HistoryTable(Store(spark, store), HISTORY_SOURCES[subject][0])
    history.repair(history.store.read(LATE_SNAPSHOTS)).groupBy("action").count().show()


def history_from_files(
    spark: SparkSession, landing: str, target: str, feeds: DataFrame
) -> None:
    """Update the vehicle history table from the files in a landing folder."""
    chains.apply_landed_files(
        LandingFolder(spark, landing), feeds, Store(spark, target)
    )


def stream_files(
    spark: SparkSession,
    landing: str,
    target: str,
    feeds: DataFrame,
    kinds: Sequence[str] = FEED_KINDS,
    until_drained: bool = False,
) -> None:
    """Stream files from a landing folder into one typed table per feed kind."""
    load_snapshot_files(
        LandingFolder(spark, landing), feeds, target, kinds, until_drained
    )


def serve_files(
    spark: SparkSession,
    landing: str,
    target: str,
    feeds: DataFrame,
    bronze_name: str = "vehicle_files",
    flat_name: str = "vehicle_positions",
    history_name: str = "vehicle_history",
    until_drained: bool = False,
) -> None:
    """Stream landed vehicle files into a bronze table, flat view and history in the catalog."""
    names = (bronze_name, flat_name, history_name)
    serve_vehicle_files(
        LandingFolder(spark, landing), feeds, target, *names, until_drained
    )


def stream_history(
    spark: SparkSession,
    source: str,
    target: str,
    subject: str = "vehicles",
    untracked: Sequence[str] = (),
    until_drained: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Incrementally update a history table as snapshots arrive."""
    spec, table = _resolve_history_source(subject, untracked)
    maintain_history(spark, source, target, spec, table, until_drained, batch_bytes)


def read_stored(
    spark: SparkSession, store: str, table: str, output: str | None = None
) -> None:
    """Show a stored table, or export it as plain Parquet."""
    _write_or_show(Store(spark, store).read(table), output)


def query_stored(
    spark: SparkSession, store: str, query: str, output: str | None = None
) -> None:
    """Run a Spark SQL query against the tables in a store."""
    Store(spark, store).create_views()
    _write_or_show(spark.sql(query), output)


def name_stored(spark: SparkSession, store: str, table: str, name: str) -> None:
    """Register a stored table in the catalog so SQL queries always read its latest commit."""
    comments = (
        SNAPSHOT_COMMENTS
        | POSITION_COMMENTS
        | bronze.ENVELOPE_COMMENTS
        | BOUND_COMMENTS
    )
    Store(spark, store).name_table(
        table, name, f"The table {table} of {store}.", comments
    )


def compact_stored(
    spark: SparkSession, store: str, table: str, sort_by: Sequence[str] = ()
) -> None:
    """Compact a stored table into a single folder of well-sized files."""
    Store(spark, store).compact(table, sort_by=sort_by)


def list_folders(spark: SparkSession, store: str) -> None:
    """List the `load_id` folders that a store still references."""
    table_store = Store(spark, store)
    for table in table_store.tables:
        print(*table_store.folders(table), sep="\n")


COMMANDS: dict[str, Callable[..., None]] = {
    "jobs": list_jobs,
    "run": run_job,
    "load-polls": bronze.load_poll_log,
    "adopt-envelopes": adopt_envelopes,
    "merge-polls": merge_polls,
    "load-downloads": load_downloads,
    "compact-bronze": compact_bronze,
    "type-bronze": typed.type_new_envelopes,
    "export-bronze": export_bronze,
    "history": update_history,
    "splice-late": splice_late,
    "history-from-files": history_from_files,
    "history-from-polls": chains.run_poll_chain,
    "stream-polls": collect_polls,
    "stream-files": stream_files,
    "serve-files": serve_files,
    "stream-history": stream_history,
    "stream-changes": replicate_changes,
    "stream-last-positions": track_last_positions,
    "stream-fleet-windows": count_fleet_windows,
    "stream-sessions": track_sessions,
    "stream-untracked-trips": find_untracked_trips,
    "stream-notices": send_notices,
    "stream-stalls": watch_stalls,
    "read": read_stored,
    "sql": query_stored,
    "name": name_stored,
    "compact": compact_stored,
    "folders": list_folders,
}

# Each parameter of a command's function, except `spark`, is exposed as a CLI option.
OPTIONS = {
    "job": {
        "help": "a name that `jobs` lists",
        "choices": discover_jobs(),
        "metavar": "NAME",
    },
    "data": {"help": "the folder of recorded tables, each named TABLE.parquet"},
    "output": {
        "help": "a new folder for the result; without it, the first rows are shown"
    },
    "source": {"help": "the Parquet input"},
    "source_table": {"help": "read the source as a store, and this table of it"},
    "trip_source": {"help": "the folder in which trip snapshots arrive"},
    "vehicle_source": {"help": "the folder in which vehicle snapshots arrive"},
    "landing": {"help": "the landing folder, laid out as DATA_ID/VERSION.json"},
    "feeds": {"help": "the feed registry, as Parquet"},
    "target": {"help": "the store to write to; created if it is absent"},
    "store": {"help": "an existing store"},
    "table": {"help": "a table of the store"},
    "name": {"help": "a name in Spark's catalog"},
    "bronze_name": {
        "help": "the catalog name of the nested snapshots (default: %(default)s)"
    },
    "flat_name": {
        "help": "the catalog name of the flat positions (default: %(default)s)"
    },
    "history_name": {"help": "the catalog name of the history (default: %(default)s)"},
    "layout": {
        "help": "`full` also keeps bearing, speed, delay and cause",
        "choices": LAYOUTS,
    },
    "query": {"help": "a SELECT statement that names tables of the store"},
    "sort_by": {
        "help": "columns that readers filter on, such as __START_AT",
        "nargs": "+",
    },
    "action": {
        "help": "what to do",
        "choices": ("rebuild", "advance", "repair", "verify"),
    },
    "subject": {
        "help": "what the history is about (default: %(default)s)",
        "choices": HISTORY_SOURCES,
    },
    "untracked": {"help": "attributes whose change opens no new row", "nargs": "+"},
    "kinds": {"help": "the kinds of feed to load", "nargs": "+", "choices": FEED_KINDS},
    "until_drained": {"help": "stop when no input is left", "action": "store_true"},
    "batch_bytes": {"help": "how much of a backlog one batch takes", "type": int},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="snapflow", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(function), description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    settings = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snapflow").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = create_session(settings=settings)
    if "feeds" in options:
        options["feeds"] = read_rows(options["spark"], options["feeds"], "feeds")
    command(**options)


def _resolve_history_source(
    name: str, untracked: Sequence[str]
) -> tuple[HistorySpec, str]:
    spec, table = HISTORY_SOURCES[name]
    return dataclasses.replace(spec, untracked=tuple(untracked)), table


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
