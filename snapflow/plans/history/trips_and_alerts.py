"""SCD Type 2 histories of trips, stop predictions and service alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length
from snapflow.functions.times import DAY, time_slice
from snapflow.operators.entities import alert_entities, stop_updates, trip_entities
from snapflow.operators.history import END, START, HistorySpec
from snapflow.operators.ordered import aggregate_preceding
from snapflow.plans.history.table import HistoryTable
from snapflow.sources.recordings import read_table, read_trips
from snapflow.sources.store import Store

_STOP_KEYS = ("trip_id", "stop_sequence", "stop_id")
_PREDICTION = ("route_id", "stop_relationship", "arrival_ts", "departure_ts")


def _extract_predictions(snapshots: DataFrame) -> DataFrame:
    return stop_updates(snapshots, *_STOP_KEYS, *_PREDICTION)


def _extract_trips(snapshots: DataFrame) -> DataFrame:
    trips = trip_entities(
        snapshots, "trip_id", "route_id", "trip_relationship", "stops"
    )
    return trips.withColumns(
        {"next_stop_id": F.get("stops", 0).stopId, "stops_ahead": list_length("stops")}
    )


def _extract_alerts(snapshots: DataFrame) -> DataFrame:
    """Extract alerts, replacing null arrays with empty ones so that the two compare as equal."""

    def coalesce_array(column: str, alias: str) -> Column:
        return F.coalesce(column, F.array()).alias(alias)

    alert = F.struct(
        coalesce_array("periods", "activePeriod"),
        coalesce_array("targets", "informedEntity"),
        F.struct(coalesce_array("headers", "translation")).alias("headerText"),
        F.struct(coalesce_array("descriptions", "translation")).alias(
            "descriptionText"
        ),
    )
    return alert_entities(snapshots).withColumn("alert", alert)


PREDICTIONS = HistorySpec(
    (*_STOP_KEYS, *_PREDICTION),
    keys=_STOP_KEYS,
    unnest=_extract_predictions,
    preference=("entity_index", "stop_index"),
)
TRIPS = HistorySpec(
    ("trip_id", "route_id", "trip_relationship", "next_stop_id", "stops_ahead"),
    keys=("trip_id",),
    unnest=_extract_trips,
)
ALERTS = HistorySpec(("alert_id", "alert"), keys=("alert_id",), unnest=_extract_alerts)


def alert_revisions(history: DataFrame) -> DataFrame:
    """Summarize an alert history, numbering each alert's revisions from 1."""
    summary_columns = {
        "header_text": F.get("alert.headerText.translation.text", 0),
        "period_count": list_length("alert.activePeriod"),
        "target_count": list_length("alert.informedEntity"),
    }
    numbered = aggregate_preceding(
        history.withColumns(summary_columns).drop("alert"),
        ALERTS.identity,
        [START],
        time_slice(F.unix_seconds(START), DAY),
        earlier=(F.sum, F.lit(1)),
    )
    revision = (F.zeroifnull("earlier") + 1).alias("revision")
    return numbered.select(
        "data_id", "alert_id", revision, *summary_columns, START, END
    )


def _backfill(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    table = HistoryTable(Store.scratch(snapshots.sparkSession, "history"), spec)
    table.rebuild(snapshots)
    return table.rows()


def stop_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the history of each stop's predicted times."""
    return _backfill(read_table(spark, data_dir, "trip_snapshots"), PREDICTIONS)


def trip_progress_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the history of when each trip appeared, passed a stop or was canceled."""
    return _backfill(read_trips(spark, data_dir, "stopId"), TRIPS)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the full alert history and return a summary of each revision."""
    return alert_revisions(
        _backfill(read_table(spark, data_dir, "alert_snapshots"), ALERTS)
    )
