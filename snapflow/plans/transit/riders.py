"""Rider experience metrics: route punctuality and transfer wait times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import as_document
from snapflow.functions.times import LOCAL_ZONE
from snapflow.operators.entities import stop_updates, with_service_day
from snapflow.operators.ordered import with_previous
from snapflow.operators.quantiles import integer_quantile
from snapflow.operators.rows import evaluate_once, keep_last, force_shuffle_join
from snapflow.operators.time_joins import interval_join
from snapflow.plans.transit.arrivals import (
    CALL_FIELDS,
    CALL_KEY,
    extract_arrival_predictions,
    is_observed,
    get_observed_calls,
)
from snapflow.schemas import (
    EXTRA_FIELDS,
    TRIP_UPDATES,
    document_layout,
    spark_schema,
    with_fields,
)
from snapflow.session import materialize
from snapflow.sources.recordings import read_table, read_trips

LATE_AFTER_S = 180
MAX_TRANSFER_S = 3_600

_ARRIVAL_PATH = "entity.tripUpdate.stopTimeUpdate.arrival"


def compute_punctuality(
    envelopes: DataFrame, late_after_s: int = LATE_AFTER_S, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count early, on-time and late observed calls per route and day, with delay percentiles.

    Schedule delay is not in the declared schema, so it is parsed from the raw payloads.
    """
    layout = with_fields(
        document_layout(TRIP_UPDATES), {_ARRIVAL_PATH: EXTRA_FIELDS[_ARRIVAL_PATH]}
    )
    document = as_document(envelopes, "payload", spark_schema(layout))
    version = F.unix_seconds("update_ts").alias("version")
    snapshots = evaluate_once(envelopes, document=document).select(
        "data_id", "blob_id", "update_ts", version, "document.*"
    )
    required_cols = ["trip_id", "stop_sequence", "arrival"]
    updates = stop_updates(
        with_service_day(snapshots, zone), *required_cols, "route_id", "delay"
    )
    order_cols = ("update_ts", "blob_id", "entity_index", "stop_index")
    delay = F.col("delay")
    return (
        keep_last(updates.dropna(subset=required_cols), CALL_KEY, *order_cols)
        .withColumn("published", F.col("update_ts").cast("decimal(20, 6)"))
        .where(is_observed(version="published"))
        .groupBy("data_id", "service_day", "route_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(delay < 0).alias("early_calls"),
            F.count_if(delay.between(0, late_after_s)).alias("on_time_calls"),
            F.count_if(delay > late_after_s).alias("late_calls"),
            F.count_if(delay.isNull()).alias("unknown_calls"),
            integer_quantile("delay", 0.5).alias("median_delay_s"),
            integer_quantile("delay", 0.9).alias("p90_delay_s"),
        )
    )


def compute_transfer_waits(
    calls: DataFrame, max_wait_s: int = MAX_TRANSFER_S
) -> DataFrame:
    """Aggregate waits from each arrival to the next on another route, per stop and route pair.

    Each arrival covers the interval since its route's previous arrival, capped at `max_wait_s`.
    Joining on these intervals yields one row per call and route instead of one per later arrival.
    """
    stop_key = ["stop_id", "data_id"]
    arrival = F.col("arrival")
    calls = materialize(
        calls.select(*stop_key, "route_id", "arrival").dropna(), "calls"
    )
    interval_start = F.coalesce(F.col("previous.arrival") + 1, arrival - max_wait_s)
    intervals = with_previous(
        calls.distinct(), [*stop_key, "route_id"], "arrival", max_wait_s
    ).select(
        *stop_key,
        F.col("route_id").alias("to_route_id"),
        interval_start.alias("since"),
        arrival.alias("comes"),
    )
    interval_args = (arrival, F.col("since"), F.col("comes") + 1)
    bin_widths = sorted({64, max_wait_s + 1})
    return (
        interval_join(
            calls, force_shuffle_join(intervals), stop_key, *interval_args, bin_widths
        )
        .where("route_id != to_route_id")
        .withColumn("wait", F.col("comes") - arrival)
        .groupBy(
            "data_id",
            "stop_id",
            F.col("route_id").alias("from_route_id"),
            "to_route_id",
        )
        .agg(
            F.count("*").alias("connections"),
            integer_quantile("wait", 0.5).alias("median_wait_s"),
            integer_quantile("wait", 0.9).alias("p90_wait_s"),
        )
    )


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per route and day from the delays in the recorded payloads."""
    return compute_punctuality(read_table(spark, data_dir, "bronze_envelopes"))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers between routes at shared stops."""
    return compute_transfer_waits(
        get_observed_calls(
            extract_arrival_predictions(read_trips(spark, data_dir, *CALL_FIELDS))
        )
    )
