"""Reports on the impact of service alerts on trips and routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import list_length
from snapflow.functions.times import DAY, LOCAL_ZONE, epoch_seconds, time_slice
from snapflow.operators.entities import alert_entities, trip_entities, with_service_day
from snapflow.operators.ordered import aggregate_preceding, label_runs
from snapflow.operators.rows import SNAPSHOT_KEY, deduplicate_by_key, force_shuffle_join
from snapflow.operators.time_joins import as_of_join
from snapflow.sources.recordings import read_table, read_trips
from snapflow.sources.registry import with_agency

# Alert target scopes, from most to least specific.
_STOP, _ROUTE, _EVERYTHING = range(3)


def find_affected_trips(
    alert_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    feeds: DataFrame,
    max_age_s: int = 600,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Summarize the affected trip snapshots per alert, trip and service day.

    Each trip snapshot is matched to its agency's latest alert snapshot, at most `max_age_s` older.
    An omitted route or stop in a target acts as a wildcard. To keep this an equi-join, each target
    uses its most specific scope as the join key, and each trip is exploded into keys for its
    stops, its route and an empty-string wildcard.
    """
    targets = _get_active_alert_targets(
        alert_snapshots, trip_snapshots, feeds, max_age_s
    )
    ids_by_scope = F.array("stops.stopId", F.array("route_id"), F.lit([""]))
    trip_scopes = (
        trip_entities(
            with_service_day(trip_snapshots, zone), "trip_id", "route_id", "stops"
        )
        .where("trip_id IS NOT NULL")
        .select("*", F.posexplode(ids_by_scope).alias("scope", "ids"))
        .withColumn("scope_id", F.explode("ids"))
    )
    return (
        force_shuffle_join(trip_scopes)
        .join(targets, [*SNAPSHOT_KEY, "scope", "scope_id"])
        .where("target_route_id IS NULL OR target_route_id = route_id")
        .groupBy("agency_id", "alert_id", "trip_id", "service_day")
        .agg(
            F.count_distinct("version").alias("snapshots"),
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
        )
    )


def _get_active_alert_targets(
    alert_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    feeds: DataFrame,
    max_age_s: int,
) -> DataFrame:
    """Return the distinct targets of the alerts active at each trip snapshot's version."""
    alert_versions = (
        with_agency(alert_snapshots, feeds)
        .groupBy("version", "agency_id")
        .agg(F.max("data_id").alias("data_id"))
    )
    trip_versions = with_agency(trip_snapshots.select(SNAPSHOT_KEY).distinct(), feeds)
    pairs = as_of_join(
        trip_versions, alert_versions, ["agency_id"], "version", max_age_s
    ).select("agency_id", F.struct(*SNAPSHOT_KEY).alias("trips"), "latest.*")
    matched = force_shuffle_join(deduplicate_by_key(alert_snapshots)).join(
        pairs, SNAPSHOT_KEY
    )

    as_of = F.col("trips.version")
    stop = F.col("target.stopId")
    route = F.col("target.routeId")
    in_active_period = F.exists(
        "periods",
        lambda p: (_parse_period_bound(p.start, as_of) <= as_of)
        & (as_of < _parse_period_bound(p.end, as_of + 1)),
    )
    scope = (
        F.when(stop.isNotNull(), _STOP)
        .when(route.isNotNull(), _ROUTE)
        .otherwise(_EVERYTHING)
    )
    return (
        alert_entities(matched, "alert_id", "periods", "targets")
        .where(
            F.isnotnull("alert_id") & ((list_length("periods") == 0) | in_active_period)
        )
        .withColumn("target", F.explode("targets"))
        .select(
            "trips.*",
            "agency_id",
            "alert_id",
            scope.alias("scope"),
            F.coalesce(stop, route, F.lit("")).alias("scope_id"),
            route.alias("target_route_id"),
        )
        .distinct()
    )


def compute_disruption_spans(snapshots: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert periods into disruption intervals per route.

    Uses the latest record for each alert. A missing start or end defaults to the first or last
    version containing the alert, respectively.
    """
    routes = F.array_distinct("targets.routeId").alias("routes")
    alert_record = F.struct("version", "entity_index", "periods", routes)
    periods = (
        alert_entities(snapshots, "alert_id", "periods", "targets")
        .where("alert_id IS NOT NULL")
        .groupBy("alert_id", "data_id")
        .agg(
            F.min("version").alias("first_listed"), F.max(alert_record).alias("latest")
        )
        .withColumn("period", F.explode_outer(F.array_distinct("latest.periods")))
        .select(
            "data_id",
            "alert_id",
            _parse_period_bound(F.col("period.start"), F.col("first_listed")).alias(
                "starts"
            ),
            _parse_period_bound(F.col("period.end"), F.col("latest.version")).alias(
                "ends"
            ),
            F.explode("latest.routes").alias("route_id"),
        )
        .where("starts < ends AND route_id IS NOT NULL")
    )
    route_key = ["data_id", "route_id"]
    start = F.col("starts")
    flagged_periods = aggregate_preceding(
        periods,
        route_key,
        ["starts"],
        time_slice(start, DAY),
        covered_until=(F.max, F.col("ends")),
    ).withColumn(
        "opens_run", F.isnull("covered_until") | (F.col("covered_until") < start)
    )
    return (
        label_runs(flagged_periods, route_key, "starts")
        .groupBy(*route_key, F.timestamp_seconds("run_start").alias("start_ts"))
        .agg(
            F.timestamp_seconds(F.max("ends")).alias("end_ts"),
            F.count_distinct("alert_id").alias("alerts"),
        )
    )


def _parse_period_bound(bound: Column, default: Column) -> Column:
    """Parse a period bound as epoch seconds, returning `default` if missing or null if invalid."""
    return F.when(bound.isNull(), default).otherwise(epoch_seconds(bound))


def alerted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips affected by each service alert while it was active."""
    return find_affected_trips(
        read_table(spark, data_dir, "alert_snapshots"),
        read_trips(spark, data_dir, "stopId"),
        read_table(spark, data_dir, "feeds"),
    )


def route_disruption_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals during which each route had at least one active alert."""
    return compute_disruption_spans(read_table(spark, data_dir, "alert_snapshots"))
