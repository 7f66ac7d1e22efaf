"""Graph analysis of each feed's stops: connected components and shortest paths from the hub."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.times import time_slice
from snapflow.operators.entities import trip_entities
from snapflow.operators.graphs import BLOCK_EDGES, connected_components, shortest_paths
from snapflow.operators.quantiles import integer_quantile
from snapflow.operators.rows import keep_first
from snapflow.plans.transit.arrivals import CALL_FIELDS, extract_trip_legs
from snapflow.session import materialize
from snapflow.sources.recordings import read_trips

_LEG_TO_EDGE_COLUMNS = {"from_stop_id": "source", "to_stop_id": "target"}


def find_stop_components(snapshots: DataFrame) -> DataFrame:
    """Label each stop with its connected component's ID (the lowest stop ID) and size.

    Linking a trip's stops to its lowest stop ID gives the same components as linking every pair.
    """
    edges = (
        trip_entities(snapshots, "stops")
        .withColumn("source", F.array_min("stops.stopId"))
        .select("data_id", "source", F.explode("stops.stopId").alias("target"))
        .where("target IS NOT NULL")
        .distinct()
    )
    stops = connected_components(materialize(edges, "stop-links"), ["data_id"])
    sizes = stops.groupBy("data_id", "component").agg(
        F.count("*").alias("component_size")
    )
    return (
        stops.join(sizes, ["data_id", "component"])
        .withColumnsRenamed({"node": "stop_id", "component": "component_id"})
        .select("data_id", "stop_id", "component_id", "component_size")
    )


def riding_times(legs: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Compute shortest travel times from each feed's hub, using median leg durations as weights."""
    edges = legs.groupBy("data_id", *_LEG_TO_EDGE_COLUMNS).agg(
        F.count("*").alias("legs"),
        integer_quantile("duration", 0.5).alias("duration"),
        F.lit(None).cast("bigint").alias("departs"),
        F.min("route_id").alias("route_id"),
    )
    paths = _shortest_paths_from_hubs(
        edges, ["data_id"], F.col("route_id"), block_edges
    )
    return paths.withColumnRenamed("time", "travel_s")


def earliest_arrivals(legs: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Compute the earliest arrival at each stop, starting at the hub's first departure each day."""
    graph_keys = ["data_id", "service_day"]
    edges = legs.groupBy(*graph_keys, *_LEG_TO_EDGE_COLUMNS, "departs").agg(
        F.count("*").alias("legs"), F.min("duration").alias("duration")
    )
    paths = _shortest_paths_from_hubs(
        edges, graph_keys, time_slice(F.col("departs"), 60), block_edges
    )
    return paths.withColumn("earliest_ts", F.timestamp_seconds("time")).drop(
        "time", "hops"
    )


def _shortest_paths_from_hubs(
    edges: DataFrame, keys: Sequence[str], locality_key: Column, block_edges: int
) -> DataFrame:
    """Compute shortest paths from each graph's hub.

    The hub is the stop with the most outgoing legs, with ties broken by lowest stop ID.
    """
    edges = materialize(edges.withColumnsRenamed(_LEG_TO_EDGE_COLUMNS), "network")
    stops = edges.groupBy(*keys, F.col("source").alias("origin")).agg(
        F.sum("legs").alias("leaving"), F.zeroifnull(F.min("departs")).alias("start")
    )
    hubs = keep_first(stops, keys, F.desc("leaving"), "origin")
    return (
        shortest_paths(edges, hubs, keys, locality_key, block_edges)
        .withColumnsRenamed({"node": "stop_id", "origin": "hub_stop_id"})
        .select(*keys, "stop_id", "hub_stop_id", "time", "hops")
    )


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stops are connected by published trips to identify isolated subnetworks."""
    return find_stop_components(read_trips(spark, data_dir, "stopId"))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the typical travel time from each network's busiest stop to every reachable stop."""
    return riding_times(extract_trip_legs(read_trips(spark, data_dir, *CALL_FIELDS)))


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest arrival from the hub per stop and day, based on observed trips."""
    return earliest_arrivals(
        extract_trip_legs(read_trips(spark, data_dir, *CALL_FIELDS))
    )
