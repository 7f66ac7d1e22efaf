"""Components and shortest paths must match reference implementations for any graph partitioning."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from snapflow.operators.graphs import connected_components, shortest_paths
from snapflow.plans.transit import network, network_sql
from snapflow.plans.transit.arrivals import CALL_FIELDS, extract_trip_legs
from snapflow.session import successive_tables
from snapflow.sources.recordings import read_trips
from tests.builders import in_order, values
from tests.by_hand import find_connected_components
from tests.comparison import assert_same_table, run_sql

PARAMETRIZE_BLOCK_SIZES = pytest.mark.parametrize("block_edges", [5, 1_000])


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the intermediate tables written as the graph operators iterate."""
    written_tables = []

    def spy_successive_tables(label):
        write_next_table = successive_tables(label)
        return (
            lambda df: written_tables.append(write_next_table(df)) or written_tables[-1]
        )

    monkeypatch.setattr(
        "snapflow.operators.graphs.successive_tables", spy_successive_tables
    )
    return written_tables


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    chain_nodes = random.Random(1).sample(range(40), 40)
    star_edges = [(150, leaf) for leaf in range(100, 130)]
    graphs = {
        "large": [*pairwise(chain_nodes), *star_edges, (99, 99)],
        "small": [(3, 2), (7, 7), (2, 3)],
    }
    edges = [(key, *edge) for key, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(edges, "key string, source bigint, target bigint")
    assert values(connected_components(edges_df, ["key"])) == in_order(
        (key, *assignment)
        for key, edges in graphs.items()
        for assignment in find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def relax_edges(edges: list[tuple], start_time: int) -> dict:
    best_costs = {0: (start_time, 0)}
    for _ in edges:
        for source, target, duration, departure in edges:
            if source in best_costs and (
                departure is None or best_costs[source][0] <= departure
            ):
                time, hops = best_costs[source]
                candidate = (
                    (time if departure is None else departure) + duration,
                    hops + 1,
                )
                best_costs[target] = min(candidate, best_costs.get(target, (math.inf,)))
    return best_costs


def paths(spark, graphs: dict, start_time: int, block_edges: int):
    edges_df = spark.createDataFrame(
        [(key, *edge) for key, edges in graphs.items() for edge in edges],
        "key string, source bigint, target bigint, duration bigint, departs bigint",
    )
    origins_df = spark.createDataFrame(
        [(key, 0, start_time) for key in graphs], ["key", "origin", "start"]
    )
    return shortest_paths(
        edges_df, origins_df, ["key"], F.floor(F.col("source") / 4), block_edges
    )


@PARAMETRIZE_BLOCK_SIZES
def test_shortest_paths_minimize_time_then_hops(spark, block_edges):
    randrange = random.Random(2).randrange
    graphs = {
        "large": [
            (randrange(12), randrange(12), randrange(1, 4), None) for _ in range(40)
        ],
        "small": [(0, 1, 1, None), (1, 2, 1, None), (0, 2, 2, None), (3, 0, 1, None)],
    }
    assert values(
        paths(spark, graphs, 0, block_edges), "key", "node", "time", "hops"
    ) == in_order(
        (key, node, *cost)
        for key, edges in graphs.items()
        for node, cost in relax_edges(edges, 0).items()
    )


@PARAMETRIZE_BLOCK_SIZES
def test_shortest_paths_respect_departure_times(spark, block_edges):
    randrange = random.Random(3).randrange
    graphs = {
        "large": [
            (randrange(10), randrange(10), randrange(1, 5), randrange(30))
            for _ in range(60)
        ],
        "small": [(0, 1, 5, 10), (1, 2, 1, 14), (1, 3, 1, 15), (0, 4, 1, 9)],
    }
    assert values(
        paths(spark, graphs, 10, block_edges), "key", "node", "time"
    ) == in_order(
        (key, node, time)
        for key, edges in graphs.items()
        for node, (time, _) in relax_edges(edges, 10).items()
    )


def test_long_chain_converges_to_one_component_in_few_iterations(spark, passes):
    chain_edges = list(pairwise(random.Random(4).sample(range(501), 501)))
    components_df = connected_components(
        spark.createDataFrame(chain_edges, ["source", "target"])
    )
    assert values(components_df) == [(node, 0) for node in range(501)]
    assert len(passes) <= 10


def test_long_path_iterates_per_block_and_drops_intermediate_tables(spark, passes):
    chain_edges = [
        (*endpoints, 2, None)
        for edge in pairwise(range(501))
        for endpoints in (edge, edge[::-1])
    ]
    paths_df = paths(spark, {"chain": chain_edges}, 0, block_edges=200)
    assert values(paths_df, "node", "time", "hops") == [
        (node, 2 * node, node) for node in range(501)
    ]
    assert 5 <= len(passes) <= 25
    with pytest.raises(Exception, match="not exist"):
        passes[-2].count()


@pytest.mark.parametrize(
    "job, statement",
    [
        (network.riding_times, network_sql.FASTEST_TIMES_FROM_HUB),
        (network.earliest_arrivals, network_sql.EARLIEST_ARRIVALS_FROM_HUB),
    ],
    ids=["riding times", "earliest arrivals"],
)
def test_network_jobs_match_sql_with_multiple_blocks(
    spark, recorded_feeds, passes, job, statement
):
    paths_df = job(
        extract_trip_legs(read_trips(spark, recorded_feeds, *CALL_FIELDS)),
        block_edges=20,
    )
    assert assert_same_table(paths_df.toArrow(), run_sql(statement, recorded_feeds)) > 0
    assert len(passes) > 1
