import random
from itertools import combinations

from snapflow.functions.proximity import proximity_groups
from tests.builders import apply_column_function
from tests.by_hand import find_connected_components, great_circle_distance_m


def compute_proximity_groups(spark, fleets):
    def assign_groups(fleet):
        return proximity_groups(fleet.y, fleet.x, within_m=150)

    return apply_column_function(
        spark, assign_groups, fleets, "array<struct<y: double, x: double>>"
    )


def test_groups_match_brute_force_connected_components(spark):
    rng = random.Random(3)
    samplers = [
        lambda: (rng.gauss(51, 0.004), rng.gauss(-114, 0.006)),
        lambda: (rng.gauss(51 + rng.randrange(9) * 0.0016, 0.0001), -114.0),
        lambda: (rng.gauss(0, 0.01), rng.choice([-1, 1]) * rng.uniform(179.998, 180)),
        lambda: (rng.uniform(89.99, 90), rng.uniform(-180, 180)),
    ]
    fleets = [
        [sampler() for _ in range(size)]
        for sampler in samplers
        for size in (0, 1, 2, 25, 70)
    ]
    for fleet, group_ids in zip(
        fleets, compute_proximity_groups(spark, fleets), strict=True
    ):
        nodes = range(len(fleet))
        pairs = combinations(nodes, 2)
        edges = [
            (a, b)
            for a, b in pairs
            if great_circle_distance_m(fleet[a], fleet[b]) <= 150
        ]
        assert dict(enumerate(group_ids)) == find_connected_components(nodes, edges)


def test_dense_cluster_and_long_chain_each_form_one_group(spark):
    cluster = [(51.0, -114.0)] * 50_000
    chain = [(10 + step * 0.0013, 20.0) for step in range(5_000)]
    assert compute_proximity_groups(spark, [cluster + chain]) == [
        [0] * len(cluster) + [len(cluster)] * len(chain)
    ]
