import random
from functools import reduce
from operator import xor

import numpy as np
import pytest

from snapflow.llm.queries import simhash_groups
from snapflow.llm.simhash import find_near_duplicates
from snapflow.llm.vantage_trees import find_close_pairs, pairs_within
from tests.builders import in_order, values
from tests.by_hand import find_connected_components
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, table


def make_clustered_points() -> list[int]:
    """Generate random 64-bit points with one neighbour each, a dense cluster and a long chain."""
    rng = random.Random(1)

    def flip_random_bits(point: int, num_bits: int) -> int:
        return reduce(xor, (1 << bit for bit in rng.sample(range(64), num_bits)), point)

    random_points = [rng.getrandbits(64) for _ in range(2_000)]
    cluster = [
        flip_random_bits(random_points[0], rng.randint(1, 4)) for _ in range(1_500)
    ]
    chain = [(1 << num_bits) - 1 for num_bits in range(0, 65, 2)]
    neighbours = [flip_random_bits(point, rng.randint(1, 4)) for point in random_points]
    return list({*random_points, *neighbours, *cluster, *chain})


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_close_pairs_match_brute_force_with_overlapping_shards(spark, radius):
    points = make_clustered_points()
    signed_points = np.array(points, np.uint64).view(np.int64).tolist()
    pairs_df = find_close_pairs(
        table(spark, list(zip(signed_points)), "fingerprint BIGINT"), radius, False, 300
    )
    pairs = [(source % 2**64, target % 2**64) for source, target in values(pairs_df)]
    assert sorted(pairs) == sorted(
        by_hand.find_pairs_within_hamming_distance(points, radius)
    )


def test_spanning_mode_preserves_components_with_fewer_edges():
    points = make_clustered_points()
    edges = pairs_within(np.array(points, np.uint64), 2, spanning=True).T.tolist()
    assert len(edges) < len(points)
    assert find_connected_components(points, edges) == find_connected_components(
        points, by_hand.find_pairs_within_hamming_distance(points, 2)
    )


def test_corpus_matches_brute_force(spark, corpus, corpus_texts):
    groups = values(
        simhash_groups(spark, corpus), "doc_id", "fingerprint", "component_id"
    )
    assert groups == in_order(by_hand.reference_simhash_groups(corpus_texts))


def test_edge_cases_match_brute_force_and_keep_one_document_per_group(spark):
    groups_df = find_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    actual = values(
        groups_df, "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
    )
    assert actual == in_order(by_hand.reference_simhash_groups(EDGE_CASE_DOCUMENTS))
    retained_ids = [doc_id for (doc_id,) in values(groups_df.where("kept"), "doc_id")]
    assert retained_ids == [None, -5, 1, 4, 5, 7, 8, 8, 10]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
