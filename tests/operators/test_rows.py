import pytest

from snapflow.operators.rows import (
    join_null_safe,
    keep_first,
    keep_last,
    prefilter_by_keys,
    anti_join_stored,
)
from tests.builders import values


@pytest.fixture
def rows(spark):
    pairs = [("a", 1), ("a", None), (None, 2), (None, 3), ("b", 4)]
    return spark.createDataFrame(pairs, ["k", "v"])


@pytest.fixture
def wanted(spark):
    return spark.createDataFrame([("b",), (None,)], ["k"])


def test_deduplication_groups_null_keys_and_sorts_nulls_first(rows):
    assert values(keep_first(rows, ["k"], "v")) == [(None, 2), ("a", None), ("b", 4)]
    assert values(keep_last(rows, ["k"], "v")) == [(None, 3), ("a", 1), ("b", 4)]


def test_only_null_safe_join_matches_null_keys(rows, wanted):
    assert values(join_null_safe(rows, wanted, ["k"], "left_anti"), "v") == [
        (None,),
        (1,),
    ]
    assert anti_join_stored(rows, wanted, ["k"]).count() == 4


def test_prefilter_keeps_matching_rows_and_is_skipped_above_broadcast_limit(
    rows, wanted, monkeypatch
):
    assert values(prefilter_by_keys(rows, wanted, ["k"]), "v") == [(2,), (3,), (4,)]
    monkeypatch.setattr("snapflow.operators.rows.MAX_BROADCAST_HASHES", 1)
    assert prefilter_by_keys(rows, wanted, ["k"]) is rows
