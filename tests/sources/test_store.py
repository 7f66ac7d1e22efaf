import random

import pytest

from snapflow.sources.manifests import ConcurrentCommitError, Manifests
from snapflow.sources.store import Store, append, replace, upsert
from tests.builders import in_order, values
from tests.failures import crash_at_commit


def ids(store: Store, table: str = "t") -> list[int]:
    """Reopen the store and return the table's committed IDs."""
    return [
        row_id for (row_id,) in values(Store(store.spark, store.root).read(table), "id")
    ]


def test_append_adds_rows_and_replace_overwrites_table(spark, store):
    store.commit(append("t", spark.range(2)))
    first_commit_df = store.read("t")
    store.commit(append("t", spark.range(1, 3)))
    assert ids(store) == [0, 1, 1, 2]
    assert values(store.read("t", after=1)) == [(1,), (2,)]
    assert values(store.read("t", after=2)) == []
    store.commit(replace("t", spark.range(0)))
    assert ids(store) == []
    assert first_commit_df.count() == 2


def test_failed_commit_leaves_tables_and_notes_unchanged(spark, store):
    store.commit(append("t", spark.range(1)))
    store.notes["batch"] = 1
    failing_df = spark.range(1).selectExpr("int(raise_error('staged failure')) AS id")
    with pytest.raises(Exception, match="staged failure"):
        store.commit(replace("t", spark.range(5)), append("other", failing_df))
    reopened = Store(spark, store.root)
    assert (reopened.tables, reopened.notes, ids(store)) == (["t"], {}, [0])


def test_commit_can_be_retried_after_crash_before_manifest_write(spark, store):
    with crash_at_commit(1):
        store.commit(append("t", spark.range(2)))
    Store(spark, store.root).commit(append("t", spark.range(2)))
    assert ids(store) == [0, 1]


def test_stale_writer_raises_concurrent_commit_error(spark, store):
    Store(spark, store.root).commit(append("t", spark.range(1)))
    with pytest.raises(ConcurrentCommitError):
        store.commit(append("t", spark.range(5)))
    assert ids(store) == [0]


def test_invalid_operations_raise_descriptive_errors(spark, store):
    store.commit(append("t", spark.range(1)))
    with pytest.raises(ValueError, match="don't fit.*id:string"):
        store.commit(append("t", spark.range(1).selectExpr("string(id) AS id")))
    with pytest.raises(ValueError, match="only once"):
        store.commit(append("t", spark.range(1)), append("t", spark.range(1)))
    with pytest.raises(KeyError, match=r"It holds \['t'\]"):
        store.read("missing")


def test_partition_values_round_trip(spark, store):
    rows = [("", 1), ("007", 2), ("a/b=%é", 3)]
    store.commit(
        append("t", spark.createDataFrame(rows, ["feed", "id"]), partition_by=["feed"])
    )
    assert values(store.read("t")) == rows


@pytest.mark.parametrize("seed", range(2))
def test_random_writes_and_compactions_match_reference_model(spark, store, seed):
    rng, expected_by_id = random.Random(seed), {}
    schema = "id bigint, step bigint, is_open boolean"
    actions = ["append", *rng.sample(["append", "upsert", "compact"] * 4, 12)]
    for step, action in enumerate(actions):
        if action == "append":
            rows = [(10 * step + n or None, step, n % 2 == 1) for n in range(4)]
            store.commit(append("t", spark.createDataFrame(rows, schema)))
            expected_by_id = {
                row[0]: row
                for row in [*(r for r in expected_by_id.values() if not r[2]), *rows]
            }
        elif action == "upsert":
            deleted_key, *updated_keys = rng.sample(list(expected_by_id), 3)
            expected_by_id |= {
                key: (key, step, rng.random() < 0.5) for key in [*updated_keys, -step]
            }
            rows = [
                (*expected_by_id.pop(deleted_key), True),
                *((*expected_by_id[key], False) for key in [*updated_keys, -step]),
            ]
            changes_df = spark.createDataFrame(rows, f"{schema}, is_deleted boolean")
            store.commit(upsert("t", changes_df, ["id"]))
        else:
            store.compact("t", newest=rng.choice([0, 2, 2, 3]))
        assert values(store.read("t")) == in_order(
            row[:2] for row in expected_by_id.values()
        )
        assert values(store.read_open("t")) == in_order(
            row[:2] for row in expected_by_id.values() if row[2]
        )


def test_compaction_limits_folder_count_across_commits(spark, store):
    for row_id in range(13):
        store.commit(append("t", spark.range(row_id, row_id + 1, numPartitions=1)))
        store.tidy(at_most=2)
    assert len(store.folders("t")) == 3
    assert ids(store) == list(range(13))


def test_finds_latest_manifest_for_any_commit_count(spark, tmp_path):
    manifests = Manifests(spark, str(tmp_path))
    assert manifests.latest() is None
    for commit_number in range(1, 19):
        manifests.publish(commit_number, {"number": commit_number})
        assert manifests.latest() == {"number": commit_number}
