"""Check the query plan properties that jobs need to scale to large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapflow.catalog import discover_jobs
from snapflow.operators.history import build_snapshot_history, with_next_version
from snapflow.plans.history import vehicles_sql
from snapflow.plans.history.vehicles import VEHICLE_HISTORY_SPEC
from snapflow.plans.ingest.bronze import (
    BRONZE,
    PUBLICATION_KEY,
    adopt_envelopes,
    filter_new_rows,
)
from snapflow.plans.transit.movements import vehicle_steps
from snapflow.session import session_settings
from tests.builders import make_envelope, make_dataframe, snapshot, vehicle
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def plan_of(spark, recorded_feeds, capsys):
    """Return a function that captures the physical plan of a DataFrame or a named job."""

    def explain(df_or_job_name) -> str:
        if isinstance(df_or_job_name, str):
            df_or_job_name = discover_jobs()[df_or_job_name](spark, recorded_feeds)
        df_or_job_name.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("flatten_vehicle_positions", 0),
        ("list_snapshot_files", 0),
        ("flatten_trip_updates", 1),
        ("alert_texts", 1),
        ("departure_boards", 1),
        ("observed_arrivals", 1),
        ("vehicle_speeds", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("pending_versions", "file_text"),
        ("feed_registry_audit", "payload"),
        ("vehicle_history_tracked", "header"),
        ("stale_vehicle_reports", "latitude"),
        ("trip_coverage_across_feeds", "stopTimeUpdate"),
        ("snapshot_delivery_daily", "stopTimeUpdate"),
        ("flatten_alert_targets", "descriptionText"),
        ("alerted_trips", "headerText"),
        ("alerted_trips", "arrival"),
        ("positions_with_route", "arrival"),
        ("segment_travel_times", "departure"),
        ("departure_boards", "arrival"),
    ],
)
def test_unused_fields_are_pruned_from_read_schema(plan_of, job, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(job))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "job", ["flatten_trip_updates", "vehicle_history_tracked", "speed_grid"]
)
def test_duplicates_are_dropped_before_first_shuffle(plan_of, job):
    plan = plan_of(job)
    assert "row_number(), 1, Partial" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", ["current_vehicle_positions", "history_late_repair"])
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, awkward_feeds, monkeypatch, job
):
    monkeypatch.setattr("snapflow.operators.rows.MAX_BROADCAST_HASHES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = discover_jobs()[job](spark, awkward_feeds).toArrow()
    assert (
        assert_same_table(
            result, run_sql(getattr(vehicles_sql, job.upper()), awkward_feeds)
        )
        > 0
    )


def test_deduplication_prunes_day_partitions_outside_batch(spark, store, plan_of):
    envelopes = [make_envelope(str(day), day * 86_400, {}) for day in range(3)]
    adopt_envelopes(make_dataframe(spark, "bronze_envelopes", envelopes), store)
    batch_df = make_dataframe(spark, "bronze_envelopes", envelopes[1:2])
    plan = plan_of(filter_new_rows(batch_df, store, PUBLICATION_KEY, times_of=batch_df))
    assert re.search(r"PartitionFilters: .*update_day#\d+ = 1970-01-02", plan)
    assert not re.search(r"ReadSchema: .*payload", plan)


def test_skewed_day_partition_is_written_by_multiple_tasks(spark, store):
    rows = [
        make_envelope(f"blob {number}", 5, {"number": number})
        for number in range(5_000)
    ]
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partitions_conf):
        adopt_envelopes(make_dataframe(spark, "bronze_envelopes", rows), store)
    assert len(store.read(BRONZE).inputFiles()) > 1


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: with_next_version(df, ["data_id"]), id="timeline"),
        pytest.param(
            lambda df: build_snapshot_history(df, VEHICLE_HISTORY_SPEC), id="history"
        ),
        pytest.param(vehicle_steps, id="steps"),
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, operator):
    rows = [
        snapshot(version, [vehicle("only", sent=version)])
        for version in range(0, 7 * 86_400, 30)
    ]
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, fixed_partitions_conf):
        result_df = operator(make_dataframe(spark, "vehicle_snapshots", rows))
        partition_sizes = Counter(
            result_df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        )
    assert sum(partition_sizes.values()) == len(rows)
    assert max(partition_sizes.values()) < len(rows) / 6
