from bisect import bisect_left, bisect_right

import pytest

from snapflow.plans.common_sql import local, vehicles
from snapflow.plans.transit.sketches import approx_distinct_fleet, approx_report_age
from tests.builders import values
from tests.comparison import fetch_sorted_rows


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, recordings, awkward_feeds) -> str:
    return str(recordings / "sf0.1") if request.param == "recorded" else awkward_feeds


def test_distinct_counts_are_within_tolerance_and_entity_counts_are_exact(
    spark, data_dir
):
    exact_rows = fetch_sorted_rows(
        f"""
        WITH dated AS (SELECT *, {local("version")}::DATE::VARCHAR AS day FROM {vehicles()})
        SELECT data_id, period, count(*), count(DISTINCT vehicle_id), count(DISTINCT trip_id),
               count(DISTINCT (trip_id, vehicle_id))
        FROM dated, unnest([day, day[:7], 'all']) AS periods(period) GROUP BY ALL""",
        data_dir,
    )
    for actual, expected in zip(
        values(approx_distinct_fleet(spark, data_dir)), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_age_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = fetch_sorted_rows(
        f"""
        SELECT data_id, list_sort(list(version - report_time)) FROM {vehicles()}
        WHERE report_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    approx_rows = values(approx_report_age(spark, data_dir))
    for actual, (data_id, ages) in zip(approx_rows, exact_rows, strict=True):
        assert actual[:4] == (data_id, len(ages), ages[0], ages[-1])
        for quantile, age in zip((0.5, 0.95, 0.99), actual[4:], strict=True):
            ranks = range(bisect_left(ages, age) + 1, bisect_right(ages, age) + 1)
            assert any(
                abs(rank - quantile * len(ages)) <= 0.005 * len(ages) + 1
                for rank in ranks
            )
