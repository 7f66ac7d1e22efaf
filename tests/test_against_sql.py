"""Check that each job with a DuckDB reference query returns exactly the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from snapflow.catalog import discover_jobs
from tests.comparison import assert_same_table, run_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_REFERENCE_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
]


@pytest.fixture(scope="module", params=["recorded_feeds", "awkward_feeds"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, data_dir, job):
    expected = run_sql(get_reference_sql(job), data_dir)
    assert assert_same_table(results[job].result(), expected) > 0
