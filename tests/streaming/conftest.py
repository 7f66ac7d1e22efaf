import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from snapflow.streaming import runner
from tests.builders import write_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a Parquet file to a table's input folder and returns the folder."""
    file_counter = count()

    def add_file(table: str, rows: list[dict], modified_at: int | None = None) -> str:
        staging_path = tmp_path / table / ".draft"
        write_table(staging_path, table, rows)
        if modified_at:
            os.utime(staging_path, (modified_at, modified_at))
        staging_path.rename(staging_path.with_name(f"{next(file_counter)}.parquet"))
        return str(staging_path.parent)

    return add_file


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def start_live(spark, monkeypatch):
    """Provide a function that starts a background streaming job and returns a polling helper."""
    monkeypatch.setattr(runner, "CYCLE", "200 milliseconds")

    def start_job(job, *args):
        future = pool.submit(job, *args)

        def wait_until(condition):
            deadline = time.monotonic() + 90
            while not condition():
                assert time.monotonic() < deadline
                assert not future.done(), future.result()
                time.sleep(0.3)

        wait_until(lambda: spark.streams.active)
        return wait_until

    with ThreadPoolExecutor() as pool:
        yield start_job
        for query in spark.streams.active:
            query.stop()
