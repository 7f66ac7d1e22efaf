"""Discovery of jobs that run on a folder of recorded tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapflow import plans, streaming

RecordedJob = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, RecordedJob]:
    """Return all public `(spark, data_dir)` functions in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
