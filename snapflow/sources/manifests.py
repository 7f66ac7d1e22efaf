"""Numbered JSON manifests, written atomically to any file system that Spark can access."""

import bisect
import json
import uuid

from pyspark.sql import SparkSession

from snapflow.sources.paths import SharedPath


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Reopen the store and retry the job."""


class Manifests:
    """A folder of sequentially numbered manifests: `1.json`, `2.json` and so on."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict | None:
        """Return the latest manifest, if any, using binary search to avoid listing the folder."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        if upper_bound == 1:
            return None
        first_missing = bisect.bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._file(n).exists(),
        )
        return json.loads(self._file(first_missing - 1).read())

    def publish(self, version: int, manifest: dict) -> None:
        """Write the manifest to a hidden temporary file, then rename it to `{version}.json`."""
        temp_path = SharedPath(self._spark, f"{self._folder}/_{uuid.uuid4().hex}")
        temp_path.create(json.dumps(manifest).encode())
        try:
            temp_path.rename(self._file(version))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"Commit {version} exists in {self._folder}."
            ) from error

    def _file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{version}.json")
