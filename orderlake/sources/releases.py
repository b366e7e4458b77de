"""A lasting warehouse that is replaced as a whole.

Every refresh builds its tables and logs in a folder of its own. Creating one small file
makes that folder the current release, so readers see either all of the old release or all
of the new one, on any file system. A build that was stopped is never listed: the next one
gets the same run id, and nothing of the stopped one is read. Earlier releases stay as they
are, for readers that still use them; which ones to remove is left to the operator.
One refresh may run at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.storage import list_names, new_file, path_exists
from orderlake.sources.store import Store


class Releases:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def builds(self) -> dict[int, str]:
        """The folder of each complete build by run id, oldest first."""
        marks = (name.split(".") for name in list_names(self.spark, f"{self.root}/released"))
        return {int(run_id): f"{self.root}/builds/{folder}" for run_id, folder in sorted(marks)}

    def next_run_id(self) -> int:
        return max(self.builds(), default=0) + 1

    def draft(self) -> Store:
        """An empty store for the next build."""
        return Store(self.spark, f"{self.root}/builds/{uuid.uuid4().hex}")

    def release(self, store: Store, run_id: int) -> None:
        """Make a complete build the current release."""
        if run_id in self.builds():
            raise RuntimeError(f"run {run_id} has been released already")
        new_file(self.spark, f"{self.root}/released/{run_id:08d}.{store.root.rsplit('/', 1)[-1]}")

    def store(self, run_id: int | None = None) -> Store | None:
        """The tables of one run, by default the latest; None if there is none."""
        builds = self.builds()
        folder = builds.get(max(builds, default=0) if run_id is None else run_id)
        return Store(self.spark, folder) if folder else None

    def read_log(self, log: str) -> DataFrame:
        """An audit log over all releases."""
        paths = [path for folder in self.builds().values() if path_exists(self.spark, path := f"{folder}/logs/{log}")]
        logs = [self.spark.read.parquet(path) for path in paths]
        return reduce(DataFrame.unionByName, logs) if logs else self.draft().read_log(log)
