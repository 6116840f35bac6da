"""A log of the runs of a repeated job, so that each goes on where the last one ended.

A run first records what it is to read, then writes its output under its
number, then records that it is done. A run that stopped in between is
repeated with the same number and the same plan, so its output can be
completed instead of written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.storage import stored


class RunLog:
    """Plans and reports of runs, stored as small tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _records(self, kind: str) -> DataFrame | None:
        return stored(self.spark, f"{self.folder}/{kind}")

    def _last_run(self, kind: str) -> int:
        records = self._records(kind)
        return (records and records.agg(F.max("run")).first()[0]) or 0

    def next_run(self) -> int:
        """The number of the run that comes, or that stopped before it was done."""
        return self._last_run("done") + 1

    def begin(self, plan: Callable[[], DataFrame]) -> tuple[int, DataFrame]:
        """The next run's number and plan; ``plan`` (never without rows) is asked only if none is recorded."""
        run = self.next_run()
        path = f"{self.folder}/planned/run={run}"
        if self._last_run("planned") < run:
            # One file, so that a plan is recorded whole or not at all.
            plan().coalesce(1).write.mode("append").parquet(path)
        return run, self.spark.read.parquet(path)

    def finish(self, run: int, report: DataFrame) -> None:
        """Record that a run's output is complete; ``report`` has at least one row."""
        report.coalesce(1).write.mode("append").parquet(f"{self.folder}/done/run={run}")

    def reports(self) -> DataFrame | None:
        """Reports of all finished runs with their number in ``run``, or None before the first."""
        return self._records("done")
