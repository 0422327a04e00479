"""Datasets that grow run by run and survive a stop while a run is written.

Every run writes its parts side by side, each to a folder of its own::

    <root>/<part>/run=<name>/...

and its last part last. Only runs whose last part is complete are read, so what a
stopped run left behind is never seen, and the next run simply starts afresh.

Jobs that add a small run for every batch also merge them, level by level: eight
neighbouring runs become one, eight of those become a larger one, and so on. After any
number of batches only a few runs have to be read. The merged ones stay in place, so that
readers which have already begun aren't disturbed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The marker that Spark's writers put into a folder once all of its files are in place.
DONE_MARKER = "_SUCCESS"
# Runs that become one, at every level.
MERGED_RUNS = 8
# Names of the run of one batch, and of a run merged from several: batch7-…, batch0to7-…
BATCH_RUN = re.compile(r"batch(\d+)(?:to(\d+))?-")


def batches_of(run: str) -> tuple[int, int] | None:
    """The first and last batch in a run; None for runs that hold no numbered batches."""
    found = BATCH_RUN.match(run)
    return found and (int(found[1]), int(found[2] or found[1]))


def without_merged(runs: list[str]) -> list[str]:
    """The runs to read: those whose batches are all in a larger run are left out."""
    kept = [run for run in runs if not batches_of(run)]
    numbered = sorted((first, -last, run) for run in runs if batches_of(run) for first, last in [batches_of(run)])
    reached = -1
    for _, last, run in numbered:
        if -last > reached:
            kept.append(run)
            reached = -last
    return sorted(kept)


class RunTable:
    """The runs below ``root``; ``last_part`` names the part that completes a run."""

    def __init__(self, spark: SparkSession, root: str, last_part: str = "files"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_part = last_part

    def complete(self) -> list[str]:
        """Names of the runs that count, merged ones in place of their parts."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.last_part}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, f"run=*/{DONE_MARKER}"))
        return without_merged([m.getPath().getParent().getName().removeprefix("run=") for m in markers or []])

    def read(self, part: str, schema: str, runs: list[str] | None = None) -> DataFrame:
        """A part's rows of these or all complete runs; no rows before the first one."""
        runs = self.complete() if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], schema)
        found = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/{part}")
            .parquet(*[f"{self.root}/{part}/run={run}" for run in runs])
        )
        return found.select(*self.spark.createDataFrame([], schema).columns)

    def add(self, parts: dict[str, DataFrame], prefix: str = "run") -> None:
        """Writes one run; the part that completes it must come last.

        Parts with a ``course_id`` are sorted by it, so that readers of a few courses skip
        most of each file. The number of files depends on the tasks, not on the courses.
        """
        if list(parts)[-1] != self.last_part:
            raise ValueError(f"a run must end with its part {self.last_part!r}")
        name = f"{prefix}-{uuid.uuid4().hex}"
        for part, rows in parts.items():
            if "course_id" in rows.columns:
                rows = rows.sortWithinPartitions("course_id")
            rows.write.parquet(f"{self.root}/{part}/run={name}")

    def has_batch(self, number: int) -> bool:
        """Whether a complete run holds this batch."""
        return bool(self.with_batch(number))

    def with_batch(self, number: int) -> list[str]:
        """The complete runs that hold this batch."""
        return [run for run in self.complete() if (span := batches_of(run)) and span[0] <= number <= span[1]]

    def merge_batches(
        self, last: int, schemas: dict[str, str], fold: Callable[[str, DataFrame], DataFrame], width: int = MERGED_RUNS
    ) -> None:
        """Merges the runs that batch ``last`` completes a group of, at every level.

        ``fold`` may shrink a part's joint rows. A merge that was stopped counts for nothing
        and is done again when the batch is repeated.
        """
        size = width
        while (last + 1) % size == 0:
            first = last + 1 - size
            group = [run for run in self.complete() if (span := batches_of(run)) and first <= span[0] and span[1] <= last]
            if len(group) > 1:
                parts = {part: fold(part, self.read(part, schema, group)) for part, schema in schemas.items()}
                # A course in few files, but several for a large one.
                even = {
                    part: rows.hint("rebalance", *([F.col("course_id")] if "course_id" in rows.columns else []))
                    for part, rows in parts.items()
                }
                self.add(even, prefix=f"batch{first}to{last}")
            size *= width
