"""Small runs are merged into few large ones without losing or repeating a row."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lectern.sources.runs import MERGED_RUNS, RunTable, batches_of, without_merged
from lectern.sources.tables import Tables
from lectern.plans import catalog
from lectern.streaming.media_stream import MediaSummaryStream

from compare import assert_same_rows, rows_of, spark_rows

SCHEMAS = {"data": "course_id bigint, x bigint", "files": "x bigint"}


def test_a_thousand_batches_leave_few_runs_to_read():
    runs, most = ["run-00"], 0
    for batch in range(1000):
        runs.append(f"batch{batch}-a")
        size = MERGED_RUNS
        while (batch + 1) % size == 0:
            runs.append(f"batch{batch + 1 - size}to{batch}-b")
            size *= MERGED_RUNS
        left = without_merged(runs)
        held = [n for run in left if (span := batches_of(run)) for n in range(span[0], span[1] + 1)]
        assert sorted(held) == list(range(batch + 1))
        most = max(most, len(left))
    assert most <= 1 + 4 * (MERGED_RUNS - 1)


def test_merged_runs_hold_every_row_once(spark):
    table = RunTable(spark, tempfile.mkdtemp(prefix="lectern-runs-"))
    for batch in range(5):
        rows = spark.range(batch, batch + 2).select((F.col("id") % 2).alias("course_id"), F.lit(batch).cast("long").alias("x"))
        table.add({"data": rows, "files": rows.select("x")}, prefix=f"batch{batch}")
        table.merge_batches(batch, SCHEMAS, lambda part, rows: rows, width=2)
    assert [batches_of(run) for run in table.complete()] == [(0, 3), (4, 4)]
    assert sorted(tuple(r) for r in table.read("data", SCHEMAS["data"]).collect()) == sorted((c, x) for c in (0, 1) for x in range(5))
    assert table.has_batch(2) and not table.has_batch(5)
    table.merge_batches(3, SCHEMAS, lambda part, rows: rows, width=2)  # repeated after a stop
    assert table.read("files", SCHEMAS["files"]).count() == 10


def test_a_stream_goes_on_from_merged_batches(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(RunTable.merge_batches, "__defaults__", (2,))
    tables = Tables(spark, odd_dir)
    job = MediaSummaryStream(spark, tempfile.mkdtemp(prefix="lectern-ms-"), tables.view_log_files.schema, tables.view_rows.schema)
    third = F.pmod(F.xxhash64("line_no"), F.lit(3))
    rows = [tables.view_rows.filter(third == k).select(F.struct("*").alias("row")) for k in range(3)]
    files = tables.view_log_files.select(F.struct("*").alias("file"))
    # Some records wait for their files, others come after them or twice.
    for batch, landed in enumerate([rows[0], files, rows[1], rows[2].unionByName(rows[0])]):
        job.process_batch(landed.unionByName(files.limit(0), allowMissingColumns=True).unionByName(rows[0].limit(0), allowMissingColumns=True), batch)
    assert [batches_of(run) for run in job.runs.complete()] == [(0, 3)]
    assert job.runs.read("waiting", job.schemas["waiting"]).join(tables.view_log_files, "log_id").isEmpty()
    want = catalog.media_summary(spark, odd_dir)
    assert_same_rows(rows_of(spark_rows(want), want.columns), rows_of(spark_rows(job.result()), want.columns), "merged stream")


def test_files_of_a_run_do_not_grow_with_the_courses(spark, tmp_path):
    rows = spark.range(0, 50, 1, 1).selectExpr("id AS course_id", "id AS n")
    runs = RunTable(spark, str(tmp_path))
    runs.add({"cells": rows, "files": rows.limit(1)})
    assert len(list(tmp_path.glob("cells/**/*.parquet"))) == 1
    assert runs.read("cells", "course_id bigint, n bigint").count() == 50
