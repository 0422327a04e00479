"""Write jobs: incremental ingestion, quarantines, partitioned reports, standing upserts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lectern.plans import catalog, jobs
from lectern.sources.tables import read_table

from compare import assert_same_rows, rows_of, spark_rows
from subsets import copy_tables, split_by_time


def same(df_a, df_b, columns, label):
    assert_same_rows(rows_of(spark_rows(df_a), columns), rows_of(spark_rows(df_b), columns), label)


@pytest.fixture(scope="module")
def halves(spark, odd_dir):
    gf = read_table(spark, odd_dir, "gradebook_files")
    vf = read_table(spark, odd_dir, "view_log_files")
    newer_gb = split_by_time(gf, "gradebook_id", "received_at", newest=True)
    older_gb = split_by_time(gf, "gradebook_id", "received_at", newest=False)
    older_log = split_by_time(vf, "log_id", "received_at", newest=False)
    return {
        "early": copy_tables(spark, odd_dir, gradebook_ids=older_gb, log_ids=older_log),
        "late_old_exports": copy_tables(
            spark, odd_dir, gradebook_ids=split_by_time(gf, "gradebook_id", "exported_at", newest=False)
        ),
        "newer_gb": newer_gb,
    }


def test_gradebook_ingest_resumes_without_duplicates(spark, odd_dir, halves):
    out = tempfile.mkdtemp(prefix="lectern-cells-")
    jobs.ingest_gradebooks(spark, halves["early"], out)
    jobs.ingest_gradebooks(spark, odd_dir, out)
    jobs.ingest_gradebooks(spark, odd_dir, out)
    want = catalog.gradebook_ingest(spark, odd_dir)
    same(want, jobs.ingested_cells(spark, out), want.columns, "incremental gradebook ingest")


def test_ingest_recovers_from_a_stop_while_writing(spark, odd_dir):
    whole = tempfile.mkdtemp(prefix="lectern-cells-")
    jobs.ingest_gradebooks(spark, odd_dir, whole)
    # A stopped run has written cells, but not the list of files that completes it.
    stopped = tempfile.mkdtemp(prefix="lectern-cells-")
    shutil.copytree(f"{whole}/cells", f"{stopped}/cells")
    assert jobs.ingested_cells(spark, stopped).isEmpty()
    jobs.ingest_gradebooks(spark, odd_dir, stopped)
    want = catalog.gradebook_ingest(spark, odd_dir)
    same(want, jobs.ingested_cells(spark, stopped), want.columns, "ingest after a stop")


def test_records_that_land_after_their_file_was_taken_in_are_added(spark, odd_dir):
    part = copy_tables(spark, odd_dir)
    for name, key in (("gradebook_rows", "row_no"), ("view_rows", "line_no")):
        half = read_table(spark, odd_dir, name).filter(F.col(key) % 2 == 0)
        half.write.mode("overwrite").parquet(f"{part}/{name}.parquet")
    cells, views = tempfile.mkdtemp(prefix="lectern-cells-"), tempfile.mkdtemp(prefix="lectern-views-")
    for folder in (part, odd_dir, odd_dir):
        jobs.ingest_gradebooks(spark, folder, cells)
        jobs.ingest_view_logs(spark, folder, views)
    want = catalog.gradebook_ingest(spark, odd_dir)
    same(want, jobs.ingested_cells(spark, cells), want.columns, "late gradebook records")
    want = catalog.view_log_ingest(spark, odd_dir).drop("file_seq")
    same(want, jobs.ingested_views(spark, views), want.columns, "late viewing records")


def test_view_ingest_resumes_and_quarantines_each_file_once(spark, odd_dir, halves):
    out = tempfile.mkdtemp(prefix="lectern-views-")
    jobs.ingest_view_logs(spark, halves["early"], out)
    jobs.ingest_view_logs(spark, odd_dir, out)
    jobs.ingest_view_logs(spark, odd_dir, out)
    want = catalog.view_log_ingest(spark, odd_dir).drop("file_seq")
    same(want, jobs.ingested_views(spark, out), want.columns, "incremental view ingest")
    invalid = catalog.view_log_header_audit(spark, odd_dir).filter("not valid").drop("valid")
    assert not invalid.isEmpty()
    same(invalid, jobs.quarantined_view_logs(spark, out), invalid.columns, "quarantine")


def test_media_summary_job_writes_audit_rejects_and_summary(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="lectern-media-")
    jobs.write_media_summary(spark, odd_dir, out)
    summary = spark.read.parquet(f"{out}/summary").withColumn("course_id", F.col("course_id").cast("long"))
    want = catalog.media_summary(spark, odd_dir)
    same(want, summary, want.columns, "media summary job")
    rejects = spark.read.parquet(f"{out}/time_rejects")
    assert rejects.count() == catalog.view_time_rejects(spark, odd_dir).count()
    assert spark.read.parquet(f"{out}/header_audit").count() == read_table(spark, odd_dir, "view_log_files").count()


def test_media_report_one_folder_per_course_in_position_order(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="lectern-report-")
    jobs.write_media_report(spark, odd_dir, out, fmt="csv")
    folders = sorted(d for d in os.listdir(out) if d.startswith("course_id="))
    courses = {r.course_id for r in catalog.media_summary(spark, odd_dir).select("course_id").distinct().collect()}
    assert {int(d.split("=")[1]) for d in folders} == courses
    for d in folders:
        parts = [f for f in os.listdir(f"{out}/{d}") if f.endswith(".csv")]
        assert len(parts) == 1
        df = spark.read.option("header", True).csv(f"{out}/{d}/{parts[0]}")
        positions = [int(r.position) for r in df.collect()]
        assert positions == sorted(positions)


def test_standing_upsert_ignores_late_older_exports_and_reruns(spark, odd_dir, halves):
    root = tempfile.mkdtemp(prefix="lectern-standing-")
    cols = ["course_id", "student_id", "student", "section", "current_score", "final_grade", "gradebook_id", "exported_at"]
    first = jobs.upsert_standing(spark, odd_dir, root)
    jobs.upsert_standing(spark, halves["late_old_exports"], root)
    again = jobs.upsert_standing(spark, odd_dir, root)
    want = catalog.student_latest_standing(spark, odd_dir)
    for path in (first, again):
        got = spark.read.parquet(path).withColumn("course_id", F.col("course_id").cast("long"))
        same(want, got, cols, "standing")


def test_gradebook_jobs_write_partitioned_outputs(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="lectern-gb-")
    jobs.write_gradebook_report(spark, odd_dir, f"{out}/report")
    jobs.write_file_audit(spark, odd_dir, f"{out}/audit")
    jobs.run_gradebook_dashboard(spark, odd_dir, f"{out}/dashboard")
    jobs.write_gradebook_clean(spark, odd_dir, f"{out}/clean")
    report = spark.read.parquet(f"{out}/report")
    assert report.count() == catalog.gradebook_report(spark, odd_dir).count()
    for name in ("kpis", "means", "correlations", "status"):
        assert spark.read.parquet(f"{out}/dashboard/{name}").count() > 0
    audit = spark.read.parquet(f"{out}/audit/audit")
    assert audit.count() == read_table(spark, odd_dir, "gradebook_files").count()
