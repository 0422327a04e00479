"""Streaming jobs end equal to the batch reports, whatever the order of arrival."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lectern.plans import catalog
from lectern.sources.tables import Tables
from lectern.streaming.gradebook_stream import GradebookIngestStream, gradebook_ingest_stream
from lectern.streaming.media_stream import MediaSummaryStream, media_summary_stream

from compare import assert_same_rows, rows_of, spark_rows
from fixtures import G1_HEADER, G1_ROWS, T0, V1_ROWS, VIEW_HEADER, write_tables


def same(want, got, label):
    assert_same_rows(rows_of(spark_rows(want), want.columns), rows_of(spark_rows(got), want.columns), label)


def media_job(spark, tables):
    root = tempfile.mkdtemp(prefix="lectern-ms-")
    return MediaSummaryStream(spark, root, tables.view_log_files.schema, tables.view_rows.schema)


def gradebook_job(spark, tables):
    root = tempfile.mkdtemp(prefix="lectern-gs-")
    return GradebookIngestStream(spark, root, tables.gradebook_files.schema, tables.gradebook_rows.schema)


def test_replayed_arrivals_equal_batch(spark, odd_dir):
    same(catalog.media_summary(spark, odd_dir), media_summary_stream(spark, odd_dir, slices=3), "media stream")
    same(catalog.gradebook_ingest(spark, odd_dir), gradebook_ingest_stream(spark, odd_dir, slices=3), "gradebook stream")


@pytest.mark.parametrize("manifest_first", [True, False])
@pytest.mark.parametrize("make, files, rows, line, batch", [
    (media_job, "view_log_files", "view_rows", "line_no", catalog.media_summary),
    (gradebook_job, "gradebook_files", "gradebook_rows", "row_no", catalog.gradebook_ingest),
])
def test_exports_landing_in_parts_while_the_job_runs(spark, odd_dir, make, files, rows, line, batch, manifest_first):
    tables = Tables(spark, odd_dir)
    job = make(spark, tables)
    manifest, records = getattr(tables, files), getattr(tables, rows)
    odd_lines = F.col(line) % 2 == 1
    landings = [
        (manifest, job.landed_files),
        (records.filter(odd_lines), job.landed_rows),
        (records.filter(~odd_lines), job.landed_rows),
        (records.filter(F.col(line) < 4), job.landed_rows),  # delivered again
        (manifest, job.landed_files),  # announced again
    ]
    if not manifest_first:
        landings = landings[1:]
    for k, (df, folder) in enumerate(landings):
        df.write.parquet(f"{folder}/part-{k}")
        job.run()
    same(batch(spark, odd_dir), job.result(), f"{files} in parts")


def test_batch_delivered_again_after_a_stop_counts_once(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    job = gradebook_job(spark, tables)
    landed = tables.gradebook_files.select(F.struct("*").alias("file")).unionByName(
        tables.gradebook_rows.select(F.struct("*").alias("row")), allowMissingColumns=True
    )
    job.process_batch(landed, 0)
    job.process_batch(landed, 0)
    job.process_batch(landed, 1)
    same(catalog.gradebook_ingest(spark, odd_dir), job.result(), "repeated batch")


def test_landed_records_are_read_few_times(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    job = media_job(spark, tables)
    landed = tables.view_log_files.select(F.struct("*").alias("file")).unionByName(
        tables.view_rows.limit(2000).select(F.struct("*").alias("row")), allowMissingColumns=True
    )
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    job.process_batch(landed.mapInArrow(count, landed.schema), 0)
    assert read.value <= 3 * landed.count()
    assert not job.result().isEmpty()


def test_changed_courses_come_from_title_sums(spark, monkeypatch):
    # Made-up logs; the second course has only a record whose clock text is wrong.
    logs = [(1, 10, VIEW_HEADER, V1_ROWS, T0, T0), (2, 20, VIEW_HEADER, [["Intro", "soon", "ana", "5", "5"]], T0, T0)]
    folder = write_tables(spark, logs, [(1, 10, G1_HEADER, G1_ROWS, T0)])
    tables = Tables(spark, folder)
    job = media_job(spark, tables)
    landed = tables.view_log_files.select(F.struct("*").alias("file")).unionByName(
        tables.view_rows.select(F.struct("*").alias("row")), allowMissingColumns=True
    )
    changed = []
    publish = job.publish
    monkeypatch.setattr(job, "publish", lambda courses: (changed.append(courses), publish(courses)))
    job.process_batch(landed, 0)
    job.process_batch(landed, 0)
    job.process_batch(landed, 1)
    assert [[r.course_id for r in courses.collect()] for courses in changed] == [[10], [10], []]
    assert all("/store/partials/" in file for file in changed[0].inputFiles())
    same(catalog.media_summary(spark, folder), job.result(), "one course without valid records")
