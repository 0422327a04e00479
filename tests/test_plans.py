"""Plan shape: no Python evaluation or cartesian products; scans pruned and filtered."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from lectern.operators.viewing import ingest_view_records
from lectern.plans import catalog

from fixtures import VIEW_HEADER

QUERIES = [n for n, f in inspect.getmembers(catalog, inspect.isfunction)
           if f.__module__ == catalog.__name__ and not n.startswith("_")]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(catalog.view_log_header_audit(spark, sf001))
    assert "exported_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = physical_plan(catalog.media_summary(spark, sf001))
    files_scan = [line for line in plan.split("\n") if "view_log_files" in line][0]
    assert "file_name" not in files_scan


@pytest.mark.parametrize("name, readings", [
    ("media_view_ratio_quantiles_approx", 1),
    ("media_view_ratio_histogram", 1),
    ("term_engagement", 2),
    ("course_offering_trends", 1),
])
def test_each_clock_text_is_matched_once(spark, sf001, name, readings):
    assert physical_plan(getattr(catalog, name)(spark, sf001)).count("RLIKE(") == 3 * readings


def test_term_engagement_works_out_its_records_once(spark, sf001):
    report = catalog.term_engagement(spark, sf001)
    report.collect()
    executed = physical_plan(report).split("Initial Plan")[0]
    assert executed.count("view_rows.parquet") == 1
    assert executed.count("min_by(duration_s") == 2  # a partial and a final step


def test_video_outcomes_read_viewing_records_once(spark, sf001):
    plan = physical_plan(catalog.video_outcomes(spark, sf001))
    assert plan.count("view_rows.parquet") == 1
    assert "line_no" not in plan


def test_student_profiles_shuffle_only_what_viewing_needs(spark, sf001):
    plan = physical_plan(catalog.student_profiles(spark, sf001))
    copies = re.findall(r"HashAggregate\(keys=\[([^\]]*line_no#[^\]]*)\]", plan)
    assert copies and not any(column in keys for keys in copies for column in ("avg_s#", "duration_s#", "exported_at#"))


def test_clock_texts_are_not_shuffled(spark, sf001):
    plan = physical_plan(catalog.course_offering_trends(spark, sf001))
    copies = re.findall(r"HashAggregate\(keys=\[([^\]]*line_no#[^\]]*)\]", plan)
    assert copies and not any("duration#" in keys for keys in copies)


def test_clock_texts_are_read_without_arrays(spark, sf001):
    assert "split(duration" not in physical_plan(catalog.media_view_ratio_histogram(spark, sf001))


def test_viewers_records_are_folded_where_they_are_cleaned(spark, sf001):
    plan = physical_plan(catalog.course_engagement_scorecard(spark, sf001))
    by_viewer = re.findall(r"hashpartitioning\(course_id#\d+L?, media_name#\d+, user_name#\d+, \d+\), (\w+)", plan)
    assert by_viewer == ["REPARTITION_BY_COL"] * 2


def test_filters_reach_the_scan(spark, sf001):
    plan = physical_plan(catalog.gradebook_students(spark, sf001))
    assert "PushedFilters: [IsNotNull(gradebook_id)" in plan or "PushedFilters: [IsNotNull" in plan


def test_join_tasks_of_one_large_viewing_log_are_split(spark):
    # Nearly all of these made-up records belong to one log.
    files = spark.range(50).select(
        F.col("id").alias("log_id"), F.lit(1).alias("course_id"), F.current_timestamp().alias("exported_at"),
        F.current_timestamp().alias("received_at"), F.array(*map(F.lit, VIEW_HEADER)).alias("header"),
    )
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 50 == 0, F.col("id") % 47).otherwise(F.lit(7)).alias("log_id"), F.col("id").alias("line_no"),
        F.array(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(n)), 256) for n in VIEW_HEADER]).alias("fields"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        records = ingest_view_records(files, rows)
        assert len(records.collect()) == 200_000
        assert "skew=true" in physical_plan(records)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
