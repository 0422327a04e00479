"""Trends, outcomes per video and deliveries on hand-worked rows; all names and scores are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from lectern.operators.audience import video_outcomes
from lectern.operators.deliveries import record_gaps
from lectern.operators.difficulty import assignment_difficulty
from lectern.plans import catalog, jobs
from lectern.sources.tables import table_path

from fixtures import G1_HEADER, G1_ROWS, T0, V1_ROWS, VIEW_HEADER, write_tables

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module")
def folder(spark):
    def log(*viewers):
        return [["Intro", "10", name, "5", "5"] for name in viewers]

    logs = [
        (1, 10, VIEW_HEADER, V1_ROWS, T0, T0),
        (2, 10, VIEW_HEADER, log("ana", "ana", "dora"), T0 + WEEK, T0),
        (3, 10, VIEW_HEADER, log("dora", "cy"), T0 + 3 * WEEK, T0),
        (4, 20, VIEW_HEADER[1:], [["1", "x", "1", "1"]], T0, T0),
    ]
    gradebooks = [(1, 10, G1_HEADER, G1_ROWS, T0), (2, 20, G1_HEADER, G1_ROWS, T0), (3, 20, G1_HEADER, G1_ROWS[:2], T0 + WEEK)]
    root = write_tables(spark, logs, gradebooks, courses=(10, 20, 30))
    roster = [(1, 10, "ana", "1"), (2, 10, " ANA", "2"), (3, 10, "ben", "3"), (4, 10, "eve", "4"), (5, 10, "cy", "99")]
    spark.createDataFrame(roster, "entry_id long, course_id long, user_name string, student_id string").write.parquet(
        table_path(root, "roster")
    )
    return root


def test_scores_of_those_who_viewed_a_video(spark, folder):
    got = {r.media_title: tuple(r)[3:] for r in catalog.video_outcomes(spark, folder).collect()}
    # Scores 95, 80, 40 and 55; ana stands for the first two students, eve watched nothing.
    assert got["Intro"] == (2, 2, 87.5, 47.5)
    assert got["Lecture 2"] == (3, 1, pytest.approx(215 / 3), pytest.approx(55))
    assert got["lecture 1"] == got["Intro"] and len(got) == 4


def test_titles_stay_whoever_viewed_them(spark):
    seen = [
        (10, "Both", "ana", True), (10, "Both", " Ana ", True), (10, "Both", "ana", True), (10, "Both", "ben", True),
        (10, "Unnamed", None, True), (10, "Unlisted", "zoe", True), (10, "Unscored", "cy", True), (10, "Blank", " ", True),
        (10, "Rejected", "ana", False), (10, None, "ana", True), (20, "Elsewhere", "ana", True),
    ]
    views = spark.createDataFrame(seen, "course_id long, media_name string, user_name string, valid_times boolean")
    links = [(10, "ANA", "1"), (10, "ana", " 1 "), (10, "ana", "2"), (10, "ben", "1"), (10, "cy", "3"), (10, None, "2"), (10, "zoe", None)]
    roster = spark.createDataFrame(links, "course_id long, user_name string, student_id string")
    scores = [(10, "1", 90.0), (10, "2", 50.0), (10, "3", None), (10, "4", 70.0)]
    standing = spark.createDataFrame(scores, "course_id long, student_id string, current_score double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in video_outcomes(views, roster, standing).collect()}
    nobody = (0, 2, None, 70.0)
    assert got == {
        (10, 1, "Blank"): nobody, (10, 2, "Both"): (2, 0, 70.0, None), (10, 3, "Unlisted"): nobody,
        (10, 4, "Unnamed"): nobody, (10, 5, "Unscored"): nobody, (20, 1, "Elsewhere"): (0, 0, None, None),
    }


def test_viewers_who_come_back(spark, folder):
    got = {(str(r.first_week), str(r.week_start)): (r.started, r.active) for r in catalog.viewer_retention(spark, folder).collect()}
    first, second, last = "2025-02-24", "2025-03-03", "2025-03-17"
    assert got == {
        (first, first): (3, 3), (first, second): (3, 1), (first, last): (3, 1),
        (second, second): (1, 1), (second, last): (1, 1),
    }


def test_offerings_follow_their_terms(spark, folder):
    day = dt.timedelta(days=1)
    root = tempfile.mkdtemp(prefix="lectern-offerings-")
    for name in ("gradebook_files", "gradebook_rows", "view_log_files", "view_rows"):
        os.symlink(table_path(folder, name), table_path(root, name))
    courses = [(10, "BIO", "a", "S1", None), (20, "BIO", "b", "S3", None), (30, "BIO", "c", "S2", None), (40, "BIO", "d", "?", None)]
    terms = [("S1", "1", T0, T0), ("S3", "3", T0 + 2 * day, T0), ("S2", "2", T0 + day, T0)]
    spark.createDataFrame(courses, "course_id long, course_code string, title string, term_code string, campus string").write.parquet(
        table_path(root, "courses")
    )
    spark.createDataFrame(terms, "term_code string, term_name string, starts_at timestamp, ends_at timestamp").write.parquet(
        table_path(root, "course_terms")
    )
    got = {r.term_code: r for r in catalog.course_offering_trends(spark, root).collect()}
    assert set(got) == {"S1", "S2", "S3"}
    assert (got["S1"].students, got["S1"].f_count, got["S1"].f_rate, got["S1"].previous_term) == (5, 2, 0.4, None)
    assert (got["S2"].previous_term, got["S2"].previous_f_rate, got["S2"].f_rate) == ("S1", 0.4, None)
    assert got["S2"].previous_avg_view_pct == got["S1"].mean_avg_view_pct is not None
    assert (got["S3"].previous_term, got["S3"].previous_f_rate, got["S3"].students) == ("S2", None, 0)


def test_expected_means_against_least_squares(spark):
    rng = np.random.default_rng(5)
    cells = {(i, j): float(rng.integers(20, 100)) for i in range(12) for j in range(5) if rng.random() < 0.5}
    cells |= {(i, 7): 50.0 + i for i in range(20, 23)} | {(i, 8): 10.0 * (i - 19) for i in range(20, 22)}  # tied to no other column
    work = [(1, i, [(j, p) for (k, j), p in sorted(cells.items()) if k == i]) for i in range(25)]
    marks = spark.createDataFrame(work, "gradebook_id long, row_no long, marks array<struct<col_ord: int, pct: double>>")
    columns = spark.createDataFrame([(1, j) for j in (0, 1, 2, 3, 4, 7, 8, 9)], "gradebook_id long, col_ord int")
    got = {r.col_ord: r for r in assignment_difficulty(marks, columns).collect()}
    for group in ({0, 1, 2, 3, 4}, {7, 8}):
        own = [(i, j, p) for (i, j), p in cells.items() if j in group]
        students, tasks = sorted({i for i, _, _ in own}), sorted(group)
        design = np.zeros((len(own), len(students) + len(tasks)))
        for row, (i, j, _) in enumerate(own):
            design[row, students.index(i)] = design[row, len(students) + tasks.index(j)] = 1
        fitted = np.linalg.lstsq(design, np.array([p for _, _, p in own]), rcond=None)[0]
        for j in group:
            done = [p for _, k, p in own if k == j]
            assert (got[j].n, got[j].group_students) == (len(done), len(students))
            assert got[j].mean_pct == pytest.approx(np.mean(done))
            assert got[j].expected_pct == pytest.approx(fitted[: len(students)].mean() + fitted[len(students) + tasks.index(j)])
    assert got[7].expected_pct == pytest.approx(got[7].mean_pct)  # done by all of its group
    assert tuple(got[9])[2:] == (0, None, 0, None)


def test_gaps_in_every_place(spark):
    files = {1: range(1, 10), 2: [2, 2, 3], 3: [1, 2, 3, 4, 9], 4: [1, 2, 3, 4, 5, 6, 8], 5: [13], 6: [0, 1, 2], 7: [-3, 2]}
    rows = spark.createDataFrame([(f, n) for f, ns in files.items() for n in ns], "file long, line long")
    for r in record_gaps(rows, "file", "line", first=1, block=4).collect():
        numbers = set(files[r.file_id])
        gaps = [n for n in range(1, max(numbers) + 1) if n not in numbers]
        assert tuple(r) == (r.file_id, len(numbers), max(numbers), len(gaps), gaps[0] if gaps else None)


def test_deliveries_and_their_states(spark, folder):
    root = tempfile.mkdtemp(prefix="lectern-gaps-")
    for name in ("gradebook_files", "view_rows"):
        os.symlink(table_path(folder, name), table_path(root, name))
    spark.read.parquet(table_path(folder, "gradebook_rows")).filter("gradebook_id <> 3 and (gradebook_id <> 2 or row_no <> 4)").write.parquet(
        table_path(root, "gradebook_rows")
    )
    spark.read.parquet(table_path(folder, "view_log_files")).filter("log_id <> 4").write.parquet(table_path(root, "view_log_files"))
    out = tempfile.mkdtemp(prefix="lectern-gaps-")
    jobs.write_delivery_gaps(spark, root, out)
    got = {(r.kind, r.file_id): (r.course_id, r.records, r.missing, r.first_missing, r.state) for r in spark.read.parquet(out).collect()}
    assert got == {
        ("gradebook", 1): (10, 8, 0, None, "complete"),
        ("gradebook", 2): (20, 7, 1, 4, "gaps"),
        ("gradebook", 3): (20, 0, 0, None, "no_records"),
        ("viewing", 1): (10, 9, 0, None, "complete"),
        ("viewing", 2): (10, 3, 0, None, "complete"),
        ("viewing", 3): (10, 2, 0, None, "complete"),
        ("viewing", 4): (None, 1, 0, None, "no_file"),
    }


def test_courses_are_published_with_their_latest_reports(spark, folder):
    out = tempfile.mkdtemp(prefix="lectern-published-")
    run = jobs.publish_course_reports(spark, folder, out)
    got = {r.course_id: tuple(r)[1:] for r in spark.read.parquet(f"{run}/published").collect()}
    assert got == {
        10: (1, "written", 10, "written", 6),
        20: (3, "unusable", 0, "missing_columns", 0),  # the newer export has no students
        30: (None, "no_file", 0, "no_file", 0),
    }
    assert os.listdir(f"{run}/gradebooks/course_id=10") == ["gradebook_id=1.csv"]
    assert [d for d in os.listdir(f"{run}/media") if d.startswith("course_id")] == ["course_id=10"]


def test_one_failing_kind_of_report_stops_no_other(spark, folder, monkeypatch):
    def fail(*_):
        raise OSError("made-up fault of the storage")

    monkeypatch.setattr(jobs, "_write_gradebook_sheets", fail)
    out = tempfile.mkdtemp(prefix="lectern-published-")
    with pytest.raises(ExceptionGroup, match="not published"):
        jobs.publish_course_reports(spark, folder, out)
    (run,) = os.listdir(out)
    got = {r.course_id: tuple(r)[1:] for r in spark.read.parquet(f"{out}/{run}/published").collect()}
    assert got[10] == (1, "failed", 0, "written", 6) and os.path.exists(f"{out}/{run}/media/_SUCCESS")


def test_record_numbers_are_packed_before_they_are_shuffled(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS file", "id AS line")
    plan = record_gaps(rows, "file", "line", first=0)._jdf.queryExecution().executedPlan().toString()
    assert "partial_bit_or" in plan[plan.rindex("Exchange"):]
