"""Student pages and dashboard choices on hand-worked rows; all names and scores are made up."""

from __future__ import annotations

import tempfile

import pytest

from lectern.operators.audience import roster_viewing
from lectern.plans import catalog, jobs
from lectern.sources.tables import table_path

from fixtures import G1_HEADER, G1_ROWS, T0, V1_ROWS, VIEW_HEADER, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    records = [list(r) for r in G1_ROWS]
    records[3][10] = "95"  # Boyd ties with Ames
    records[6][4] = ""  # Eng has no section
    root = write_tables(spark, [(1, 10, VIEW_HEADER, V1_ROWS, T0, T0)], [(1, 10, G1_HEADER, records, T0)])
    roster = [(1, 10, "ana", "1"), (2, 10, "ben", "3"), (3, 10, "dora", "4"), (4, 10, "eve", "5")]
    spark.createDataFrame(roster, "entry_id bigint, course_id bigint, user_name string, student_id string").write.parquet(
        table_path(root, "roster")
    )
    return root


def test_profiles_hold_rank_work_and_viewing(spark, folder):
    out = tempfile.mkdtemp(prefix="lectern-profiles-")
    jobs.write_by_course(spark, folder, out, catalog.student_profiles)
    got = {r.student_id: r for r in spark.read.parquet(out).collect()}
    assert {s: r.class_rank for s, r in got.items()} == {"1": 1, "2": 1, "4": 3, "3": 4, "5": 5}
    assert (got["1"].on_roster, got["1"].videos, got["1"].total_view_time_s) == (True, 3, 300 + 1800 + 900 + 60)
    assert (got["2"].on_roster, got["2"].videos, got["2"].course_videos) == (False, 0, 4)
    # Columns with a score: quiz, homework, project, bonus and the current score.
    assert (got["2"].assignments, got["2"].missing, got["2"].excused) == (5, 2, 1)
    assert got["2"].mean_pct == 80.0


def test_viewing_of_every_spelling_and_repeat_counts(spark):
    seen = [
        (10, 1, 1, "Intro", "ana", 5, True), (10, 1, 2, "Intro", "ana", 5, True), (10, 2, 1, "Intro", "ana", 5, True),
        (10, 2, 2, "Intro", " ANA", 7, True), (10, 2, 3, None, "ana", 1, True), (10, 2, 4, "Intro", None, 100, True),
        (10, 2, 5, "Other", "ana", None, False), (10, 2, 6, "Other", " ", 100, True), (10, 2, 7, "Other", "zoe", 100, True),
    ]
    views = spark.createDataFrame(
        seen, "course_id long, file_seq int, line_no long, media_name string, user_name string, total_s long, valid_times boolean"
    )
    links = [(10, "Ana", "1"), (10, "ana ", "2"), (10, "ben", "3"), (10, None, "4"), (10, "zoe", None)]
    roster = spark.createDataFrame(links, "course_id long, user_name string, student_id string")
    got = {r.student_id: (r.records, r.videos, r.total_view_time_s) for r in roster_viewing(views, roster).collect()}
    assert got == {"1": (5, 1, 23), "2": (5, 1, 23), "3": (None, 0, None)}


def test_viewing_time_against_scores(spark, folder):
    (got,) = catalog.course_engagement_effect(spark, folder).collect()
    # Times 3060, 5400, 0, 0 beside scores 95, 40, 55, 30; grades A, F, f and none.
    assert (got.students, got.pairs, got.mean_view_time_f_s, got.mean_view_time_other_s) == (4, 4, 2700.0, 3060.0)
    x, y = [3060, 5400, 0, 0], [95, 40, 55, 30]
    mx, my = sum(x) / 4, sum(y) / 4
    top = sum((a - mx) * (b - my) for a, b in zip(x, y))
    assert got.r == pytest.approx(top / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5)


def test_every_choice_has_its_figures(spark, folder):
    out = tempfile.mkdtemp(prefix="lectern-choices-")
    jobs.write_by_course(spark, folder, out, catalog.dashboard_choices)
    got = {(r.section, r.category): r for r in spark.read.parquet(out).collect()}
    sections = {s for s, _ in got}
    categories = {c for _, c in got}
    assert {str(s) for s in sections} == {"None", "101", "102"} and len(got) == len(sections) * len(categories)
    whole = got[None, None]
    assert (whole.students, whole.assignments, whole.distinct_grades, whole.f_exact) == (5, 5, 5, 1)  # A, B, F, f and none
    for section in sections:
        parts = [got[section, c] for c in categories - {None}]
        assert got[section, None].missing == sum(p.missing for p in parts)
        assert got[section, None].excused == sum(p.excused for p in parts)
    quiz = got[next(s for s in sections if str(s) == "102"), "Quiz"]
    assert (quiz.students, quiz.assignments, quiz.incl_missing, quiz.excl_missing) == (2, 1, 30.0, 30.0)
