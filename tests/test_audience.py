"""Viewers, students and revisions on hand-worked rows; all names and scores are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from lectern.plans import catalog
from lectern.sources.tables import table_path

from fixtures import G1_HEADER, G1_ROWS, T0, V1_ROWS, VIEW_HEADER, write_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def folder(spark):
    later = [list(r) for r in G1_ROWS]
    later[2][5], later[3][5], later[4][4], later[5][7] = " 10.0 ", "9.5", "101", "1500"
    week = dt.timedelta(days=7)
    logs = [
        (1, 10, VIEW_HEADER, V1_ROWS, T0, T0),
        (2, 10, VIEW_HEADER, [["LECTURE  2 ", "10", "Ana ", "5", "5"], ["Lecture 10", "20", "ana", "5", "5"]], T0 + week, T0),
    ]
    root = write_tables(spark, logs, [(1, 10, G1_HEADER, G1_ROWS, T0), (2, 10, G1_HEADER, later, T0 + week)])
    roster = [(1, 10, " ANA", "1 "), (2, 10, "ana", "1"), (3, 10, "ben", " "), (4, 10, "cy", "99"), (5, 10, "dora", "4"),
              (6, 10, None, "3"), (7, 20, "ben", "2")]
    spark.createDataFrame(roster, "entry_id bigint, course_id bigint, user_name string, student_id string").write.parquet(
        table_path(root, "roster")
    )
    return root


def test_students_meet_their_viewing(spark, folder):
    got = {r.student_id: r for r in catalog.student_engagement_outcomes(spark, folder).collect()}
    assert set(got) == {"1", "2", "3", "4", "5"}
    # Four records of ana in the first log, one of each spelling in the second.
    assert tuple(got["1"])[4:] == (True, 6, 4, 300 + 1800 + 900 + 60 + 5 + 5)
    assert tuple(got["4"])[4:] == (True, 0, 0, 0)
    assert [tuple(got[s])[4:] for s in "235"] == [(False, 0, 0, 0)] * 3


def test_viewers_without_a_student(spark, folder):
    assert sorted(rows(catalog.unmatched_viewers(spark, folder))) == [
        (10, "ben", "no_student_id", 2, 5400),
        (10, "cy", "not_in_gradebook", 2, 300),
    ]


def test_dropoff_follows_the_course(spark, folder):
    got = sorted(rows(catalog.viewer_dropoff(spark, folder)), key=lambda r: r[1])
    assert got == [
        (10, 1, "Intro", 1, 0, 1, 4),
        (10, 2, "lecture 1", 1, 1, 0, 3),
        (10, 3, "Lecture 2", 2, 2, 0, 3),
        (10, 4, "Lecture 10", 2, 0, 2, 3),
        (10, 5, "LECTURE  2 ", 1, None, 1, 1),
    ]


def test_titles_that_differ_in_case_and_spacing(spark, folder):
    assert rows(catalog.media_title_variants(spark, folder)) == [(10, "lecture 2", ["LECTURE  2 ", "Lecture 2"], 4, 3)]


def test_weeks_are_summed_up_apart(spark, folder):
    got = {(str(r.week_start), r.media_title): r.total_view_time_s for r in catalog.media_summary_by_week(spark, folder).collect()}
    assert got["2025-02-24", "Lecture 10"] == 300 and got["2025-03-03", "Lecture 10"] == 5
    assert got["2025-03-03", "Grand Total"] == 5 and len(got) == 6 + 4


def test_times_are_shown_as_clock_text(spark, folder):
    shown = {r.media_title: r for r in catalog.media_summary_display(spark, folder).collect()}
    assert shown["Lecture 2"].video_duration == "1:00:00" and shown["Lecture 2"].total_view_time == "2:15:00"
    assert shown["Intro"].avg_view_time == "0:00:00" and shown["Grand Total"].video_duration


def test_changes_between_exports(spark, folder):
    assert sorted(rows(catalog.gradebook_cell_changes(spark, folder))) == [
        (10, 2, 1, "2", "Quiz: One (101)", "8", "9.5", 1.5),
        (10, 2, 1, "3", "Section", "102", "101", -1.0),
        (10, 2, 1, "4", "Final Project (103)", "-", "1500", None),
    ]


def test_sheets_hold_the_report(spark, folder):
    sheets = {(r.gradebook_id, r.position): r for r in catalog.gradebook_report_wide(spark, folder).collect()}
    report = catalog.gradebook_report(spark, folder).collect()
    head = sheets[1, 0]
    assert head.row_title == "Row Titles" and head.values == head.bands == [None] * len(head.texts)
    assert {k for k in sheets if k[1]} == {(r.gradebook_id, r.position) for r in report}
    for r in report:
        sheet = sheets[r.gradebook_id, r.position]
        at = head.texts.index(r.header)
        assert (sheet.row_title, sheet.values[at], sheet.texts[at], sheet.bands[at]) == (r.row_title, r.value, r.text, r.band)


def test_discrimination_against_plain_python(spark, folder):
    cells = [r for r in catalog.gradebook_scores(spark, folder).collect() if r.gradebook_id == 1 and r.pct]
    for got in catalog.assignment_discrimination(spark, folder).filter("gradebook_id = 1").collect():
        pairs = []
        for c in cells:
            others = [o.pct for o in cells if o.row_no == c.row_no and o.col_ord != c.col_ord]
            if c.col_ord == got.col_ord and others:
                pairs.append((c.pct, round(sum(others) / len(others), 9)))
        assert got.n == len(pairs)
        x, y = zip(*pairs) if pairs else ((), ())
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert got.r is None
            continue
        mx, my = sum(x) / len(x), sum(y) / len(y)
        top = sum((a - mx) * (b - my) for a, b in pairs)
        assert got.r == pytest.approx(top / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5)
