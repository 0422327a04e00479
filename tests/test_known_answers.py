"""Pickers, previews, chart data and labels worked out by hand; all names and scores are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lectern.functions import assignment_label, day_fraction, short_label
from lectern.plans import catalog

from fixtures import G1_HEADER, G1_ROWS, T0, V1_ROWS, VIEW_HEADER, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    records = [list(r) for r in G1_ROWS]
    records[4][0] = "Boyd, B"  # a second student of this name
    records[5][4] = ""  # no section
    records[6][0] = ""  # no name
    many = G1_ROWS[:2] + [[f"Student {i}", str(i), *G1_ROWS[2][2:]] for i in range(25)]
    many.insert(5, G1_ROWS[-1])  # the test student takes no place in a preview
    same_length = [["Part 1", "1:00", "ana", "1:00", "1:00"], ["Part 2", "1:00", "ana", "0:30", "0:30"]]
    return write_tables(
        spark,
        [(1, 10, VIEW_HEADER, V1_ROWS, T0, T0), (2, 20, VIEW_HEADER, [*same_length, ["Grand Total", "1:00", "", "", ""]], T0, T0)],
        [(1, 10, G1_HEADER, records, T0), (2, 20, G1_HEADER, many, T0)],
    )


def test_choices_of_the_pickers(spark, folder):
    got = {}
    for r in sorted(catalog.filter_options(spark, folder).filter("gradebook_id = 1").collect()):
        got.setdefault(r.facet, []).append((r.position, r.value))
    assert got == {
        "section": [(1, "101"), (2, "102")],
        "category": [(1, "Bonus"), (2, "Current"), (3, "Final"), (4, "HW"), (5, "Quiz")],
        "student": [(1, "Ames, A"), (2, "Boyd, B"), (3, "Boyd, B"), (4, "Diaz, D")],
    }


def test_preview_counts_metadata_but_no_test_student(spark, folder):
    shown = catalog.gradebook_preview(spark, folder).select("gradebook_id", "row_no").distinct().collect()
    assert {r.row_no for r in shown if r.gradebook_id == 1} == set(range(7))
    assert {r.row_no for r in shown if r.gradebook_id == 2} == set(range(21)) - {5}


def test_scale_between_the_course_ends(spark, folder):
    got = {(r.course_id, r.media_title): (r.duration_scale, r.view_pct_scale) for r in catalog.media_relative_scale(spark, folder).collect()}
    # Durations 0, 0, 3600, 600 and shares 0, 1/2, 5/6, 1/4.
    assert got[10, "Intro"] == (0, 0) and got[10, "Lecture 2"] == (1, 1)
    assert got[10, "lecture 1"] == (0, pytest.approx(0.6)) and got[10, "Lecture 10"] == pytest.approx((1 / 6, 0.3))
    # Equal durations have no scale.
    assert [got[20, t] for t in ("Grand Total", "Part 2", "Part 1")] == [(None, 0), (None, 0.5), (None, 1)]


def test_chart_data_leaves_out_footers_only(spark, folder):
    got = sorted(tuple(r)[1:] for r in catalog.media_engagement_series(spark, folder).filter("course_id = 20").collect())
    assert got == [(1, "Grand Total", 0.0, 0), (2, "Part 1", 1.0, 1), (3, "Part 2", 0.5, 1)]


def test_day_fractions_and_short_labels(spark):
    seconds = spark.createDataFrame([(0.0,), (43200.0,), (129600.0,), (None,)], "s double")
    assert [r[0] for r in seconds.select(day_fraction("s")).collect()] == [0, 0.5, 1.5, 0]  # no duration is 0
    names = ["Quiz: Week 3 (40123)", "Essay (draft) (7)", "Élan vital und mehr Text (1)", "(12)", "No number", "Twice (1) (2)"]
    labels = spark.createDataFrame([(n,) for n in names], "name string").withColumn("label", assignment_label("name"))
    assert [tuple(r) for r in labels.select("label", short_label(F.col("label"))).collect()] == [
        ("Quiz: Week 3 ", "Quiz: Week 3 "), ("Essay (draft) ", "Essay (draft) "),
        ("Élan vital und mehr Text ", "Élan vital und meh"), ("", ""), ("No number", "No number"), ("Twice (1) ", "Twice (1) "),
    ]
