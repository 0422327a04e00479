"""Value-level rules: clock times, natural order, categories, scores and bands."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.functions import (
    assignment_category,
    assignment_label,
    clock_seconds,
    clock_text,
    natural_sort_key,
    performance_band,
    plain_number,
)


def _eval(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clock_seconds(spark):
    got = _eval(spark, ["1:02:03", "90:00", "45", "", None, "-1:30", "1.5", "1:2:3:4", " ", " 7 ", "15 min"],
                clock_seconds)
    # Empty text is not valid clock text here; ingestion turns blanks into NULL first.
    assert got == [3723, 5400, 45, None, 0, -30, None, None, None, 7, None]


def test_clock_text(spark):
    got = _eval(spark, [59.9, 86400.0, 180000.0, -30.0, None], clock_text, "x double")
    assert got == ["0:00:59", "1 day, 0:00:00", "2 days, 2:00:00", "-1 day, 23:59:30", ""]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=86399))
def test_clock_round_trip(spark, n):
    text = _eval(spark, [float(n)], clock_text, "x double")[0]
    assert _eval(spark, [text], clock_seconds)[0] == n


def test_natural_order(spark):
    titles = ["Lecture 10", "Lecture 2b", "Lecture 2", "Lecture 02", "lecture 1", "Lecture", "1.10 b", "1.2 a"]
    df = spark.createDataFrame([(t,) for t in titles], "x string")
    got = [r.x for r in df.orderBy(natural_sort_key("x"), "x").collect()]
    assert got == ["1.2 a", "1.10 b", "Lecture", "lecture 1", "Lecture 02", "Lecture 2", "Lecture 2b", "Lecture 10"]


def test_categories_and_labels(spark):
    names = ["Quiz: One (101)", "HW-1 (102)", "Final Project (103)", "Pre-lab: Two (7)", "(12)", "-x"]
    assert _eval(spark, names, assignment_category) == ["Quiz", "HW", "Final", "Pre-lab", "", ""]
    assert _eval(spark, ["Quiz: One (101)", "Lab (1)(2)"], assignment_label) == ["Quiz: One ", "Lab (1)"]


def test_plain_numbers(spark):
    got = _eval(spark, ["0", " 7 ", "85%", "1,200", "5f", "nan", "inf", ".5", "1e3", "-2.", None], plain_number)
    assert got == [0.0, 7.0, None, None, None, None, None, 0.5, 1000.0, -2.0, None]


def test_bands(spark):
    got = _eval(spark, [0.91, 0.9, 0.8, 0.79, None, 0.8999999999999999], performance_band, "x double")
    assert got == ["green", "yellow", "yellow", "red", None, "yellow"]


def _python_natural_key(title: str):
    import re

    parts = re.split(r"([0-9]+)", title)
    return [int(p) if i % 2 else p.lower() for i, p in enumerate(parts)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="aAbB 0129.-", min_size=1, max_size=8), min_size=2, max_size=25))
def test_natural_order_matches_brute_force(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "x string")
    got = [r.x for r in df.orderBy(natural_sort_key("x"), "x").collect()]
    want = sorted(titles, key=lambda t: (_python_natural_key(t), t.encode("utf-8")))
    assert got == want


def _python_clock(text):
    import re

    if text is None:
        return 0
    if not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]{1,9}[ \t\n\r\f\v]*(:[ \t\n\r\f\v]*[+-]?[0-9]{1,9}[ \t\n\r\f\v]*){0,2}", text):
        return None
    total = 0
    for part in text.split(":"):
        total = total * 60 + int(part)
    return total


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0159: +-.", min_size=0, max_size=12)), min_size=1, max_size=30))
def test_clock_seconds_matches_brute_force(spark, texts):
    got = _eval(spark, texts, clock_seconds)
    assert got == [_python_clock(t) for t in texts]
