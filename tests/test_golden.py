"""Reports on hand-worked exports with known answers."""

from __future__ import annotations

import pytest

from lectern.plans import catalog

from fixtures import G1_HEADER, G1_ROWS, T0, V1_ROWS, V1_SUMMARY, VIEW_HEADER, write_tables


def _reordered(header, rows, order):
    return [header[i] for i in order], [[r[i] for i in order] for r in rows]


@pytest.fixture(scope="module")
def tables(spark):
    v3_header, v3_rows = _reordered(VIEW_HEADER, V1_ROWS, [2, 4, 0, 3, 1])
    no_duration = [c for c in VIEW_HEADER if c != "Duration"]
    g4_header = [c for c in G1_HEADER if c != "Final Grade"]
    g4_rows = [r[:-1] for r in G1_ROWS]
    return write_tables(
        spark,
        view_logs=[
            (1, 10, VIEW_HEADER, V1_ROWS, T0, T0),
            (2, 20, v3_header, v3_rows, T0, T0),
            (3, 20, no_duration, [["x", "y", "1", "1"]], T0, T0),
        ],
        gradebooks=[
            (100, 10, G1_HEADER, G1_ROWS, T0),
            (200, 20, g4_header, g4_rows, T0),
            (300, 20, G1_HEADER, G1_ROWS[:2], T0),
        ],
    )


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-6


def test_media_summary_v1_and_reordered_copy(spark, tables):
    rows = catalog.media_summary(spark, tables).collect()
    for course in (10, 20):
        got = sorted((r for r in rows if r.course_id == course), key=lambda r: r.position)
        assert [r.media_title for r in got] == [e[0] for e in V1_SUMMARY]
        for r, e in zip(got, V1_SUMMARY):
            assert r.position == e[1]
            values = [r.video_duration_s, r.unique_viewers, r.avg_view_pct, r.total_view_pct,
                      r.total_view_time_s, r.avg_view_time_s, r.avg_total_view_time_s]
            assert all(approx(a, b) for a, b in zip(values, e[2:])), (r, e)


def test_header_audit_lists_missing_columns(spark, tables):
    audit = {r.log_id: (r.missing_columns, r.valid) for r in catalog.view_log_header_audit(spark, tables).collect()}
    assert audit[1] == ([], True)
    assert audit[3] == (["Duration"], False)


def test_invalid_file_records_left_out(spark, tables):
    logs = {r.log_id for r in catalog.view_log_ingest(spark, tables).collect()}
    assert logs == {1, 2}


def test_assignment_means_g1(spark, tables):
    means = {r.col_ord: (r.incl_missing, r.excl_missing)
             for r in catalog.assignment_means(spark, tables).collect() if r.gradebook_id == 100}
    expected = {5: (56, 56), 6: (58, 72.5), 7: (28, 70), 9: (0, None), 10: (0, None)}
    assert set(means) == set(expected)
    for c, (i, e) in expected.items():
        assert approx(means[c][0], i) and approx(means[c][1], e), c


def test_report_averages_g1(spark, tables):
    got = {r.col_ord: r for r in catalog.report_averages(spark, tables).collect() if r.gradebook_id == 100}
    assert approx(got[5].average, 0.56) and approx(got[5].avg_nonzero, 0.7)
    assert approx(got[6].average, 0.7333333333) and approx(got[7].average, 0.5)
    assert got[9].average is None
    assert approx(got[10].average, 60 / 95)
    assert got[5].average_band == "red"
    skip = {r.col_ord: r for r in catalog.report_averages(spark, tables, empty="skip").collect()
            if r.gradebook_id == 100}
    assert approx(skip[7].average, 2 / 3)


def test_report_points_infers_read_only(spark, tables):
    pts = {r.col_ord: r for r in catalog.report_points(spark, tables).collect() if r.gradebook_id == 100}
    assert pts[10].points == 95 and pts[10].inferred
    assert pts[5].points == 10 and not pts[5].inferred


def test_fail_rate_and_kpis(spark, tables):
    fr = {r.gradebook_id: r for r in catalog.report_fail_rate(spark, tables).collect()}
    assert (fr[100].students, fr[100].f_count) == (5, 2) and approx(fr[100].f_rate, 0.4)
    assert 200 not in fr
    k = {r.gradebook_id: r for r in catalog.gradebook_kpis(spark, tables, section=None, categories=()).collect()}
    assert (k[100].students, k[100].assignments, k[100].distinct_grades, k[100].f_exact) == (5, 5, 5, 1)
    assert k[200].distinct_grades is None and k[200].f_exact is None
    assert 300 not in k
    k102 = {r.gradebook_id: r for r in catalog.gradebook_kpis(spark, tables, section="102", categories=["HW"]).collect()}
    assert (k102[100].students, k102[100].assignments) == (3, 1)
    nope = {r.gradebook_id: r for r in catalog.gradebook_kpis(spark, tables, section=None, categories=["Nope"]).collect()}
    assert nope[100].assignments == 5


def test_correlations_g1(spark, tables):
    rows = [r for r in catalog.assignment_correlations(spark, tables).collect() if r.gradebook_id == 100]
    assert len(rows) == 25
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in rows}
    assert got[(5, 6)][0] == 3 and approx(got[(5, 6)][1], 0.654654)
    assert got[(6, 7)] == (2, pytest.approx(1.0))
    assert got[(5, 7)] == (1, None)
    assert got[(6, 5)] == got[(5, 6)]
    assert all(got[(a, b)][1] is None for a, b in got if 9 in (a, b) or 10 in (a, b))


def test_ranking_status_and_trajectories(spark, tables):
    ranked = sorted((r for r in catalog.assignment_ranking(spark, tables).collect() if r.gradebook_id == 100),
                    key=lambda r: r.position)
    assert [r.col_ord for r in ranked] == [9, 10, 7, 5, 6]
    status = sorted((r for r in catalog.status_matrix(spark, tables).collect()
                     if r.gradebook_id == 100 and r.student == "Boyd, B"), key=lambda r: r.col_ord)
    assert [r.status for r in status] == [0, 0.5, 1, 1, 0]
    traj = sorted((r for r in catalog.student_trajectories(spark, tables, names=["Diaz, D", "Nobody"]).collect()
                   if r.gradebook_id == 100), key=lambda r: r.col_ord)
    assert [r.pct for r in traj] == [pytest.approx(60), pytest.approx(70), None, None, None]


def test_cleaning_drops_test_student_identity_and_empty_columns(spark, tables):
    headers = {r.header for r in catalog.gradebook_clean(spark, tables).collect() if r.gradebook_id == 100}
    assert headers == {"Section", "Quiz: One (101)", "HW-1 (102)", "Final Project (103)", "Bonus (105)",
                       "Current Score", "Final Grade"}
    students = [r for r in catalog.gradebook_students(spark, tables).collect() if r.gradebook_id == 100]
    assert len(students) == 5 and all(r.student != "Student, Test" for r in students)


def test_gradebook_report_layout(spark, tables):
    rows = [r for r in catalog.gradebook_report(spark, tables).collect() if r.gradebook_id == 100]
    titles = {r.position: r.row_title for r in rows}
    assert titles[1] == "Points Possible" and titles[7] == "Average" and titles[8] == "Average Excluding Zeros"
    assert titles[9] == "Count of F" and titles[10] == "Percent of F"
    f_rows = [r for r in rows if r.row_title in ("Count of F", "Percent of F")]
    assert {r.header for r in f_rows} == {"Final Grade"}
    assert not [r for r in catalog.gradebook_report(spark, tables).collect()
                if r.gradebook_id == 200 and r.row_title == "Count of F"]


def test_wide_report_layout(spark, tables):
    import os

    from lectern.plans import jobs

    out = os.path.join(tables, "wide")
    jobs.write_gradebook_report_wide(spark, tables, out)
    (sheet,) = [os.path.join(folder, f) for folder, _, files in os.walk(out) for f in files if f == "gradebook_id=100.csv"]
    df = spark.read.option("header", True).csv(sheet)
    assert df.columns == ["position", "Row Titles", "Section", "Quiz: One (101)", "HW-1 (102)",
                          "Final Project (103)", "Bonus (105)", "Current Score", "Final Grade"]
    rows = {int(r.position): r for r in df.collect()}
    assert rows[1]["Row Titles"] == "Points Possible" and rows[1]["Current Score"] == "95.0"
    assert rows[3]["HW-1 (102)"] == "EX" and rows[10]["Final Grade"] == "0.4"


def test_strict_clock_parsing_raises(spark, tables):
    from lectern.operators import viewing
    from lectern.sources.tables import Tables

    t = Tables(spark, tables)
    bad = viewing.ingest_view_records(t.view_log_files, t.view_rows).limit(0).unionByName(
        spark.createDataFrame(
            [(10, 9, 99, 1, None, None, "x", "1.5", "u", "1", "1")],
            "course_id long, log_id long, line_no long, file_seq int, exported_at timestamp, "
            "received_at timestamp, media_name string, duration string, user_name string, "
            "total_view_time string, average_view_time string",
        )
    )
    with pytest.raises(Exception, match="not a clock time"):
        viewing.view_seconds(bad, on_error="raise").collect()
    assert viewing.view_seconds(bad).first().valid_times is False


def test_points_row_zero_matches_metadata_layout(spark, tables):
    from lectern.operators import insights, report
    from lectern.operators.gradebook import Gradebooks
    from lectern.sources.tables import Tables

    t = Tables(spark, tables)
    files = t.gradebook_files.filter("gradebook_id = 100")
    rows = t.gradebook_rows.filter("gradebook_id = 100")
    # The same export without its metadata record: points first, then students.
    shifted = rows.filter("row_no >= 1").selectExpr("gradebook_id", "row_no - 1 AS row_no", "fields")
    with_meta = Gradebooks(files, rows)
    without = Gradebooks(files, shifted, points_row=0)

    def means(gb):
        return {r.col_ord: (r.incl_missing, r.excl_missing) for r in insights.assignment_means(gb.scores).collect()}

    assert means(with_meta) == means(without)
    a = {(r.position, r.col_ord): (r.value, r.text, r.band) for r in report.gradebook_report(with_meta).collect()}
    b = {(r.position, r.col_ord): (r.value, r.text, r.band) for r in report.gradebook_report(without).collect()}
    assert a == b
    assert {r.student for r in without.students.collect()} == {r.student for r in with_meta.students.collect()}


def test_blank_tokens_option(spark, tables):
    from lectern.operators import viewing
    from lectern.operators.gradebook import Gradebooks
    from lectern.sources.tables import Tables

    t = Tables(spark, tables)
    # A made-up viewer literally named "NA" alongside a blank-looking cell.
    extra = spark.createDataFrame([(1, 100, ["Intro", "0", "NA", "0", "0"])], "log_id long, line_no long, fields array<string>")
    rows = t.view_rows.unionByName(extra)
    default = viewing.ingest_view_records(t.view_log_files, rows).filter("line_no = 100").first()
    assert default.user_name is None
    strict = viewing.ingest_view_records(t.view_log_files, rows, blank_tokens=[""]).filter("line_no = 100").first()
    assert strict.user_name == "NA"
    gb = Gradebooks(t.gradebook_files, t.gradebook_rows, blank_tokens=[""])
    assert {r.student for r in gb.students.filter("gradebook_id = 100").collect()} == {
        "Ames, A", "Boyd, B", "Cruz, C", "Diaz, D", "Eng, E"}
