"""Named reports over a folder of raw export tables.

Every function here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame with a fixed schema. They compose the operators in
:mod:`lectern.operators`; writing jobs live in :mod:`lectern.plans.jobs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import (
    audience,
    choices,
    deliveries,
    difficulty,
    insights,
    media,
    profiles,
    programs,
    report,
    revisions,
    viewing,
)
from lectern.operators.gradebook import (
    Gradebooks,
    drop_empty_columns,
    drop_identity_columns,
    drop_test_students,
    ingest_cells,
)
from lectern.sources.tables import Tables, read_table

# Filter choices used when a report is run without explicit parameters.
DEFAULT_SECTION = "North"
DEFAULT_CATEGORIES = ("Quiz", "HW")

CELL_COLUMNS = ["gradebook_id", "row_no", "col_ord", "header", "raw", "first_cell"]
SCORE_COLUMNS = ["gradebook_id", "row_no", "col_ord", "score", "pct", "missing", "excused"]


class Context:
    """Lazily built inputs shared by the reports of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self._gb: Gradebooks | None = None
        self._views: DataFrame | None = None

    @property
    def gb(self) -> Gradebooks:
        if self._gb is None:
            self._gb = Gradebooks(self.tables.gradebook_files, self.tables.gradebook_rows)
        return self._gb

    @property
    def records(self) -> DataFrame:
        return viewing.ingest_view_records(self.tables.view_log_files, self.tables.view_rows)

    @property
    def views(self) -> DataFrame:
        if self._views is None:
            self._views = viewing.ingest_view_seconds(self.tables.view_log_files, self.tables.view_rows)
        return self._views

    @property
    def summary(self) -> DataFrame:
        return media.media_summary(self.views)


# ---------------------------------------------------------------- viewing logs


def view_log_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewing-log file, the required columns its header lacks."""
    return viewing.header_audit(Context(spark, tables_dir).tables.view_log_files)


def view_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed viewing records of valid files, re-deliveries removed."""
    r = Context(spark, tables_dir).records
    return r.select(
        "course_id", "log_id", "line_no", F.col("file_seq").cast("int"), "exported_at", "received_at",
        *viewing.VIEW_TEXT_COLUMNS,
    )


def view_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock texts as seconds, the view ratio and a validity flag per record."""
    return viewing.view_seconds(Context(spark, tables_dir).records).select(
        "course_id", "log_id", "line_no", "duration_s", "total_s", "avg_s", "view_ratio", "valid_times"
    )


def view_time_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records quarantined for clock texts that are not valid times."""
    return viewing.time_rejects(Context(spark, tables_dir).records)


def view_log_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record contents repeated on several lines of one file."""
    out = viewing.repeat_lines(Context(spark, tables_dir).records)
    return out.select("log_id", *viewing.VIEW_TEXT_COLUMNS, "lines", "first_line")


def late_view_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing-log files that landed after a later export of their course."""
    return viewing.late_files(Context(spark, tables_dir).tables.view_log_files)


# ---------------------------------------------------------------- media summary


def media_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: one row per video in natural order, then two footer rows."""
    return Context(spark, tables_dir).summary


def media_first_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's reported duration and how many durations its records show."""
    out = media.first_durations(Context(spark, tables_dir).views)
    return out.select("course_id", F.col("media_name").alias("media_title"), "video_duration_s", "distinct_durations")


def media_unique_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers (exact names) and records per video."""
    out = media.unique_viewers(Context(spark, tables_dir).views)
    return out.select("course_id", F.col("media_name").alias("media_title"), "unique_viewers", "records")


def media_view_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: mean share watched per record and total watch over total duration."""
    m = media.media_metrics(Context(spark, tables_dir).views)
    return m.select("course_id", F.col("media_name").alias("media_title"), "avg_view_pct", "total_view_pct")


def media_view_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: total watch seconds and the per-record average watch times."""
    m = media.media_metrics(Context(spark, tables_dir).views)
    return m.select(
        "course_id", F.col("media_name").alias("media_title"),
        F.col("total_view_time_s").cast("long"), "avg_view_time_s", "avg_total_view_time_s",
    )


def media_footers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two footer rows of each course's media summary."""
    s = Context(spark, tables_dir).summary
    return s.filter(F.col("row_kind") != "media").select(
        "course_id", "row_kind", "media_title", *media.METRIC_COLUMNS
    )


def media_natural_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural-order position of every video title per course."""
    titles = media.summary_input(Context(spark, tables_dir).views).select("course_id", "media_name").distinct()
    return media.natural_positions(titles).select(
        "course_id", F.col("media_name").alias("media_title"), F.col("position").cast("int")
    )


def media_engagement_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: view percentage and unique viewers over videos in natural order."""
    s = media.title_rows(Context(spark, tables_dir).summary)
    return s.select("course_id", "position", "media_title", "avg_view_pct",
                    F.col("unique_viewers").cast("long").alias("unique_viewers"))


def media_relative_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video duration and view percentage scaled between the course's min and max."""
    return media.relative_scale(Context(spark, tables_dir).summary)


def media_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The media summary with day-fraction durations and clock-text watch times."""
    return media.report_export(Context(spark, tables_dir).summary)


def media_top_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five videos of each course with most unique viewers."""
    return media.top_viewed(Context(spark, tables_dir).summary, 5)


def media_duration_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos whose records disagree on duration, with the value reported."""
    return media.duration_conflicts(Context(spark, tables_dir).views)


def media_view_ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per tenth of the video watched."""
    return media.view_ratio_histogram(Context(spark, tables_dir).views)


def media_view_ratio_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the per-record view ratio per video."""
    return media.view_ratio_quantiles(Context(spark, tables_dir).views)


def media_unique_viewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct viewers per video and per course from HLL sketches."""
    return media.approx_viewers(Context(spark, tables_dir).views)


# ---------------------------------------------------------------- course and term rollups


def course_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: log files, records, rejects, videos, viewers and watch time."""
    ctx = Context(spark, tables_dir)
    audit = viewing.header_audit(ctx.tables.view_log_files)
    return programs.course_view_totals(ctx.tables.courses, audit, media.viewer_totals(ctx.views))


def viewer_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and viewer: videos watched, records and watch time."""
    return programs.viewer_engagement(Context(spark, tables_dir).views)


def term_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per academic term: viewing volume and the mean course view percentage."""
    ctx = Context(spark, tables_dir)
    audit = viewing.header_audit(ctx.tables.view_log_files)
    totals = programs.course_view_totals(ctx.tables.courses, audit, media.shared_title_totals(ctx.views))
    return programs.term_engagement(ctx.tables.course_terms, ctx.tables.courses, ctx.summary, totals)


def term_fail_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per academic term: fail share from each course's latest gradebook."""
    ctx = Context(spark, tables_dir)
    return programs.term_fail_rates(ctx.tables.course_terms, ctx.tables.courses, ctx.gb)


def course_engagement_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per course: viewing reach beside its latest gradebook outcomes."""
    ctx = Context(spark, tables_dir)
    audit = viewing.header_audit(ctx.tables.view_log_files)
    totals = programs.course_view_totals(ctx.tables.courses, audit, media.viewer_totals(ctx.views))
    return programs.engagement_scorecard(ctx.tables.courses, totals, ctx.summary, ctx.gb)


def student_latest_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per course and student ID, the newest export winning."""
    ctx = Context(spark, tables_dir)
    out = programs.latest_standing(programs.standing_candidates(ctx.gb.records))
    return out.select(
        "course_id", "student_id", "student", "section", "current_score", "final_grade",
        "gradebook_id", "exported_at",
    )


# ---------------------------------------------------------------- gradebook cleaning


def gradebook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gradebook cell in long form, keyed by record and column position."""
    t = Context(spark, tables_dir).tables
    return ingest_cells(t.gradebook_files, t.gradebook_rows).select(
        "course_id", "gradebook_id", "exported_at", "row_no", "col_ord", "header", "raw", "first_cell"
    )


def drop_test_students_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradebook cells without the platform's test-student records."""
    t = Context(spark, tables_dir).tables
    return drop_test_students(ingest_cells(t.gradebook_files, t.gradebook_rows)).select(*CELL_COLUMNS)


def drop_identity_columns_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradebook cells without identity and redundant grade columns."""
    t = Context(spark, tables_dir).tables
    return drop_identity_columns(ingest_cells(t.gradebook_files, t.gradebook_rows)).select(*CELL_COLUMNS)


def drop_empty_columns_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-student-free cells without columns nobody scored in."""
    t = Context(spark, tables_dir).tables
    cells = drop_test_students(ingest_cells(t.gradebook_files, t.gradebook_rows))
    return drop_empty_columns(cells).select(*CELL_COLUMNS)


def gradebook_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned gradebook cells: the input of every gradebook report."""
    return Context(spark, tables_dir).gb.clean.select("course_id", *CELL_COLUMNS)


def gradebook_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster of each cleaned gradebook."""
    return Context(spark, tables_dir).gb.students.select(
        "course_id", "gradebook_id", "row_no", "student", "section", "final_grade"
    )


def gradebook_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment columns with points, category and display labels."""
    return Context(spark, tables_dir).gb.assignments.select(
        "gradebook_id", "col_ord", "assignment", "points_raw", "points", "category", "label", "short_label"
    )


def assignment_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assignment column's category, derived from its name."""
    return Context(spark, tables_dir).gb.assignments.select("gradebook_id", "col_ord", "assignment", "category")


def assignment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of assignment columns."""
    return Context(spark, tables_dir).gb.assignments.select("gradebook_id", "col_ord", "label", "short_label")


def gradebook_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student cell classified as scored, missing or excused, with its percent."""
    return Context(spark, tables_dir).gb.scores.select(*SCORE_COLUMNS)


def gradebook_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty records of each cleaned gradebook."""
    out = insights.preview(Context(spark, tables_dir).gb, 20)
    return out.select("gradebook_id", "row_no", "col_ord", "header", "raw")


def gradebook_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure checks per gradebook export."""
    t = Context(spark, tables_dir).tables
    return insights.file_audit(t.gradebook_files, t.gradebook_rows)


# ---------------------------------------------------------------- dashboard analytics


def section_filter(spark: SparkSession, tables_dir: str, section: str | None = DEFAULT_SECTION) -> DataFrame:
    """Scores of one section; gradebooks without sections stay whole."""
    return insights.filter_section(Context(spark, tables_dir).gb.scores, section).select(*SCORE_COLUMNS)


def category_filter(
    spark: SparkSession, tables_dir: str, categories: Sequence[str] | None = DEFAULT_CATEGORIES
) -> DataFrame:
    """Assignment columns of the chosen categories, all when none matches."""
    out = insights.filter_categories(Context(spark, tables_dir).gb.assignments, categories)
    return out.select("gradebook_id", "col_ord", "category")


def gradebook_kpis(
    spark: SparkSession,
    tables_dir: str,
    section: str | None = DEFAULT_SECTION,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Headline numbers per gradebook after the section and category filters."""
    return insights.kpis(Context(spark, tables_dir).gb, section, categories)


def assignment_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean percent per assignment, with missing work as zero and skipped."""
    return insights.assignment_means(Context(spark, tables_dir).gb.scores)


def assignment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments per gradebook from weakest to strongest."""
    gb = Context(spark, tables_dir).gb
    ranked = insights.rank_assignments(insights.assignment_means(gb.scores))
    return ranked.join(gb.assignments.select("gradebook_id", "col_ord", "label"), ["gradebook_id", "col_ord"]).select(
        "gradebook_id", "position", "col_ord", "label", "incl_missing", "excl_missing"
    )


def assignment_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of percents for every pair of assignments."""
    gb = Context(spark, tables_dir).gb
    return insights.correlations(gb.completed_work(gb.assignments), gb.assignments)


def status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted, excused or missing per student and assignment."""
    gb = Context(spark, tables_dir).gb
    return insights.status_matrix(gb.scores, gb.assignments)


def student_trajectories(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Chosen students' percents across assignments in column order.

    Without a list of names, each gradebook's first two student records are
    followed.
    """
    gb = Context(spark, tables_dir).gb
    if names is None:
        picked = insights.first_students(gb.students, 2)
    else:
        picked = spark.createDataFrame([(n,) for n in names], "student string")
    return insights.trajectories(gb.scores, gb.students, gb.assignments, picked)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections, categories and student names the dashboard offers."""
    return insights.filter_options(Context(spark, tables_dir).gb)


def category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean percent per assignment category."""
    gb = Context(spark, tables_dir).gb
    out = insights.category_means(gb.scores, gb.assignments)
    return out.select("gradebook_id", "category", "assignments", "cells", "incl_missing", "excl_missing")


def missing_work_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, excused and zero-scored assignments per student."""
    gb = Context(spark, tables_dir).gb
    return insights.missing_by_student(gb.scores, gb.students)


def missing_work_by_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, excused and zero-scored students per assignment."""
    out = insights.missing_by_assignment(Context(spark, tables_dir).gb.scores)
    return out.select("gradebook_id", "col_ord", "students", "missing", "excused", "zeros", "missing_rate")


def section_assignment_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment means for every section of every gradebook."""
    gb = Context(spark, tables_dir).gb
    return insights.section_means(gb.scores, gb.students)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent distribution per assignment in ten-point bins."""
    return insights.score_histogram(Context(spark, tables_dir).gb.scores)


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of percent per assignment."""
    return insights.score_quantiles(Context(spark, tables_dir).gb.scores)


def gradebook_dashboard(
    spark: SparkSession,
    tables_dir: str,
    section: str | None = DEFAULT_SECTION,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Filtered assignment means with ranking and headline numbers."""
    return insights.dashboard_means(Context(spark, tables_dir).gb, section, categories)


# ---------------------------------------------------------------- spreadsheet report


def _values(gb: Gradebooks) -> DataFrame:
    return report.coerce_values(report.fill_blanks(gb))


def _points(gb: Gradebooks, values: DataFrame) -> DataFrame:
    return report.points(values, gb.points_row)


def report_fill_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cells with blank scores filled as zero."""
    out = report.fill_blanks(Context(spark, tables_dir).gb)
    return out.select("gradebook_id", "row_no", "col_ord", "raw", "filled")


def report_coerce_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cells read as numbers where possible, text otherwise."""
    return _values(Context(spark, tables_dir).gb).select("gradebook_id", "row_no", "col_ord", "value", "text")


def report_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per assignment column, read-only totals inferred."""
    gb = Context(spark, tables_dir).gb
    return _points(gb, _values(gb))


def report_averages(spark: SparkSession, tables_dir: str, empty: str = "zero") -> DataFrame:
    """Banded class averages per assignment column."""
    gb = Context(spark, tables_dir).gb
    values = _values(gb)
    return report.averages(values, _points(gb, values), empty, gb.points_row)


def report_fail_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of F grades per gradebook."""
    out = report.fail_rate(Context(spark, tables_dir).gb.graded_students)
    return out.select("gradebook_id", "students", "f_count", "f_rate")


def gradebook_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaned report per export in long form."""
    return report.gradebook_report(Context(spark, tables_dir).gb)


def assignment_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments per performance band and measure."""
    gb = Context(spark, tables_dir).gb
    values = _values(gb)
    return report.band_counts(report.averages(values, _points(gb, values), "zero", gb.points_row))


def section_fail_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail counts and rates per section."""
    st = Context(spark, tables_dir).gb.graded_students.filter(F.col("has_section"))
    return report.fail_rate(st, ("gradebook_id", "section")).select(
        "gradebook_id", "section", "students", "f_count", "f_rate"
    )


# ---------------------------------------------------------------- further gradebook views


def final_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per final grade and their share, per gradebook with a Final Grade column."""
    out = insights.final_grade_distribution(Context(spark, tables_dir).gb.students)
    return out.select("gradebook_id", "final_grade", "students", "share")


def assignment_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment columns each export adds over the course's previous export."""
    ctx = Context(spark, tables_dir)
    return insights.assignment_additions(ctx.gb.assignments, ctx.tables.gradebook_files)


def student_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's current score and grade across the exports of their course."""
    ctx = Context(spark, tables_dir)
    return programs.score_history(programs.standing_candidates(ctx.gb.records))


def assignment_discrimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assignment, how well its scores separate strong from weak students."""
    gb = Context(spark, tables_dir).gb
    return insights.discrimination(gb.completed_work(gb.assignments), gb.assignments)


def gradebook_report_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gradebook report in sheet layout, a row per position."""
    return report.sheets(Context(spark, tables_dir).gb)


def gradebook_cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regrades, new scores, section moves and grade changes between successive exports."""
    gb = Context(spark, tables_dir).gb
    return revisions.cell_changes(gb.records, gb.files)


# ---------------------------------------------------------------- further viewing views


def media_summary_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The media summary with all four times as clock text."""
    return media.display_table(Context(spark, tables_dir).summary)


def media_summary_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The media summary per course and week of export."""
    return media.weekly_summary(Context(spark, tables_dir).views)


def media_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos split over titles that differ only in letter case or spacing."""
    return audience.title_variants(Context(spark, tables_dir).views)


def viewer_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in a course's sequence of videos the viewers stop watching."""
    return audience.viewer_dropoff(Context(spark, tables_dir).views)


def student_engagement_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current student's viewing time beside their score and final grade."""
    ctx = Context(spark, tables_dir)
    standing = programs.latest_standing(programs.standing_candidates(ctx.gb.records))
    return audience.student_outcomes(ctx.views, read_table(spark, tables_dir, "roster"), standing)


def unmatched_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers that can't be matched to a student, with the reason and their watch time."""
    ctx = Context(spark, tables_dir)
    standing = programs.latest_standing(programs.standing_candidates(ctx.gb.records))
    return audience.unmatched_viewers(programs.viewer_engagement(ctx.views), read_table(spark, tables_dir, "roster"), standing)


# ---------------------------------------------------------------- students and choices


def student_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's standing, rank, work and viewing, as a student page needs them."""
    ctx = Context(spark, tables_dir)
    standing = programs.latest_standing(programs.standing_candidates(ctx.gb.records))
    return profiles.student_profiles(ctx.gb, ctx.views, read_table(spark, tables_dir, "roster"), standing)


def course_engagement_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course, how strongly students' viewing time goes with their scores."""
    return profiles.engagement_effect(student_engagement_outcomes(spark, tables_dir))


def dashboard_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's figures for every choice of section and category."""
    return choices.dashboard_choices(Context(spark, tables_dir).gb)


# ---------------------------------------------------------------- trends and deliveries


def video_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, the scores of students who viewed it beside those of students who didn't."""
    ctx = Context(spark, tables_dir)
    standing = programs.latest_standing(programs.standing_candidates(ctx.gb.records))
    return audience.video_outcomes(ctx.views, read_table(spark, tables_dir, "roster"), standing)


def viewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the viewers who began in one week still view in each later week."""
    return audience.viewer_retention(Context(spark, tables_dir).views)


def course_offering_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course code's students, fail rate and share watched, term after term."""
    ctx = Context(spark, tables_dir)
    return programs.offering_trends(ctx.tables.course_terms, ctx.tables.courses, ctx.summary, ctx.gb)


def assignment_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assignment, the mean to expect had every student done it."""
    gb = Context(spark, tables_dir).gb
    return difficulty.assignment_difficulty(gb.completed_work(gb.assignments), gb.assignments)


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files without records, records without a file, and record numbers that never came."""
    t = Tables(spark, tables_dir)
    gradebooks = deliveries.delivery_gaps(t.gradebook_files, t.gradebook_rows, "gradebook", "gradebook_id", "row_no", 0)
    return gradebooks.unionByName(deliveries.delivery_gaps(t.view_log_files, t.view_rows, "viewing", "log_id", "line_no", 1))


def publish_course_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course, which of its two reports can be published, or why not.

    :func:`lectern.plans.jobs.publish_course_reports` writes them.
    """
    ctx = Context(spark, tables_dir)
    t, gb = ctx.tables, programs.latest_exports(ctx.tables)
    audit = insights.file_audit(gb.files, t.gradebook_rows)
    return programs.published_reports(
        t.courses, audit, gb, report.gradebook_report(gb), viewing.header_audit(t.view_log_files), ctx.summary
    )
