"""Course- and term-level rollups across both kinds of export.

Viewing reach per course and viewer, outcomes from each course's latest
gradebook, term summaries and a merged current standing per student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import cell_under, plain_number, strip_ws
from lectern.operators.gradebook import FIRST_STUDENT_ROW, Gradebooks, is_test_student
from lectern.operators.report import fail_rate
from lectern.sources.tables import Tables


def _zero() -> F.Column:
    return F.lit(0).cast("long")


def course_view_totals(courses: DataFrame, audit: DataFrame, folded: DataFrame) -> DataFrame:
    """Files, records, rejects, videos, viewers and watch time per course.

    ``audit`` is the header audit. ``folded`` are the records' sums per viewer and
    title (:func:`lectern.operators.media.viewer_totals`), so the two distinct
    counts run over folded rows, not over every record. Sums per title alone
    (:func:`lectern.operators.media.title_totals`) do for all but the viewers,
    which are then left out. Courses without logs report zeros.
    """
    files = audit.groupBy("course_id").agg(
        F.count_if("valid").alias("valid_files"),
        F.count_if(~F.col("valid")).alias("invalid_files"),
    )
    has_valid = F.col("valid") > 0
    names = {"videos": "media_name", "viewers": "user_name"}
    names = {count: name for count, name in names.items() if name in folded.columns}
    recs = folded.groupBy("course_id").agg(
        F.sum("records").alias("records"),
        F.sum(F.col("records") - F.col("valid")).alias("rejected"),
        *[F.count_distinct(F.when(has_valid, F.col(name))).alias(count) for count, name in names.items()],
        F.sum("total_sum").alias("total_view_time_s"),
    )
    out = courses.select("course_id").join(files, "course_id", "left").join(recs, "course_id", "left")
    return out.select(
        "course_id",
        *[F.coalesce(F.col(c), _zero()).cast("long").alias(c) for c in (
            "valid_files", "invalid_files", "records", "rejected", *names, "total_view_time_s")],
    )


def viewer_engagement(views: DataFrame) -> DataFrame:
    """Per course and viewer: distinct videos, records, watch time and mean view ratio.

    Records fold per (course, viewer, video) first; each video then arrives
    as one row, so counting videos needs no distinct aggregate.
    """
    per_video = (
        views.filter(F.col("valid_times") & F.col("user_name").isNotNull())
        .groupBy("course_id", "user_name", "media_name")
        .agg(
            F.count("*").alias("records"),
            F.sum("total_s").alias("total"),
            F.count("view_ratio").alias("ratio_n"),
            F.sum("view_ratio").alias("ratio_sum"),
        )
    )
    return per_video.groupBy("course_id", "user_name").agg(
        F.count("media_name").alias("videos"),
        F.sum("records").alias("records"),
        F.sum("total").alias("total_view_time_s"),
        (F.sum("ratio_sum") / F.sum("ratio_n")).alias("mean_view_ratio"),
    )


def term_engagement(terms: DataFrame, courses: DataFrame, summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Viewing volume per academic term and the mean of course view percentages."""
    per_course = summary.groupBy("course_id").agg(
        F.count_if(F.col("row_kind") == "media").alias("videos"),
        F.max(F.when(F.col("row_kind") == "grand_total", F.col("avg_view_pct"))).alias("grand_view_pct"),
    )
    c = (
        courses.select("course_id", "term_code")
        .join(per_course, "course_id", "left")
        .join(totals.select("course_id", "records", "total_view_time_s"), "course_id", "left")
    )
    per_term = c.groupBy("term_code").agg(
        F.count_if(F.coalesce(F.col("videos"), _zero()) > 0).alias("courses_with_views"),
        F.sum("videos").alias("videos"),
        F.sum("records").alias("records"),
        F.sum("total_view_time_s").alias("total_view_time_s"),
        F.avg("grand_view_pct").alias("mean_avg_view_pct"),
    )
    out = terms.select("term_code").join(per_term, "term_code", "left")
    return out.select(
        "term_code",
        *[F.coalesce(F.col(k), _zero()).cast("long").alias(k) for k in (
            "courses_with_views", "videos", "records", "total_view_time_s")],
        "mean_avg_view_pct",
    )


def latest_gradebooks(gradebook_files: DataFrame) -> DataFrame:
    """Each course's latest export: greatest exported_at, then gradebook_id."""
    return gradebook_files.groupBy("course_id").agg(
        F.max_by("gradebook_id", F.struct("exported_at", "gradebook_id")).alias("gradebook_id")
    )


def latest_exports(t: Tables) -> Gradebooks:
    """Only the latest gradebook of every course."""
    latest = latest_gradebooks(t.gradebook_files).select("gradebook_id")
    files = t.gradebook_files.join(latest, "gradebook_id", "left_semi")
    return Gradebooks(files, t.gradebook_rows.join(latest, "gradebook_id", "left_semi"))


def term_fail_rates(terms: DataFrame, courses: DataFrame, gb: Gradebooks) -> DataFrame:
    """Fail share per term from each course's latest gradebook, when it has grades."""
    rates = fail_rate(gb.graded_students)
    latest = latest_gradebooks(gb.files).join(rates, "gradebook_id")
    per_term = (
        courses.select("course_id", "term_code")
        .join(latest, "course_id")
        .groupBy("term_code")
        .agg(
            F.count("*").alias("courses"),
            F.sum("students").alias("students"),
            F.sum("f_count").alias("f_count"),
        )
    )
    out = terms.select("term_code").join(per_term, "term_code", "left").select(
        "term_code",
        *[F.coalesce(F.col(k), _zero()).cast("long").alias(k) for k in ("courses", "students", "f_count")],
    )
    return out.withColumn("f_rate", F.when(F.col("students") > 0, F.col("f_count") / F.col("students")))


def offering_trends(terms: DataFrame, courses: DataFrame, summary: DataFrame, gb: Gradebooks) -> DataFrame:
    """Per course code and term: students, fail rate and share watched, beside the offering before.

    Outcomes come from each course's latest gradebook. Terms are in order of their start;
    those without the course are skipped.
    """
    outcomes = latest_gradebooks(gb.files).join(fail_rate(gb.graded_students), "gradebook_id")
    watched = summary.filter(F.col("row_kind") == "grand_total").select("course_id", "avg_view_pct")
    offerings = (
        courses.select("course_id", "course_code", "term_code")
        .join(terms.select("term_code", "starts_at"), "term_code")
        .join(outcomes.select("course_id", "students", "f_count"), "course_id", "left")
        .join(watched, "course_id", "left")
        .groupBy("course_code", "term_code", "starts_at")
        .agg(
            F.count("*").alias("courses"),
            *[F.coalesce(F.sum(c), _zero()).cast("long").alias(c) for c in ("students", "f_count")],
            F.avg("avg_view_pct").alias("mean_avg_view_pct"),
        )
        .withColumn("f_rate", F.when(F.col("students") > 0, F.col("f_count") / F.col("students")))
    )
    order = Window.partitionBy("course_code").orderBy("starts_at", "term_code")
    return offerings.select(
        "course_code", "term_code", "courses", "students", "f_count", "f_rate", "mean_avg_view_pct",
        F.lag("term_code").over(order).alias("previous_term"),
        F.lag("f_rate").over(order).alias("previous_f_rate"),
        F.lag("mean_avg_view_pct").over(order).alias("previous_avg_view_pct"),
    )


def published_reports(courses: DataFrame, gb_audit: DataFrame, gb: Gradebooks, report: DataFrame,
                      log_audit: DataFrame, summary: DataFrame) -> DataFrame:
    """Per course, whether its gradebook and media reports can be published, with their lines or the reason.

    ``gb`` and ``report`` hold only each course's latest gradebook, ``gb_audit`` its file audit.
    """
    lines = report.groupBy("gradebook_id").agg(F.count_distinct("position").alias("gradebook_lines"))
    gradebooks = (
        gb.files.select("course_id", "gradebook_id")
        .join(gb_audit.select("gradebook_id", "usable"), "gradebook_id")
        .join(lines, "gradebook_id", "left")
    )
    logs = log_audit.groupBy("course_id").agg(F.bool_or("valid").alias("any_valid"))
    media_lines = summary.groupBy("course_id").agg(F.count("*").alias("media_lines"))

    def status(no_file: F.Column, fault: F.Column, reason: str, lines: str) -> F.Column:
        return F.when(no_file, "no_file").when(fault, reason).when(F.col(lines).isNull(), "empty").otherwise("written")

    def written(name: str) -> F.Column:
        return F.when(F.col(f"{name}_status") == "written", F.col(f"{name}_lines")).otherwise(_zero()).alias(f"{name}_lines")

    found = courses.select("course_id").join(gradebooks, "course_id", "left").join(logs, "course_id", "left").join(
        media_lines, "course_id", "left"
    )
    return found.withColumns({
        "gradebook_status": status(F.col("gradebook_id").isNull(), ~F.col("usable"), "unusable", "gradebook_lines"),
        "media_status": status(F.col("any_valid").isNull(), ~F.col("any_valid"), "missing_columns", "media_lines"),
    }).select("course_id", "gradebook_id", "gradebook_status", written("gradebook"), "media_status", written("media"))


def engagement_scorecard(courses: DataFrame, totals: DataFrame, summary: DataFrame, gb: Gradebooks) -> DataFrame:
    """One line per course: viewing reach beside outcomes of its latest gradebook.

    No viewer is matched to a student; the two sides only share the course.
    """
    grand = summary.filter(F.col("row_kind") == "grand_total").select(
        "course_id", F.col("avg_view_pct").alias("mean_avg_view_pct")
    )
    latest = latest_gradebooks(gb.files)
    roster = gb.students.groupBy("gradebook_id").agg(F.count("*").alias("n"))
    rates = fail_rate(gb.graded_students).select("gradebook_id", "f_rate")
    outcome = (
        latest.join(roster, "gradebook_id", "left")
        .join(rates, "gradebook_id", "left")
        .select("course_id", F.coalesce(F.col("n"), _zero()).alias("students"), "f_rate")
    )
    out = (
        courses.select("course_id")
        .join(totals.select("course_id", "videos", "viewers", "total_view_time_s"), "course_id", "left")
        .join(grand, "course_id", "left")
        .join(outcome, "course_id", "left")
    )
    return out.select(
        "course_id",
        *[F.coalesce(F.col(k), _zero()).cast("long").alias(k) for k in ("videos", "viewers", "total_view_time_s")],
        "mean_avg_view_pct",
        F.col("students").cast("long"),
        F.col("f_rate").cast("double"),
    )


def identified_students(records: DataFrame, first_student_row: int = FIRST_STUDENT_ROW) -> DataFrame:
    """Student records carrying an ID, which is added as ``student_id``.

    ``records`` are distinct gradebook records joined to their files.
    """
    return (
        records.filter((F.col("row_no") >= first_student_row) & ~is_test_student("first_cell"))
        .withColumn("student_id", strip_ws(cell_under("fields", "header", "ID")))
        .filter(F.col("student_id").isNotNull() & (F.col("student_id") != ""))
    )


def standing_candidates(records: DataFrame, first_student_row: int = FIRST_STUDENT_ROW) -> DataFrame:
    """Identified student records with the fields the standing keeps."""
    return identified_students(records, first_student_row).select(
        "course_id", "student_id",
        F.col("first_cell").alias("student"),
        "section",
        plain_number(cell_under("fields", "header", "Current Score")).alias("current_score"),
        "final_grade", "gradebook_id", "exported_at", "row_no",
    )


def latest_standing(candidates: DataFrame) -> DataFrame:
    """One current record per (course_id, student_id), the newest export winning.

    The winner maximises (exported_at, gradebook_id, -row_no), an order that
    does not depend on arrival, so merging batches in any order, or merging
    the same batch twice, gives the same table.
    """
    order = F.struct("exported_at", "gradebook_id", (-F.col("row_no")).alias("neg_row"))
    payload = F.struct("student", "section", "current_score", "final_grade", "gradebook_id", "exported_at", "row_no")
    return (
        candidates.groupBy("course_id", "student_id")
        .agg(F.max_by(payload, order).alias("w"))
        .select(
            "course_id", "student_id", "w.student", "w.section", "w.current_score",
            "w.final_grade", "w.gradebook_id", "w.exported_at", "w.row_no",
        )
    )


def score_history(candidates: DataFrame) -> DataFrame:
    """Each student's current score and grade in every export of the course.

    One row per (course_id, student_id, gradebook_id); within an export the
    record with the smallest row_no counts. ``export_seq`` numbers the exports
    holding the student by (exported_at, gradebook_id) and ``score_change``
    is the difference from the previous one (NULL for the first or when
    either score is missing). The window per student spans only that
    student's exports.
    """
    payload = F.struct("student", "section", "current_score", "final_grade")
    per_export = candidates.groupBy("course_id", "student_id", "gradebook_id", "exported_at").agg(
        F.min_by(payload, "row_no").alias("p")
    )
    order = Window.partitionBy("course_id", "student_id").orderBy("exported_at", "gradebook_id")
    return per_export.select(
        "course_id", "student_id", "gradebook_id", "exported_at",
        F.row_number().over(order).cast("int").alias("export_seq"),
        "p.student", "p.current_score", "p.final_grade",
        (F.col("p.current_score") - F.lag("p.current_score").over(order)).alias("score_change"),
    )
