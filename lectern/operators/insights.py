"""Dashboard analytics over cleaned gradebooks.

Filters (section, categories), headline numbers, assignment means and their
ranking, correlations, missing-work views and distributions. Inputs are the
tables of :class:`lectern.operators.gradebook.Gradebooks`; every result is
keyed by ``gradebook_id`` so many courses are analysed in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.gradebook import POINTS_ROW, Gradebooks, is_test_student
from lectern.functions.text import blank_to_null, strip_ws

# The section choice meaning "no filter".
ALL_SECTIONS = "All"


def section_matches(section: str | None) -> Column:
    """Row predicate of the section picker over rows carrying section columns.

    No choice (or ``All``) keeps everything; gradebooks without a Section
    column are never filtered; otherwise the section must equal the choice.
    """
    if section is None or section == ALL_SECTIONS:
        return F.lit(True)
    return ~F.col("has_section") | F.coalesce(F.col("section") == F.lit(section), F.lit(False))


def filter_section(scores: DataFrame, section: str | None) -> DataFrame:
    return scores.filter(section_matches(section))


def filter_categories(assignments: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Assignment columns in the chosen categories, per gradebook.

    An empty choice, or one matching none of a gradebook's columns, keeps all
    of that gradebook's columns.
    """
    if not categories:
        return assignments
    hit = F.coalesce(F.col("category").isin(list(categories)), F.lit(False))
    any_hit = F.max(hit.cast("int")).over(Window.partitionBy("gradebook_id"))
    return assignments.withColumn("_any_hit", any_hit).filter(hit | (F.col("_any_hit") == 0)).drop("_any_hit")


def kpis(gb: Gradebooks, section: str | None, categories: Sequence[str] | None) -> DataFrame:
    """Students, assignments, distinct final grades and exact ``F`` count per gradebook.

    Counted after the section and category filters. A blank final grade
    counts as one distinct value. Grade figures are NULL without a Final
    Grade column.
    """
    kept = section_matches(section)
    # Fold the roster per (gradebook, final grade) first: a NULL grade forms
    # its own group, so distinct grades is a count of groups with students.
    per_grade = gb.students.groupBy("gradebook_id", "final_grade").agg(
        F.bool_or("has_final_grade").alias("has_final_grade"),
        F.count_if(kept).alias("kept"),
    )
    per_gb = per_grade.groupBy("gradebook_id").agg(
        F.bool_or("has_final_grade").alias("has_final_grade"),
        F.sum("kept").alias("students"),
        F.count_if(F.col("kept") > 0).alias("distinct_grades"),
        F.sum(F.when(F.col("final_grade") == F.lit("F"), F.col("kept")).otherwise(F.lit(0))).alias("f_exact"),
    )
    n_assign = filter_categories(gb.assignments, categories).groupBy("gradebook_id").agg(
        F.count("*").alias("assignments")
    )
    return per_gb.join(n_assign, "gradebook_id", "left").select(
        "gradebook_id",
        F.col("students").cast("long"),
        F.coalesce(F.col("assignments"), F.lit(0)).cast("long").alias("assignments"),
        F.when(F.col("has_final_grade"), F.col("distinct_grades")).cast("long").alias("distinct_grades"),
        F.when(F.col("has_final_grade"), F.col("f_exact")).cast("long").alias("f_exact"),
    )


def assignment_means(scores: DataFrame) -> DataFrame:
    """Mean percent per assignment, missing work as 0 and missing work skipped."""
    return scores.groupBy("gradebook_id", "col_ord").agg(
        F.avg(F.coalesce(F.col("pct"), F.lit(0.0))).alias("incl_missing"),
        F.avg("pct").alias("excl_missing"),
    )


def rank_assignments(means: DataFrame) -> DataFrame:
    """Adds ``position``: weakest first by including-missing mean, ties by column."""
    w = Window.partitionBy("gradebook_id").orderBy(F.col("incl_missing").asc_nulls_first(), F.col("col_ord"))
    return means.withColumn("position", F.row_number().over(w).cast("int"))


def pearson(x: str, y: str) -> Column:
    """Aggregate: the correlation of two columns, NULL below two rows or with a constant side."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        (F.count("*") >= 2) & varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def correlations(work: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pearson correlation between every ordered pair of assignment columns.

    ``work`` holds each record's completed percentages (:meth:`Gradebooks.completed_work`).
    They are paired within the record (one triangle, bounded by the file's width), and
    every task folds its pairs into one matrix of sums per gradebook before these are
    merged and mirrored. Every pair of a gradebook with two or
    more columns appears, with n = 0 and NULL r when no student completed
    both; r is NULL for fewer than two pairs or a constant side. A column
    only counts as an assignment when a student scored in it, so every such
    gradebook has a student record.
    """

    def with_later(first: Column, i: Column) -> Column:
        return F.transform(
            F.slice("marks", i + 1, F.size("marks")),
            lambda other: F.struct(
                first["col_ord"].alias("col_a"), other["col_ord"].alias("col_b"),
                first["pct"].alias("x"), other["pct"].alias("y"),
            ),
        )

    pairs = work.select("gradebook_id", F.inline(F.flatten(F.transform("marks", with_later))))
    stats = pairs.groupBy("gradebook_id", "col_a", "col_b").agg(F.count("*").alias("n"), pearson("x", "y").alias("r"))
    # least/greatest skip NULLs, so clamp only values that exist.
    r = F.when(F.col("r").isNull(), F.lit(None).cast("double")).when(
        F.col("col_a") == F.col("col_b"), F.lit(1.0)
    ).otherwise(F.least(F.greatest(F.col("r"), F.lit(-1.0)), F.lit(1.0)))
    stats = stats.withColumn("r", r)
    forward = F.struct(F.col("col_a").alias("a"), F.col("col_b").alias("b"))
    backward = F.struct(F.col("col_b").alias("a"), F.col("col_a").alias("b"))
    both_ways = F.explode(
        F.when(F.col("col_a") < F.col("col_b"), F.array(forward, backward)).otherwise(F.array(forward))
    )
    all_stats = stats.select("gradebook_id", "n", "r", both_ways.alias("p")).select(
        "gradebook_id", F.col("p.a").alias("col_a"), F.col("p.b").alias("col_b"), "n", "r"
    )
    # The grid of all column pairs comes from each gradebook's column list
    # (bounded by its header), not from a self-join of the column table.
    per_book = assignments.groupBy("gradebook_id").agg(F.collect_list("col_ord").alias("cols")).filter(
        F.size("cols") >= 2
    )
    grid = per_book.select("gradebook_id", F.explode("cols").alias("col_a"), "cols").select(
        "gradebook_id", "col_a", F.explode("cols").alias("col_b")
    )
    return grid.join(all_stats, ["gradebook_id", "col_a", "col_b"], "left").select(
        "gradebook_id", "col_a", "col_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("r").cast("double"),
    )


def discrimination(work: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per assignment, the correlation of its percentages with the same students' other work.

    Only completed work counts (:meth:`Gradebooks.completed_work`). A student's other work
    is the plain mean over their other completed columns.
    """
    total = F.aggregate("marks", F.lit(0.0), lambda sum_, m: sum_ + m["pct"])
    others = F.transform(
        "marks",
        lambda m: F.struct(
            m["col_ord"].alias("col_ord"), m["pct"].alias("x"),
            F.round((F.col("total") - m["pct"]) / (F.size("marks") - 1), 9).alias("y"),
        ),
    )
    pairs = work.filter(F.size("marks") > 1).withColumn("total", total).select("gradebook_id", F.inline(others))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    stats = (
        pairs.groupBy("gradebook_id", "col_ord")
        .agg(F.count("*").alias("n"), pearson("x", "y").alias("r"))
        .withColumn("r", F.when(F.col("r").isNotNull(), r))
    )
    return assignments.select("gradebook_id", "col_ord").join(stats, ["gradebook_id", "col_ord"], "left").na.fill(0, ["n"])


def status_matrix(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    """1 for missing work, 0.5 for excused, 0 for submitted (a zero is submitted)."""
    status = (
        F.when(F.col("excused"), F.lit(0.5)).when(F.col("missing"), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return scores.join(assignments.select("gradebook_id", "col_ord", "label"), ["gradebook_id", "col_ord"]).select(
        "gradebook_id", "row_no", F.col("first_cell").alias("student"), "col_ord", "label",
        status.alias("status"),
    )


def trajectories(scores: DataFrame, students: DataFrame, assignments: DataFrame, names: DataFrame) -> DataFrame:
    """Each chosen student's percentages in column order, gaps kept as NULL.

    ``names`` has a ``student`` column. Per gradebook and name the record with
    that exact first cell and the smallest row_no is used.
    """
    picks = (
        students.join(names.select("student").distinct(), "student", "left_semi")
        .groupBy("gradebook_id", "student")
        .agg(F.min("row_no").alias("row_no"))
    )
    return (
        scores.select("gradebook_id", "row_no", "col_ord", "pct")
        .join(picks, ["gradebook_id", "row_no"])
        .join(assignments.select("gradebook_id", "col_ord", "label"), ["gradebook_id", "col_ord"])
        .select("gradebook_id", "student", "row_no", "col_ord", "label", "pct")
    )


def first_students(students: DataFrame, per_gradebook: int = 2) -> DataFrame:
    """Names of each gradebook's first student records, a handy default pick."""
    w = Window.partitionBy("gradebook_id").orderBy("row_no")
    return (
        students.withColumn("_rank", F.row_number().over(w))
        .filter((F.col("_rank") <= per_gradebook) & F.col("student").isNotNull())
        .select("student")
        .distinct()
    )


def preview(gb: Gradebooks, n: int = 20) -> DataFrame:
    """Cleaned cells of each gradebook's first n records, metadata included.

    The rank filter is applied per task before the shuffle, so only n
    records per gradebook travel.
    """
    w = Window.partitionBy("gradebook_id").orderBy("row_no")
    first = (
        gb.live_records.select("gradebook_id", "row_no")
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .select("gradebook_id", "row_no")
    )
    return gb.clean.join(first, ["gradebook_id", "row_no"], "left_semi")


def filter_options(gb: Gradebooks) -> DataFrame:
    """The dashboard's choices per gradebook: sections, categories and students."""
    by_value = Window.partitionBy("gradebook_id").orderBy("value")
    sections = (
        gb.students.filter(F.col("section").isNotNull() & (F.col("section") != ""))
        .select("gradebook_id", F.col("section").alias("value"))
        .distinct()
        .withColumn("position", F.row_number().over(by_value))
        .withColumn("facet", F.lit("section"))
    )
    categories = (
        gb.assignments.select("gradebook_id", F.col("category").alias("value"))
        .distinct()
        .withColumn("position", F.row_number().over(by_value))
        .withColumn("facet", F.lit("category"))
    )
    names = (
        gb.students.filter(F.col("student").isNotNull())
        .withColumn("position", F.row_number().over(Window.partitionBy("gradebook_id").orderBy("row_no")))
        .select("gradebook_id", F.col("student").alias("value"), "position")
        .withColumn("facet", F.lit("student"))
    )
    cols = ["gradebook_id", "facet", F.col("position").cast("int"), "value"]
    return sections.select(*cols).unionByName(categories.select(*cols)).unionByName(names.select(*cols))


def category_means(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    """Mean percent per category, over every student cell of its columns."""
    return (
        scores.join(assignments.select("gradebook_id", "col_ord", "category"), ["gradebook_id", "col_ord"])
        .groupBy("gradebook_id", "category")
        .agg(
            F.count_distinct("col_ord").alias("assignments"),
            F.count("*").alias("cells"),
            F.avg(F.coalesce(F.col("pct"), F.lit(0.0))).alias("incl_missing"),
            F.avg("pct").alias("excl_missing"),
        )
    )


def _work_counts() -> list[Column]:
    return [
        F.count_if(F.col("missing") & ~F.col("excused")).alias("missing"),
        F.count_if(F.col("excused")).alias("excused"),
        F.count_if(F.col("score") == 0).alias("zeros"),
    ]


def missing_by_student(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Per student record: assignment columns, missing, excused and zero scores."""
    per = scores.groupBy("gradebook_id", "row_no").agg(F.count("*").alias("assignments"), *_work_counts())
    out = students.select("gradebook_id", "row_no", "student").join(per, ["gradebook_id", "row_no"], "left")
    return out.select(
        "gradebook_id", "row_no", "student",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("assignments", "missing", "excused", "zeros")],
    )


def missing_by_assignment(scores: DataFrame) -> DataFrame:
    """Per assignment: student records, missing, excused, zeros and the missing rate."""
    per = scores.groupBy("gradebook_id", "col_ord").agg(F.count("*").alias("students"), *_work_counts())
    return per.withColumn("missing_rate", (F.col("missing") + F.col("excused")) / F.col("students"))


def section_means(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Assignment means for every section of every gradebook with a Section column."""
    counts = (
        students.filter(F.col("has_section") & F.col("section").isNotNull())
        .groupBy("gradebook_id", "section")
        .agg(F.count("*").alias("students"))
    )
    means = (
        scores.filter(F.col("has_section") & F.col("section").isNotNull())
        .groupBy("gradebook_id", "section", "col_ord")
        .agg(
            F.avg(F.coalesce(F.col("pct"), F.lit(0.0))).alias("incl_missing"),
            F.avg("pct").alias("excl_missing"),
        )
    )
    return means.join(counts, ["gradebook_id", "section"]).select(
        "gradebook_id", "section", "col_ord", "students", "incl_missing", "excl_missing"
    )


def score_histogram(scores: DataFrame) -> DataFrame:
    """Cells per ten-point bin of percent; below 0 joins bin 0, 100 and up bin 10."""
    pct = F.col("pct")
    bucket = F.when(pct < 0, F.lit(0)).when(pct >= 100, F.lit(10)).otherwise(F.floor(pct / 10)).cast("int")
    return (
        scores.filter(pct.isNotNull())
        .groupBy("gradebook_id", "col_ord", bucket.alias("bucket"))
        .agg(F.count("*").alias("cells"))
    )


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of percent per assignment from mergeable sketches."""
    q = F.percentile_approx("pct", [0.25, 0.5, 0.75], accuracy)
    return (
        scores.filter(F.col("pct").isNotNull())
        .groupBy("gradebook_id", "col_ord")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "gradebook_id", "col_ord", "n",
            F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        )
    )


def file_audit(gradebook_files: DataFrame, gradebook_rows: DataFrame, points_row: int = POINTS_ROW) -> DataFrame:
    """Structure checks per gradebook export, before any cleaning.

    Counts records, re-deliveries, truncated and test-student records and
    names repeated among the other students, and checks the points row and
    role columns. A file is usable with a points row and a real student.
    """
    first = F.get(F.col("fields"), F.lit(0))
    per_record = gradebook_rows.groupBy("gradebook_id", "row_no").agg(
        F.count("*").alias("copies"),
        F.min(F.size("fields")).alias("n_fields"),
        F.any_value(first).alias("first_raw"),
    )
    files = gradebook_files.select(
        "gradebook_id", "course_id", F.size("header").alias("n_header"),
        (F.array_position("header", "Final Grade") > 0).alias("has_final_grade"),
        (F.array_position("header", "Section") > 0).alias("has_section"),
    )
    rec = per_record.join(files.select("gradebook_id", "n_header"), "gradebook_id").withColumn(
        "first_cell", blank_to_null("first_raw")
    )
    student = F.col("row_no") > points_row
    test = student & is_test_student("first_cell")
    per_file = rec.groupBy("gradebook_id").agg(
        F.count("*").alias("records"),
        (F.sum("copies") - F.count("*")).alias("redelivered"),
        F.count_if(F.col("n_fields") < F.col("n_header")).alias("truncated"),
        F.count_if(student).alias("student_records"),
        F.count_if(test).alias("test_students"),
        F.bool_or((F.col("row_no") == points_row) & F.coalesce(strip_ws("first_cell") == "Points Possible", F.lit(False)))
        .alias("points_row_ok"),
    )
    repeated = (
        rec.filter(student & ~is_test_student("first_cell") & F.col("first_cell").isNotNull())
        .groupBy("gradebook_id", "first_cell")
        .agg(F.count("*").alias("k"))
        .filter(F.col("k") >= 2)
        .groupBy("gradebook_id")
        .agg(F.count("*").alias("repeated_names"))
    )
    out = files.join(per_file, "gradebook_id", "left").join(repeated, "gradebook_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "gradebook_id", "course_id",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in (
            "records", "redelivered", "truncated", "student_records", "test_students", "repeated_names")],
        F.coalesce(F.col("points_row_ok"), F.lit(False)).alias("points_row_ok"),
        "has_final_grade", "has_section",
    ).withColumn(
        "usable", F.col("points_row_ok") & (F.col("student_records") > F.col("test_students"))
    )


def dashboard_means(gb: Gradebooks, section: str | None, categories: Sequence[str] | None) -> DataFrame:
    """Filtered assignment means with ranking and headline numbers.

    Cleaning, points and percents come from the whole gradebook; the means
    cover the columns kept by the category filter over the students kept by
    the section filter (NULL when none is kept).
    """
    # Assignment columns exist only where a student scored, so every kept
    # column's gradebook has a student record.
    cols = filter_categories(gb.assignments, categories).select("gradebook_id", "col_ord")
    means = assignment_means(filter_section(gb.scores, section))
    ranked = rank_assignments(cols.join(means, ["gradebook_id", "col_ord"], "left"))
    k = kpis(gb, section, categories).select("gradebook_id", "students", "f_exact")
    return ranked.join(k, "gradebook_id").select(
        "gradebook_id", "col_ord", "position", "incl_missing", "excl_missing", "students", "f_exact"
    )


def final_grade_distribution(students: DataFrame) -> DataFrame:
    """Students per final grade (exact text, blank as NULL) and their share, per gradebook."""
    per = students.filter(F.col("has_final_grade")).groupBy("gradebook_id", "final_grade").agg(
        F.count("*").alias("students")
    )
    return per.withColumn(
        "share", F.col("students") / F.sum("students").over(Window.partitionBy("gradebook_id"))
    )


def assignment_additions(assignments: DataFrame, gradebook_files: DataFrame) -> DataFrame:
    """Assignment columns each export has that the course's previous export lacked.

    Exports of a course are ordered by exported_at, then gradebook_id; names
    are compared exactly. The first export of a course adds all its columns.
    One row per added column with its position in the new export.
    """
    names = assignments.groupBy("gradebook_id").agg(F.collect_set("assignment").alias("names"))
    exports = gradebook_files.select("gradebook_id", "course_id", "exported_at").join(names, "gradebook_id", "left")
    order = Window.partitionBy("course_id").orderBy("exported_at", "gradebook_id")
    with_prev = exports.select(
        "course_id", "gradebook_id", "exported_at",
        F.lag("gradebook_id").over(order).alias("previous_gradebook_id"),
        F.coalesce(F.lag("names").over(order), F.array().cast("array<string>")).alias("previous_names"),
    )
    return (
        assignments.select("gradebook_id", "col_ord", "assignment")
        .join(with_prev, "gradebook_id")
        .filter(~F.array_contains("previous_names", F.col("assignment")))
        .select("course_id", "gradebook_id", "previous_gradebook_id", "exported_at", "col_ord", "assignment")
    )
