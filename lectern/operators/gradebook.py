"""Gradebook ingestion and cleaning.

A gradebook export is wide: a row per student, a column per assignment, and
two metadata records on top (record 0 holds posting flags, record 1 the
points possible). Every file has its own header, so the cells are turned into
one long table keyed by (gradebook_id, row_no, col_ord). Cleaning then drops
test students, identity columns and columns nobody scored in, in that order.

Record-level facts (roster, sections, final grades) are read straight from
the wide records by header position; only the per-cell work explodes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.naming import assignment_category, assignment_label, short_label
from lectern.functions.text import cell, cell_under, plain_number, strip_ws

# Text marking the platform's test-student record in the first column.
TEST_STUDENT_TEXT = "Student, Test"

# Identity and redundant grade columns removed before analysis.
IDENTITY_COLUMNS = [
    "Student",
    "ID",
    "SIS User ID",
    "SIS Login ID",
    "Current Grade",
    "Unposted Current Grade",
    "Unposted Final Grade",
]

# Role columns: kept by cleaning and never treated as assignments.
SECTION_COLUMN = "Section"
FINAL_GRADE_COLUMN = "Final Grade"
ROLE_COLUMNS = [SECTION_COLUMN, FINAL_GRADE_COLUMN]

# Records of a gradebook that are numbered by one task.
RECORD_BLOCK = 1 << 16

# Record numbers after the header, by default: 0 metadata, 1 points
# possible, 2 and up students.
POINTS_ROW = 1
FIRST_STUDENT_ROW = 2


def is_test_student(first_cell: Column | str) -> Column:
    """True when the first cell contains the test-student text (NULL is kept)."""
    c = F.col(first_cell) if isinstance(first_cell, str) else first_cell
    return F.coalesce(c.contains(TEST_STUDENT_TEXT), F.lit(False))


def is_role_column(header: Column | str) -> Column:
    c = F.col(header) if isinstance(header, str) else header
    return F.coalesce(c.isin(ROLE_COLUMNS), F.lit(False))


def gradebook_records(gradebook_files: DataFrame, gradebook_rows: DataFrame,
                      blank_tokens: list[str] | None = None) -> DataFrame:
    """Distinct records joined to their file: one row per (gradebook_id, row_no).

    Re-delivered copies are identical, so any one is kept. Records without a
    file are left out.
    """
    # Copies are identical, so distinct (a hash aggregate keyed by the whole
    # record) removes them without sorting; partitioning on the record key
    # groups the copies and spreads a large file over many tasks.
    rows = gradebook_rows.select("gradebook_id", "row_no", "fields").repartition("gradebook_id", "row_no").distinct()
    files = gradebook_files.select(
        "gradebook_id", "course_id", "exported_at", "header",
        (F.array_position("header", SECTION_COLUMN) > 0).alias("has_section"),
        (F.array_position("header", FINAL_GRADE_COLUMN) > 0).alias("has_final_grade"),
    )
    return rows.join(files, "gradebook_id").select(
        "*",
        cell("fields", 0, blank_tokens).alias("first_cell"),
        cell_under("fields", "header", SECTION_COLUMN, blank_tokens).alias("section"),
        cell_under("fields", "header", FINAL_GRADE_COLUMN, blank_tokens).alias("final_grade"),
    )


def explode_cells(records: DataFrame, blank_tokens: list[str] | None = None, carried: Sequence[str] = ()) -> DataFrame:
    """One row per record and header position, with the blank-normalised cell.

    The record's section and its gradebook's role flags ride along, so later
    filters by section need no join back to the roster; so do the ``carried`` columns.
    """
    # Pair each header entry with its cell before exploding, so a generated
    # row carries one cell rather than a copy of the whole record.
    pairs = F.transform(
        "header", lambda h, i: F.struct(h.alias("header"), cell("fields", i, blank_tokens).alias("raw"))
    )
    return records.select(
        "course_id", "gradebook_id", "exported_at", "row_no", "first_cell", "section", "has_section", *carried,
        F.posexplode(pairs).alias("col_ord", "cell"),
    ).select(
        "course_id", "gradebook_id", "exported_at", "row_no",
        F.col("col_ord").cast("int"), F.col("cell.header").alias("header"), F.col("cell.raw").alias("raw"),
        "first_cell", "section", "has_section", *carried,
    )


def ingest_cells(gradebook_files: DataFrame, gradebook_rows: DataFrame,
                 blank_tokens: list[str] | None = None) -> DataFrame:
    """The long cell table of every export (before cleaning)."""
    return explode_cells(gradebook_records(gradebook_files, gradebook_rows, blank_tokens), blank_tokens)


def drop_test_students(cells: DataFrame) -> DataFrame:
    return cells.filter(~is_test_student("first_cell"))


def drop_identity_columns(cells: DataFrame) -> DataFrame:
    return cells.filter(~F.coalesce(F.col("header").isin(IDENTITY_COLUMNS), F.lit(False)))


def column_profile(cells: DataFrame, points_row: int = POINTS_ROW) -> DataFrame:
    """Per (gradebook_id, col_ord): header, points text, and whether it stays.

    A column stays when some student record (after the points row) holds a
    non-zero plain number in it, or when it is a role column. One
    partial-then-final aggregate.
    """
    nonzero = (F.col("row_no") > points_row) & (F.coalesce(plain_number("raw"), F.lit(0.0)) != 0)
    return (
        cells.groupBy("gradebook_id", "col_ord")
        .agg(
            F.any_value("header").alias("header"),
            F.max(F.when(F.col("row_no") == points_row, F.col("raw"))).alias("points_raw"),
            F.bool_or(nonzero).alias("has_score"),
        )
        .withColumn("kept", F.col("has_score") | is_role_column("header"))
    )


def drop_empty_columns(cells: DataFrame, points_row: int = POINTS_ROW) -> DataFrame:
    """Removes columns in which no student holds a non-zero plain number."""
    kept = column_profile(cells, points_row).filter("kept").select("gradebook_id", "col_ord")
    return cells.join(kept, ["gradebook_id", "col_ord"], "left_semi")


def number_records(records: DataFrame, points_row: int = POINTS_ROW, block: int = RECORD_BLOCK) -> DataFrame:
    """Adds each record's ``place`` in its gradebook, from 1, with the gradebook's ``students`` and ``has_points_row``.

    Records are ranked within blocks of neighbouring numbers, and the counts of the
    blocks before are added, so a gradebook of any length is numbered by many tasks.
    """
    marked = records.withColumn("_block", F.floor(F.col("row_no") / block))
    counts = marked.groupBy("gradebook_id", "_block").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("row_no") > points_row).alias("students"),
        F.bool_or(F.col("row_no") == points_row).alias("has_points_row"),
    )
    book = Window.partitionBy("gradebook_id")
    earlier = book.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "gradebook_id", "_block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("students").over(book).alias("students"),
        F.bool_or("has_points_row").over(book).alias("has_points_row"),
    )
    in_block = F.row_number().over(Window.partitionBy("gradebook_id", "_block").orderBy("row_no"))
    return (
        marked.withColumn("_rank", in_block)
        .join(offsets, ["gradebook_id", "_block"])
        .withColumn("place", F.col("_before") + F.col("_rank"))
        .drop("_block", "_rank", "_before")
    )


def score_of(raw: Column | str) -> Column:
    """A cell's score; ``85%`` reads as 85, anything but a plain number is NULL."""
    return plain_number(F.regexp_replace(strip_ws(raw), "%", ""))


def clean_cells(cells: DataFrame) -> DataFrame:
    """Test students, then identity columns, then empty columns removed."""
    return drop_empty_columns(drop_identity_columns(drop_test_students(cells)))


class Gradebooks:
    """The cleaned gradebooks and the tables derived from them.

    Built lazily from the two raw tables; each property is a DataFrame plan.
    """

    def __init__(
        self,
        gradebook_files: DataFrame,
        gradebook_rows: DataFrame,
        materialize: bool = False,
        points_row: int = POINTS_ROW,
        blank_tokens: list[str] | None = None,
    ):
        """``points_row`` is the record holding points possible (1 when a
        metadata record comes first, 0 for exports without one); students
        follow it. ``materialize=True`` writes the three shared bases
        (records, filtered cells, column profile) once to the checkpoint
        folder, so reports that combine many derived tables read them instead
        of recomputing the cleaning for every branch; it also cuts their
        lineage. ``blank_tokens`` replaces the default list of texts read as
        blank cells.
        """
        self.points_row = points_row
        self.first_student_row = points_row + 1
        self.blank_tokens = blank_tokens
        self.files = gradebook_files
        self.rows = gradebook_rows
        self.records = gradebook_records(gradebook_files, gradebook_rows, blank_tokens)
        if materialize:
            self.records = self.records.checkpoint()
        self.cells = explode_cells(self.records, blank_tokens)
        self.filtered_cells = drop_identity_columns(drop_test_students(self.cells))
        if materialize:
            self.filtered_cells = self.filtered_cells.checkpoint()
        self.profile = column_profile(self.filtered_cells, points_row)
        if materialize:
            self.profile = self.profile.checkpoint()
        kept = self.profile.filter("kept").select("gradebook_id", "col_ord")
        self.clean = self.filtered_cells.join(kept, ["gradebook_id", "col_ord"], "left_semi")

    @property
    def live_records(self) -> DataFrame:
        """Records of the cleaned gradebooks, metadata records included.

        A record survives cleaning when it is not a test student and its
        gradebook keeps at least one column.
        """
        live = self.profile.filter("kept").select("gradebook_id").distinct()
        return self.records.filter(~is_test_student("first_cell")).join(live, "gradebook_id", "left_semi")

    @property
    def students(self) -> DataFrame:
        """One row per student record of a cleaned gradebook.

        Section and final grade come from the first header entry of that name,
        NULL when the column is absent or the cell blank.
        """
        return self._roster(self.live_records)

    @property
    def graded_students(self) -> DataFrame:
        """The students of gradebooks with a Final Grade column.

        Cleaning always keeps that column, so no cell has to be read to know that the
        gradebook stays.
        """
        return self._roster(self.records.filter(F.col("has_final_grade") & ~is_test_student("first_cell")))

    def _roster(self, records: DataFrame) -> DataFrame:
        return records.filter(F.col("row_no") >= self.first_student_row).select(
            "course_id", "gradebook_id", "exported_at", "row_no",
            F.col("first_cell").alias("student"),
            "section", "final_grade", "has_section", "has_final_grade",
        )

    def completed_work(self, assignments: DataFrame) -> DataFrame:
        """One row per student record: ``marks``, its non-zero percentages of these columns in order.

        Taken from the whole records by header position, so no cells are exploded or
        gathered again.
        """
        columns = assignments.groupBy("gradebook_id").agg(
            F.array_sort(F.collect_list(F.struct("col_ord", "points"))).alias("columns")
        )

        def mark(column: Column) -> Column:
            score = score_of(cell("fields", column["col_ord"], self.blank_tokens))
            return F.struct(column["col_ord"].alias("col_ord"), (score / column["points"] * 100.0).alias("pct"))

        students = self.records.filter((F.col("row_no") >= self.first_student_row) & ~is_test_student("first_cell"))
        return students.join(columns, "gradebook_id").select(
            "gradebook_id", "row_no", "section", "has_section",
            F.filter(F.transform("columns", mark), lambda m: F.coalesce(m["pct"] != 0, F.lit(False))).alias("marks"),
        )

    @property
    def assignments(self) -> DataFrame:
        """Assignment columns of cleaned gradebooks with points, category and labels.

        Totals such as ``Current Score`` count as assignments. Points are the
        plain number of the points cell, NULL when not plain or zero.
        """
        points = plain_number("points_raw")
        label = assignment_label("assignment")
        return (
            self.profile.filter(F.col("has_score") & ~is_role_column("header"))
            .select(
                "gradebook_id", "col_ord", F.col("header").alias("assignment"), "points_raw",
                F.when(points != 0, points).alias("points"),
            )
            .withColumn("category", assignment_category("assignment"))
            .withColumn("label", label)
            .withColumn("short_label", short_label("label"))
        )

    @property
    def scores(self) -> DataFrame:
        """Every student cell of every assignment: score, percent, missing, excused.

        ``85%`` reads as 85; ``EX`` and ``Excused`` in any case are excused;
        anything that is not a plain number is missing, excused cells too.
        """
        t = strip_ws("raw")
        # Assignment columns are a subset of the kept ones, so joining them to the
        # filtered cells also applies the empty-column rule.
        student_cells = self.filtered_cells.filter(F.col("row_no") >= self.first_student_row)
        assignments = self.assignments.select("gradebook_id", "col_ord", "points")
        return (
            student_cells.join(assignments, ["gradebook_id", "col_ord"])
            .select(
                "course_id", "gradebook_id", "row_no", "col_ord", "first_cell", "section", "has_section",
                "raw", "points",
                score_of("raw").alias("score"),
                F.coalesce(F.upper(t).isin("EX", "EXCUSED"), F.lit(False)).alias("excused"),
            )
            .withColumn("pct", F.col("score") / F.col("points") * 100.0)
            .withColumn("missing", F.col("score").isNull())
        )
