"""The cleaned gradebook report for spreadsheet users.

The report path reads cells differently from the dashboard: blank score cells
become 0, thousands separators are removed (``1,200`` is 1200) and any other
text (``EX``, ``85%``) stays text. Read-only total columns get their points
from the highest score found. Summary rows add each column's average and
average excluding zeros, banded green/yellow/red, and the fail count and rate
under ``Final Grade``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.bands import performance_band
from lectern.functions.text import plain_number, strip_ws
from lectern.operators.gradebook import (
    FINAL_GRADE_COLUMN,
    POINTS_ROW,
    ROLE_COLUMNS,
    Gradebooks,
    drop_identity_columns,
    explode_cells,
    is_test_student,
    number_records,
)

# Points-row text of a computed total whose points the report infers.
READ_ONLY_TEXT = "(read only)"

# Row titles of the report's summary rows.
POINTS_TITLE = "Points Possible"
AVERAGE_TITLE = "Average"
NONZERO_TITLE = "Average Excluding Zeros"
F_COUNT_TITLE = "Count of F"
F_RATE_TITLE = "Percent of F"

# Type of the report rows one cell emits.
_REPORT_ROWS = "array<struct<position:int,row_title:string,value:double,text:string,band:string>>"


def fill_blanks(gb: Gradebooks) -> DataFrame:
    """Points-row and student cells of assignment columns, blanks filled with ``0``."""
    cols = gb.assignments.select("gradebook_id", "col_ord")
    cells = gb.clean.filter(F.col("row_no") >= gb.points_row).join(cols, ["gradebook_id", "col_ord"], "left_semi")
    blank = F.col("raw").isNull() | (strip_ws("raw") == "")
    return cells.select(
        "course_id", "gradebook_id", "row_no", "col_ord", "header", "raw",
        F.when(blank, F.lit("0")).otherwise(F.col("raw")).alias("filled"),
    )


def coerce_values(filled: DataFrame) -> DataFrame:
    """Adds ``value`` (number after removing commas) or ``text`` (anything else)."""
    num = plain_number(F.regexp_replace("filled", ",", ""))
    return filled.withColumn("value", num).withColumn("text", F.when(num.isNull(), F.col("filled")))


def points(values: DataFrame, points_row: int = POINTS_ROW) -> DataFrame:
    """Points per assignment column; read-only totals take the highest score.

    When a read-only column has no numeric score, points stay NULL and the
    points text is kept.
    """
    per_col = values.groupBy("gradebook_id", "col_ord").agg(
        F.max(F.when(F.col("row_no") == points_row, F.col("raw"))).alias("points_raw"),
        F.max(F.when(F.col("row_no") == points_row, F.col("value"))).alias("row_value"),
        F.max(F.when(F.col("row_no") == points_row, F.col("text"))).alias("row_text"),
        F.max(F.when(F.col("row_no") > points_row, F.col("value"))).alias("top_score"),
    )
    read_only = F.coalesce(F.col("points_raw").contains(READ_ONLY_TEXT), F.lit(False))
    inferred = read_only & F.col("top_score").isNotNull()
    return per_col.select(
        "gradebook_id", "col_ord",
        F.when(read_only, F.col("top_score")).otherwise(F.col("row_value")).alias("points"),
        F.when(read_only, F.when(F.col("top_score").isNull(), F.col("points_raw")))
        .otherwise(F.col("row_text")).alias("points_text"),
        inferred.alias("inferred"),
    )


def averages(values: DataFrame, pts: DataFrame, empty: str = "zero", points_row: int = POINTS_ROW) -> DataFrame:
    """Class average and average of positive scores as fractions of points, banded.

    With ``empty='zero'`` filled blanks count as 0; with ``'skip'`` cells that
    were blank are left out. NULL when points are missing or 0 or nothing
    qualifies.
    """
    if empty not in ("zero", "skip"):
        raise ValueError("empty must be 'zero' or 'skip'")
    students = values.filter(F.col("row_no") > points_row)
    v = F.col("value")
    if empty == "skip":
        was_blank = F.col("raw").isNull() | (strip_ws("raw") == "")
        v = F.when(~was_blank, v)
    sums = students.groupBy("gradebook_id", "col_ord").agg(
        F.avg(v).alias("mean_value"),
        F.avg(F.when(v > 0, v)).alias("mean_positive"),
    )
    p = F.col("points")
    usable = p.isNotNull() & (p != 0)
    out = pts.select("gradebook_id", "col_ord", "points").join(sums, ["gradebook_id", "col_ord"], "left")
    out = out.select(
        "gradebook_id", "col_ord",
        F.when(usable, F.col("mean_value") / p).alias("average"),
        F.when(usable, F.col("mean_positive") / p).alias("avg_nonzero"),
    )
    return out.withColumn("average_band", performance_band("average")).withColumn(
        "avg_nonzero_band", performance_band("avg_nonzero")
    )


def fail_rate(students: DataFrame, group_by: tuple[str, ...] = ("gradebook_id",)) -> DataFrame:
    """Count and share of student records whose final grade is ``F`` in any case.

    Only gradebooks with a Final Grade column; blank grades count as records.
    """
    return (
        students.filter(F.col("has_final_grade"))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.coalesce(F.upper("final_grade") == "F", F.lit(False))).alias("f_count"),
        )
        .withColumn("f_rate", F.col("f_count") / F.col("students"))
    )


def band_counts(avgs: DataFrame) -> DataFrame:
    """Assignments per band and measure; a NULL band is reported as ``none``."""
    measures = F.explode(
        F.array(
            F.struct(F.lit("average").alias("measure"), F.col("average_band").alias("band")),
            F.struct(F.lit("avg_nonzero").alias("measure"), F.col("avg_nonzero_band").alias("band")),
        )
    )
    return (
        avgs.select("gradebook_id", measures.alias("m"))
        .select("gradebook_id", "m.measure", F.coalesce(F.col("m.band"), F.lit("none")).alias("band"))
        .groupBy("gradebook_id", "measure", "band")
        .agg(F.count("*").alias("assignments"))
    )


def gradebook_report(gb: Gradebooks, empty: str = "zero") -> DataFrame:
    """The whole report in long form: one row per (gradebook, position, column).

    Position 1 is the points row, then student records in row order, then
    the two average rows (assignment columns only) and, when the gradebook
    has a Final Grade column and students, the F count and rate under it.

    Records are numbered before their cells are taken apart. One window per column then
    carries the points, averages and F count, and the last student cell of each column
    also emits that column's summary rows.
    """
    if empty not in ("zero", "skip"):
        raise ValueError("empty must be 'zero' or 'skip'")
    kinds = gb.profile.filter("kept").select("gradebook_id", "col_ord", F.col("has_score").alias("_scored"))
    points_row = gb.points_row
    records = gb.records.filter((F.col("row_no") >= points_row) & ~is_test_student("first_cell"))
    numbered = number_records(records, points_row).withColumn(
        "final_grade_col", F.array_position("header", FINAL_GRADE_COLUMN) - 1
    )
    carried = ["place", "students", "has_points_row", "final_grade_col"]
    cells = drop_identity_columns(explode_cells(numbered, gb.blank_tokens, carried)).join(kinds, ["gradebook_id", "col_ord"])
    is_assignment = F.col("_scored") & ~F.coalesce(F.col("header").isin(ROLE_COLUMNS), F.lit(False))
    blank = F.col("raw").isNull() | (strip_ws("raw") == "")
    filled = F.when(blank, F.lit("0")).otherwise(F.col("raw"))
    num = plain_number(F.regexp_replace(filled, ",", ""))
    cells = cells.select(
        "gradebook_id", "row_no", "col_ord", "header", "raw",
        is_assignment.alias("is_assignment"),
        F.when(is_assignment, num).alias("value"),
        F.when(is_assignment, F.when(num.isNull(), filled)).otherwise(F.col("raw")).alias("text"),
        blank.alias("was_blank"),
        # The points row is at position 1 even in gradebooks that lack it.
        (F.col("place") + F.when(F.col("has_points_row"), 0).otherwise(1)).alias("position"),
        F.col("students").alias("n"),
        (F.col("col_ord") == F.col("final_grade_col")).alias("is_final_grade"),
    )

    column = Window.partitionBy("gradebook_id", "col_ord")
    student = F.col("row_no") > points_row
    counted = F.col("value") if empty == "zero" else F.when(~F.col("was_blank"), F.col("value"))
    points_raw = F.max(F.when(F.col("row_no") == points_row, F.col("raw"))).over(column)
    read_only = F.coalesce(points_raw.contains(READ_ONLY_TEXT), F.lit(False))
    top = F.max(F.when(student, F.col("value"))).over(column)
    row_value = F.max(F.when(F.col("row_no") == points_row, F.col("value"))).over(column)
    row_text = F.max(F.when(F.col("row_no") == points_row, F.col("text"))).over(column)
    cells = cells.select(
        "*",
        F.when(read_only, top).otherwise(row_value).alias("points"),
        F.when(read_only, F.when(top.isNull(), points_raw)).otherwise(row_text).alias("points_text"),
        F.avg(F.when(student, counted)).over(column).alias("mean_value"),
        F.avg(F.when(student & (counted > 0), counted)).over(column).alias("mean_positive"),
        F.count_if(student & F.coalesce(F.upper("raw") == "F", F.lit(False))).over(column).alias("f_count"),
    )

    usable = F.col("points").isNotNull() & (F.col("points") != 0)
    average = F.when(usable, F.col("mean_value") / F.col("points"))
    nonzero = F.when(usable, F.col("mean_positive") / F.col("points"))
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def out(position, title, value, text, band):
        return F.struct(
            position.cast("int").alias("position"), title.alias("row_title"),
            value.cast("double").alias("value"), text.alias("text"), band.alias("band"),
        )

    own = F.when(
        F.col("row_no") == points_row,
        F.when(F.col("is_assignment"), out(F.lit(1), F.lit(POINTS_TITLE), F.col("points"), F.col("points_text"), null_s))
        .otherwise(out(F.lit(1), F.lit(POINTS_TITLE), null_d, F.col("raw"), null_s)),
    ).otherwise(out(F.col("position"), null_s, F.col("value"), F.col("text"), null_s))
    last = F.col("position") == F.col("n") + 1
    averages = F.array(
        out(F.col("n") + 2, F.lit(AVERAGE_TITLE), average, null_s, performance_band(average)),
        out(F.col("n") + 3, F.lit(NONZERO_TITLE), nonzero, null_s, performance_band(nonzero)),
    )
    fails = F.array(
        out(F.col("n") + 4, F.lit(F_COUNT_TITLE), F.col("f_count"), null_s, null_s),
        out(F.col("n") + 5, F.lit(F_RATE_TITLE), F.col("f_count") / F.col("n"), null_s, null_s),
    )
    none = F.array().cast(_REPORT_ROWS)
    emitted = F.concat(
        F.array(own),
        F.when(last & F.col("is_assignment"), averages).otherwise(none),
        F.when(last & F.col("is_final_grade") & (F.col("n") > 0), fails).otherwise(none),
    )
    return cells.select("gradebook_id", "col_ord", "header", F.explode(emitted).alias("r")).select(
        "gradebook_id", "r.position", "r.row_title", "col_ord", "header", "r.value", "r.text", "r.band"
    )


def sheets(gb: Gradebooks) -> DataFrame:
    """Every gradebook's report as a sheet: a row per position, a list element per column.

    ``values``, ``texts`` and ``bands`` follow the cleaned columns in file order; the row at
    position 0 holds the headers. Lists keep columns of equal name apart.
    """
    columns = (
        gb.profile.filter("kept")
        .groupBy("gradebook_id")
        .agg(F.array_sort(F.collect_list(F.struct("col_ord", "header"))).alias("columns"))
        .join(gb.files.select("gradebook_id", "course_id"), "gradebook_id")
    )
    content = F.struct("col_ord", F.struct("value", "text", "band"))
    rows = (
        gradebook_report(gb)
        .groupBy("gradebook_id", "position")
        .agg(F.max("row_title").alias("row_title"), F.map_from_entries(F.collect_list(content)).alias("cells"))
        .join(columns, "gradebook_id")
        .withColumn("cells", F.transform("columns", lambda c: F.try_element_at("cells", c["col_ord"])))
        .select("course_id", "gradebook_id", "position", "row_title", F.col("cells.value").alias("values"),
                F.col("cells.text").alias("texts"), F.col("cells.band").alias("bands"))
    )
    nothing = F.transform("columns", lambda c: F.lit(None).cast("string"))
    headers = columns.select(
        "course_id", "gradebook_id", F.lit(0).alias("position"), F.lit("Row Titles").alias("row_title"),
        nothing.cast("array<double>").alias("values"), F.col("columns.header").alias("texts"), nothing.alias("bands"),
    )
    return headers.unionByName(rows)
