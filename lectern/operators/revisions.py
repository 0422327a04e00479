"""What changed for each student between successive gradebook exports of a course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import cell, plain_number, strip_ws
from lectern.operators.programs import identified_students


def cell_changes(records: DataFrame, gradebook_files: DataFrame) -> DataFrame:
    """One row per student and header whose cell differs from the export just before.

    Students match by ID and columns by exact header; of repeats within a file the first
    counts. Two numbers differ only in value, other texts without surrounding whitespace.
    """
    course = Window.partitionBy("course_id").orderBy("exported_at", "gradebook_id")
    order = gradebook_files.select("gradebook_id", F.lag("gradebook_id").over(course).alias("previous_id"))
    first = (
        identified_students(records)
        .groupBy("course_id", "gradebook_id", "student_id")
        .agg(F.min_by(F.struct("header", "fields"), "row_no").alias("record"))
    )
    old = first.select(F.col("gradebook_id").alias("previous_id"), "student_id", F.col("record").alias("old"))
    both = first.join(order, "gradebook_id").join(old, ["previous_id", "student_id"])

    def under(record: str, name: F.Column) -> F.Column:
        return cell(f"{record}.fields", (F.array_position(f"{record}.header", name) - 1).cast("int"))

    shared = F.array_intersect("record.header", "old.header")
    pairs = F.transform(
        shared, lambda h: F.struct(h.alias("header"), under("old", h).alias("old_raw"), under("record", h).alias("new_raw"))
    )
    text = [strip_ws(F.coalesce(c, F.lit(""))) for c in ("old_raw", "new_raw")]
    change = plain_number("new_raw") - plain_number("old_raw")
    return (
        both.select("course_id", "gradebook_id", "previous_id", "student_id", F.inline(pairs))
        .filter(text[0] != text[1])
        .withColumn("change", change)
        .filter(F.coalesce(F.col("change") != 0, F.lit(True)))
    )
