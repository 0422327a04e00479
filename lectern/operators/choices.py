"""The dashboard's figures for every choice of its two pickers at once.

A viewer picks a section, a category, both or neither. Cells are folded once per section
and column; grouping sets over these few rows then give the figures of every combination,
so offering all choices costs little more than answering one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.gradebook import Gradebooks


def _is_choice(name: str):
    """Rows of a real choice or of the total; values that can't be picked form neither."""
    value = F.col(name)
    return (F.col(f"all_{name}") == 1) | (value.isNotNull() & (value != ""))


def section_choices(students: DataFrame) -> DataFrame:
    """Headline numbers per gradebook for each section and, with a NULL section, for all students."""
    keys = ["course_id", "gradebook_id"]
    per_grade = students.groupBy(*keys, "section", "final_grade").agg(
        F.count("*").alias("n"), F.bool_or("has_final_grade").alias("graded")
    )
    # A grade that stands in several sections must count once for all of them.
    per_choice = (
        per_grade.groupingSets([[*keys, "section", "final_grade"], [*keys, "final_grade"]], *keys, "section", "final_grade")
        .agg(F.grouping("section").alias("all_section"), F.sum("n").alias("n"), F.bool_or("graded").alias("graded"))
        .filter(_is_choice("section"))
    )
    exact_f = F.coalesce(F.sum(F.when(F.col("final_grade") == "F", F.col("n"))), F.lit(0))
    return per_choice.groupBy(*keys, "section").agg(
        F.sum("n").alias("students"),
        F.when(F.bool_or("graded"), F.count("*")).alias("distinct_grades"),
        F.when(F.bool_or("graded"), exact_f).alias("f_exact"),
    )


def category_choices(assignments: DataFrame) -> DataFrame:
    """Assignment columns per gradebook for each category and, with a NULL category, for all of them."""
    return (
        assignments.groupingSets([["gradebook_id", "category"], ["gradebook_id"]], "gradebook_id", "category")
        .agg(F.grouping("category").alias("all_category"), F.count("*").alias("assignments"))
        .filter((F.col("all_category") == 1) | F.col("category").isNotNull())
        .drop("all_category")
    )


def work_choices(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    """Missing work and means for every combination of section and category that has cells."""
    per_column = scores.groupBy("gradebook_id", "section", "col_ord").agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("missing") & ~F.col("excused")).alias("missing"),
        F.count_if("excused").alias("excused"),
        F.count("pct").alias("scored"),
        F.sum("pct").alias("total"),
    )
    book = "gradebook_id"
    return (
        per_column.join(assignments.select(book, "col_ord", "category"), [book, "col_ord"])
        .groupingSets(
            [[book, "section", "category"], [book, "section"], [book, "category"], [book]], book, "section", "category"
        )
        .agg(
            F.grouping("section").alias("all_section"),
            F.grouping("category").alias("all_category"),
            F.sum("missing").alias("missing"),
            F.sum("excused").alias("excused"),
            (F.coalesce(F.sum("total"), F.lit(0.0)) / F.sum("cells")).alias("incl_missing"),
            F.try_divide(F.sum("total"), F.sum("scored")).alias("excl_missing"),
        )
        .filter(_is_choice("section") & ((F.col("all_category") == 1) | F.col("category").isNotNull()))
        .drop("all_section", "all_category")
    )


def dashboard_choices(gb: Gradebooks) -> DataFrame:
    """One row per gradebook, section choice and category choice; NULL stands for "all".

    Every section meets every category of its gradebook, also where no cells are left.
    Blank sections can't be picked, but their students count under "all". Grade figures
    are NULL without a Final Grade column.
    """
    assignments = gb.assignments
    grid = section_choices(gb.students).join(category_choices(assignments), "gradebook_id", "left").alias("g")
    work = work_choices(gb.scores, assignments).alias("w")
    same = [F.col(f"g.{name}").eqNullSafe(F.col(f"w.{name}")) for name in ("section", "category")]
    found = grid.join(work, [F.col("g.gradebook_id") == F.col("w.gradebook_id"), *same], "left")
    zero = F.lit(0).cast("long")
    return found.select(
        "g.course_id", "g.gradebook_id", "g.section", "g.category", "students",
        F.coalesce("assignments", zero).alias("assignments"),
        "distinct_grades", "f_exact",
        F.coalesce("missing", zero).alias("missing"),
        F.coalesce("excused", zero).alias("excused"),
        "incl_missing", "excl_missing",
    )
