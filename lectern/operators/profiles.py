"""What a student page shows, and how viewing goes with scores in each course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.audience import roster_viewing
from lectern.operators.gradebook import Gradebooks
from lectern.operators.insights import pearson
from lectern.operators.media import summary_input


def class_ranks(standing: DataFrame) -> DataFrame:
    """Per course and score, 1 plus the number of students with a greater score.

    Students are counted per distinct score before these are ordered, so a course of any
    size is ranked over its few distinct scores.
    """
    per_score = standing.filter("current_score is not null").groupBy("course_id", "current_score").agg(F.count("*").alias("n"))
    better = Window.partitionBy("course_id").orderBy(F.desc("current_score")).rowsBetween(Window.unboundedPreceding, -1)
    return per_score.select(
        "course_id", "current_score", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("class_rank")
    )


def record_work(gb: Gradebooks) -> DataFrame:
    """Per student record: mean percentage, assignments, and missing and excused ones."""
    counts = ["assignments", "missing", "excused"]
    work = gb.scores.groupBy("gradebook_id", "row_no").agg(
        F.avg("pct").alias("mean_pct"),
        F.count("*").alias("assignments"),
        F.count_if(F.col("missing") & ~F.col("excused")).alias("missing"),
        F.count_if("excused").alias("excused"),
    )
    students = gb.students.select("gradebook_id", "row_no")
    return students.join(work, ["gradebook_id", "row_no"], "left").na.fill(0, counts)


def student_profiles(gb: Gradebooks, views: DataFrame, roster: DataFrame, standing: DataFrame) -> DataFrame:
    """One profile per student of every course.

    ``standing`` holds each student's current record; rank, work and viewing are added to
    it. Work is NULL where cleaning left nothing of that record's gradebook.
    """
    titles = summary_input(views).select("course_id", "media_name").distinct()
    course_videos = titles.groupBy("course_id").agg(F.count("*").alias("course_videos"))
    return (
        standing.join(class_ranks(standing), ["course_id", "current_score"], "left")
        .join(record_work(gb), ["gradebook_id", "row_no"], "left")
        .join(roster_viewing(views, roster), ["course_id", "student_id"], "left")
        .join(course_videos, "course_id", "left")
        .na.fill(0, ["videos", "total_view_time_s", "course_videos"])
        .na.fill(False, ["on_roster"])
        .select(
            "course_id", "student_id", "student", "section", "current_score", "final_grade", "class_rank", "mean_pct",
            "assignments", "missing", "excused", "on_roster", "videos", "total_view_time_s", "course_videos",
        )
    )


def engagement_effect(outcomes: DataFrame) -> DataFrame:
    """Per course, the correlation of viewing time with scores, and mean viewing time by outcome.

    Only students on the roster count, those who watched nothing with 0. A grade of ``F``
    counts in any letter case; students without a grade are in neither mean.
    """
    time = F.col("total_view_time_s")
    failed = F.upper("final_grade") == "F"
    per_course = (
        outcomes.filter("on_roster")
        .withColumn("scored_time", F.when(F.col("current_score").isNotNull(), time))
        .groupBy("course_id")
        .agg(
            F.count("*").alias("students"),
            F.count("current_score").alias("pairs"),
            pearson("scored_time", "current_score").alias("r"),
            F.avg(F.when(failed, time)).alias("mean_view_time_f_s"),
            F.avg(F.when(~failed, time)).alias("mean_view_time_other_s"),
        )
    )
    limited = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return per_course.withColumn("r", F.when(F.col("r").isNotNull(), limited))
