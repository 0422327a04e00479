"""Who watches: viewers matched to students, drop-off along a course, split titles.

Viewing records carry a user name, gradebooks a student ID. A course's roster, one row
per (course_id, user_name, student_id), links the two. Names match without surrounding
whitespace and letter case, IDs without surrounding whitespace; blank ones match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import strip_ws
from lectern.operators.media import export_week, natural_positions, summary_input


def name_key(user_name: Column | str) -> Column:
    """The form in which user names are compared; NULL for blank names."""
    return F.nullif(F.lower(strip_ws(user_name)), F.lit(""))


def roster_links(roster: DataFrame) -> DataFrame:
    """Distinct (course_id, name_key, student_id) of roster rows with a name; blank IDs are NULL."""
    return (
        roster.select("course_id", name_key("user_name").alias("name_key"),
                      F.nullif(strip_ws("student_id"), F.lit("")).alias("student_id"))
        .filter("name_key is not null")
        .distinct()
    )


def roster_viewing(views: DataFrame, roster: DataFrame) -> DataFrame:
    """Per student ID on a course's roster: the viewing of every name linked to it."""
    links = roster_links(roster).filter("student_id is not null")
    # Copies are gone already, so these columns tell records apart. The rest, such as
    # clock times that nothing here uses, need not be shuffled with them.
    records = (
        views.filter(F.col("valid_times") & F.col("user_name").isNotNull())
        .select("course_id", "file_seq", "line_no", "media_name", "user_name", "total_s")
        .distinct()
    )
    # Fold records per exact name and video first: they lie together already, and the
    # roster meets fewer rows.
    per_video = (
        records.groupBy("course_id", "media_name", "user_name")
        .agg(F.count("*").alias("records"), F.sum("total_s").alias("total"))
        .withColumn("name_key", name_key("user_name"))
    )
    return (
        links.join(per_video, ["course_id", "name_key"], "left")
        .groupBy("course_id", "student_id")
        .agg(F.sum("records").alias("records"), F.count_distinct("media_name").alias("videos"),
             F.sum("total").alias("total_view_time_s"), F.lit(True).alias("on_roster"))
    )


def student_outcomes(views: DataFrame, roster: DataFrame, standing: DataFrame) -> DataFrame:
    """Per current student: score, grade and the viewing of every name linked to them.

    ``on_roster`` tells students who watched nothing from those who can't be matched.
    """
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "videos", "total_view_time_s")]
    return standing.join(roster_viewing(views, roster), ["course_id", "student_id"], "left").select(
        "course_id", "student_id", "current_score", "final_grade",
        F.coalesce("on_roster", F.lit(False)).alias("on_roster"), *counts,
    )


def unmatched_viewers(engagement: DataFrame, roster: DataFrame, standing: DataFrame) -> DataFrame:
    """Viewers linked to no current student of their course, and why.

    ``engagement`` has one row per course and exact user name.
    """
    students = standing.select("course_id", "student_id", F.lit(True).alias("known"))
    names = (
        roster_links(roster)
        .join(students, ["course_id", "student_id"], "left")
        .groupBy("course_id", "name_key")
        .agg(F.count("student_id").alias("ids"), F.count("known").alias("known"))
    )
    reason = (
        F.when(F.col("ids").isNull(), "not_listed").when(F.col("ids") == 0, "no_student_id").otherwise("not_in_gradebook")
    )
    return (
        engagement.withColumn("name_key", name_key("user_name"))
        .join(names, ["course_id", "name_key"], "left")
        .filter(F.coalesce("known", F.lit(0)) == 0)
        .select("course_id", "user_name", reason.alias("reason"), "records", "total_view_time_s")
    )


def viewer_dropoff(views: DataFrame) -> DataFrame:
    """Per video in course order: its viewers, how many went on, stopped here, or were still there.

    A viewer viewed a title when they have a record of it. Titles without named viewers stay.
    """
    seen = summary_input(views).select("course_id", "media_name", "user_name").distinct()
    titles = natural_positions(seen.select("course_id", "media_name").distinct())
    viewer = Window.partitionBy("course_id", "user_name").orderBy("position")
    steps = (
        seen.filter("user_name is not null")
        .join(titles, ["course_id", "media_name"])
        .select("course_id", "position", F.lead("position").over(viewer).alias("next"))
    )
    counts = steps.groupBy("course_id", "position").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("next") == F.col("position") + 1).alias("went_on"),
        F.count_if(F.col("next").isNull()).alias("left_here"),
    )
    course = Window.partitionBy("course_id").orderBy("position")
    to_the_end = course.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = titles.join(counts, ["course_id", "position"], "left").na.fill(0, ["viewers", "went_on", "left_here"])
    return filled.select(
        "course_id", F.col("position").cast("int"), F.col("media_name").alias("media_title"), "viewers",
        F.when(F.lead("position").over(course).isNotNull(), F.col("went_on")).alias("viewed_next"),
        "left_here", F.sum("left_here").over(to_the_end).alias("remaining"),
    )


def title_variants(views: DataFrame) -> DataFrame:
    """Titles of a course that differ only in letter case or spacing, with their joint audience."""
    title_key = F.regexp_replace(strip_ws(F.lower("media_name")), r"(?U)\s+", " ")
    return (
        summary_input(views)
        .groupBy("course_id", title_key.alias("title_key"))
        .agg(F.array_sort(F.collect_set("media_name")).alias("spellings"), F.count("*").alias("records"),
             F.count_distinct("user_name").alias("unique_viewers"))
        .filter(F.size("spellings") >= 2)
    )


def video_outcomes(views: DataFrame, roster: DataFrame, standing: DataFrame) -> DataFrame:
    """Per video: scores of the course's students who viewed it, beside those of the others.

    Students are those on the roster with a score. The others' mean comes from the course's
    totals, so no student is paired with videos that they didn't view.
    """
    seen = summary_input(views).select("course_id", "media_name", "user_name").distinct()
    links = roster_links(roster).filter("student_id is not null")
    scored = standing.filter("current_score is not null").select("course_id", "student_id", "current_score")
    students = scored.join(links, ["course_id", "student_id"], "left_semi")
    course = students.groupBy("course_id").agg(F.count("*").alias("students"), F.sum("current_score").alias("all_scores"))
    # Names that stand for no student stay, with NULL, so that every title keeps a row.
    viewed = (
        seen.withColumn("name_key", name_key("user_name"))
        .join(links.join(students, ["course_id", "student_id"]), ["course_id", "name_key"], "left")
        .select("course_id", "media_name", "student_id", "current_score")
        .distinct()
        .groupBy("course_id", "media_name")
        .agg(F.count("student_id").alias("viewers"), F.sum("current_score").alias("scores"))
    )
    others = F.col("students") - F.col("viewers")
    return (
        natural_positions(viewed)
        .join(course, "course_id", "left")
        .na.fill(0, ["students", "scores"])
        .select(
            "course_id", F.col("position").cast("int"), F.col("media_name").alias("media_title"),
            "viewers", others.alias("non_viewers"),
            F.when(F.col("viewers") > 0, F.col("scores") / F.col("viewers")).alias("viewers_mean_score"),
            F.when(others > 0, (F.col("all_scores") - F.col("scores")) / others).alias("non_viewers_mean_score"),
        )
    )


def viewer_retention(views: DataFrame) -> DataFrame:
    """Per course and week in which viewers began: how many of them view in each later week.

    A viewer is an exact name; a record counts for the week of its file's export. Weeks in
    which nobody of the course views are left out.
    """
    named = views.filter(F.col("valid_times") & F.col("user_name").isNotNull())
    viewers = named.groupBy("course_id", "user_name").agg(F.collect_set(export_week("exported_at")).alias("weeks"))
    active = (
        viewers.select("course_id", F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week_start"))
        .groupBy("course_id", "first_week", "week_start")
        .agg(F.count("*").alias("active"))
    )
    # From here on there is a row per week, not per viewer.
    started = active.filter("first_week = week_start").select("course_id", "first_week", F.col("active").alias("started"))
    weeks = active.select("course_id", "week_start").distinct()
    return (
        started.join(weeks, "course_id")
        .filter("week_start >= first_week")
        .join(active, ["course_id", "first_week", "week_start"], "left")
        .na.fill(0, ["active"])
        .select("course_id", "first_week", "week_start", "started", "active", (F.col("active") / F.col("started")).alias("share"))
    )
