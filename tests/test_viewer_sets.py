"""Viewers counted through bitmaps equal viewers counted by name; all names are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from lectern.operators import viewer_sets


def test_merged_batches_count_each_viewer_once(spark):
    # 70,000 viewers need several bitmaps; the second batch meets half of them again.
    views = spark.range(70_000).select(
        F.lit(1).cast("long").alias("course_id"),
        F.when(F.col("id") % 7 == 0, "Intro").otherwise("Lecture 1").alias("media_name"),
        F.concat(F.lit("viewer "), "id").alias("user_name"),
        "id",
    )
    odd = spark.createDataFrame(
        [(1, "Intro", "Viewer 0"), (1, "Intro", " viewer 0"), (2, "Intro", "viewer 0")],
        "course_id long, media_name string, user_name string",
    )
    batches = [views.filter("id < 50000").drop("id"), views.filter("id >= 25000").drop("id").unionByName(odd)]
    numbers = spark.createDataFrame([], viewer_sets.NUMBERS_SCHEMA)
    sets = spark.createDataFrame([], viewer_sets.SETS_SCHEMA)
    for viewers in batches:
        numbers = numbers.unionByName(viewer_sets.number_viewers(viewers, numbers))
        sets = sets.unionByName(viewer_sets.viewer_sets(viewers, numbers))
    got = {(r.course_id, r.media_name): r.unique_viewers for r in viewer_sets.count_viewers(viewer_sets.merge_sets(sets)).collect()}
    assert got == {(1, "Intro"): 10_000 + 2, (1, "Lecture 1"): 60_000, (2, "Intro"): 1}
    # No number is given twice, and few are left out.
    spread = numbers.filter("course_id = 1").agg(F.count("*"), F.count_distinct("viewer_no"), F.max("viewer_no")).first()
    assert spread[0] == spread[1] == 70_002 and spread[2] < 80_000
