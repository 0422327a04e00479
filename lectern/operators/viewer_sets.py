"""Exact sets of viewers that merge: viewers as numbers, sets as bitmaps.

A course's viewers are numbered once, densely, and a title's viewers become bits at their
numbers. A bitmap holds 32,768 viewers in 4 KB, however long their names, and two batches'
sets of a title are joined with a bitwise "or". So counts over all time need no look at
names counted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERS_SCHEMA = "course_id bigint, user_name string, lane int, viewer_no bigint"
SETS_SCHEMA = "course_id bigint, media_name string, bucket bigint, bits binary"
#: Viewers of a course are numbered in so many tasks, each taking every 64th number.
LANES = 64


def number_viewers(viewers: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for the viewers (course_id, user_name) that ``known`` doesn't hold yet.

    A name always falls into the same lane of its course, and each lane counts on from its
    own known viewers. The same input gives the same numbers, so a repeated task does too.
    """
    viewer = ["course_id", "user_name"]
    new = viewers.select(*viewer).distinct().join(known.select(*viewer), viewer, "left_anti")
    lane = F.pmod(F.xxhash64("user_name"), F.lit(LANES)).cast("int")
    taken = known.groupBy("course_id", "lane").agg(F.count("*").alias("taken"))
    place = F.row_number().over(Window.partitionBy("course_id", "lane").orderBy("user_name")) - 1
    return (
        new.withColumn("lane", lane)
        .join(taken, ["course_id", "lane"], "left")
        .select(*viewer, "lane", ((F.coalesce("taken", F.lit(0)) + place) * LANES + F.col("lane") + 1).alias("viewer_no"))
    )


def viewer_sets(viewers: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bitmaps of the viewers (course_id, media_name, user_name) of each title."""
    return (
        viewers.join(numbers.select("course_id", "user_name", "viewer_no"), ["course_id", "user_name"])
        .groupBy("course_id", "media_name", F.bitmap_bucket_number("viewer_no").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("viewer_no")).alias("bits"))
    )


def merge_sets(sets: DataFrame) -> DataFrame:
    """One bitmap per title and bucket out of several batches' sets."""
    return sets.groupBy("course_id", "media_name", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def count_viewers(sets: DataFrame) -> DataFrame:
    """Distinct viewers of each title from merged sets."""
    return sets.groupBy("course_id", "media_name").agg(F.sum(F.bitmap_count("bits")).alias("unique_viewers"))
