"""Per-course clusters of students with similar score profiles (k-means).

Each course's latest gradebook is clustered on its students' work-column
percentages (missing work as 0). Lloyd's algorithm runs as DataFrame jobs for
all courses at once. A student is one row with a list of percentages, stored
once; each round joins it with the k centres of its gradebook, takes the nearest
and shuffles only sums per cluster and column. The new centres are all that a
round stores, in a reliable checkpoint, so a lost executor costs one round at most.

Centroids start at students spread over the range of mean scores (the
students at the middle of each k-quantile), so cluster 0 starts as the
weakest group; clusters are renumbered by ascending centroid mean at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.modeling.features import work_columns
from lectern.operators.gradebook import Gradebooks
from lectern.operators.programs import latest_exports
from lectern.session import work_root
from lectern.sources.tables import Tables

# Clusters per gradebook (fewer when a gradebook has fewer students).
DEFAULT_K = 3


def profile_cells(gb: Gradebooks) -> DataFrame:
    """(gradebook_id, row_no, col_ord, x) for the gradebooks' work columns."""
    cols = work_columns(gb.assignments).select("gradebook_id", "col_ord")
    return (
        gb.scores.join(cols, ["gradebook_id", "col_ord"], "left_semi")
        .select("gradebook_id", "row_no", "col_ord", F.coalesce(F.col("pct"), F.lit(0.0)).alias("x"))
    )


def score_profiles(cells: DataFrame) -> DataFrame:
    """One row per student: ``x``, the percentages in column order.

    A gradebook's students lie together, in several tasks for a very large one, so their
    sums are made where they lie.
    """
    in_order = F.array_sort(F.collect_list(F.struct("col_ord", "x")))
    profiles = cells.groupBy("gradebook_id", "row_no").agg(in_order.alias("marks"))
    return profiles.select("gradebook_id", "row_no", F.col("marks.x").alias("x")).hint("rebalance", F.col("gradebook_id"))


def initial_centres(profiles: DataFrame, k: int) -> DataFrame:
    """Seeds of each gradebook: the students at the middle of each k-quantile of mean score."""
    mean = F.aggregate("x", F.lit(0.0), lambda total, v: total + v) / F.size("x")
    w = Window.partitionBy("gradebook_id").orderBy("m", "row_no")
    ranked = profiles.select("gradebook_id", "row_no", mean.alias("m")).select(
        "gradebook_id", "row_no", F.row_number().over(w).alias("r"),
        F.count("*").over(Window.partitionBy("gradebook_id")).alias("n"),
    )
    kk = F.least(F.lit(k), F.col("n"))
    seeds = ranked.select(
        "gradebook_id", "row_no", "r", "n", kk.alias("kk"), F.explode(F.sequence(F.lit(0), kk - 1)).alias("cluster"),
    ).filter(F.col("r") == F.floor((F.col("cluster") + 0.5) * F.col("n") / F.col("kk")) + 1)
    in_order = F.array_sort(F.collect_list(F.struct("cluster", "x")))
    return (
        profiles.join(seeds.select("gradebook_id", "row_no", "cluster"), ["gradebook_id", "row_no"])
        .groupBy("gradebook_id").agg(in_order.alias("seeds"))
        .select("gradebook_id", F.col("seeds.x").alias("centres"))
    )


def assign(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest centre per student (squared distance; ties to the lower cluster)."""

    def distance(centre: Column) -> Column:
        squares = F.zip_with("x", centre, lambda v, c: (v - c) * (v - c))
        return F.aggregate(squares, F.lit(0.0), lambda total, v: total + v)

    near = profiles.join(centres.select("gradebook_id", "centres"), "gradebook_id").select(
        "gradebook_id", "row_no", "x", F.transform("centres", distance).alias("all_d2")
    )
    near = near.withColumn("d2", F.array_min("all_d2"))
    return near.select(
        "gradebook_id", "row_no", "x", (F.array_position("all_d2", F.col("d2")) - 1).cast("int").alias("cluster"), "d2"
    )


def next_centres(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Adds to each gradebook the ``moved`` centres, its clusters' column means, and the ``spread`` around the old ones.

    Only sums per cluster and column are shuffled. An emptied cluster keeps its centre.
    """
    means = (
        assign(profiles, centres)
        .select("gradebook_id", "cluster", "d2", F.posexplode("x").alias("place", "v"))
        .groupBy("gradebook_id", "cluster", "place")
        .agg(F.avg("v").alias("c"), F.sum("d2").alias("d2"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "c")))
    clusters = means.groupBy("gradebook_id", "cluster").agg(in_order.alias("places"), F.max("d2").alias("d2"))
    fresh = clusters.groupBy("gradebook_id").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", F.col("places.c")))).alias("fresh"), F.sum("d2").alias("spread")
    )
    moved = F.transform("centres", lambda c, i: F.coalesce(F.try_element_at("fresh", i), c))
    return centres.join(fresh, "gradebook_id").select("*", moved.alias("moved")).drop("fresh")


def kmeans(cells: DataFrame, k: int = DEFAULT_K) -> tuple[DataFrame, DataFrame]:
    """Runs Lloyd's iterations for every gradebook at once; returns (members, centroids).

    A gradebook is settled when its students' distances from their centres no longer fall,
    and later rounds leave it out. Every move of a student shortens them, except by rounding.
    """
    profiles = score_profiles(cells).checkpoint()
    moving = initial_centres(profiles, k).withColumn("before", F.lit(float("inf"))).checkpoint()
    settled = moving.select("gradebook_id", "centres").limit(0)
    while not moving.isEmpty():
        stepped = next_centres(profiles, moving).withColumn(
            "settled", (F.col("before") < float("inf")) & (F.col("spread") >= F.col("before") * (1 - 1e-12))
        ).checkpoint()
        settled = settled.unionByName(stepped.filter("settled").select("gradebook_id", "centres"))
        moving = stepped.filter("not settled").select(
            "gradebook_id", F.col("moved").alias("centres"), F.col("spread").alias("before")
        )
    settled = settled.checkpoint()
    members = assign(profiles, settled).drop("x").checkpoint()
    return members, settled.select("gradebook_id", F.posexplode("centres").alias("cluster", "centre"))


def cluster_students(gb: Gradebooks, k: int = DEFAULT_K) -> DataFrame:
    """Cluster label, distance and cluster summary per student of the gradebooks."""
    members, centroids = kmeans(profile_cells(gb), k)
    mean = F.aggregate("centre", F.lit(0.0), lambda total, v: total + v) / F.size("centre")
    cmean = centroids.select("gradebook_id", "cluster", mean.alias("cluster_mean_pct"))
    order = Window.partitionBy("gradebook_id").orderBy("cluster_mean_pct", "cluster")
    relabel = cmean.withColumn("rank", (F.row_number().over(order) - 1).cast("int"))
    sizes = members.groupBy("gradebook_id", "cluster").agg(F.count("*").alias("cluster_size"))
    st = gb.students.select("course_id", "gradebook_id", "row_no", "student")
    return (
        members.join(relabel, ["gradebook_id", "cluster"])
        .join(sizes, ["gradebook_id", "cluster"])
        .join(st, ["gradebook_id", "row_no"])
        .select(
            "course_id", "gradebook_id", "row_no", "student",
            F.col("rank").alias("cluster"),
            F.sqrt("d2").alias("distance"),
            "cluster_size", "cluster_mean_pct",
        )
    )


def student_score_clusters(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Students of each course's latest gradebook grouped into k score-profile clusters."""
    work_root(spark)
    return cluster_students(latest_exports(Tables(spark, tables_dir)), k)
