"""Per-student features from the long score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The platform's computed totals; they summarise the final grade itself, so
# models learning from assignment work leave them out.
TOTAL_COLUMNS = ["Current Score", "Unposted Current Score", "Final Score", "Unposted Final Score"]


def work_columns(assignments: DataFrame) -> DataFrame:
    """Assignment columns that are real work, not computed totals."""
    return assignments.filter(~F.coalesce(F.col("assignment").isin(TOTAL_COLUMNS), F.lit(False)))


def student_features(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per student record with summary features of their work.

    Percentages count missing work as 0 (as the dashboard's class means do).
    ``early_mean`` covers the first third of the gradebook's work columns, the
    part known early in a term.
    """
    cols = work_columns(assignments).select("gradebook_id", "col_ord")
    order = Window.partitionBy("gradebook_id").orderBy("col_ord")
    n_cols = Window.partitionBy("gradebook_id")
    cols = cols.withColumn("_k", F.row_number().over(order)).withColumn("_n", F.count("*").over(n_cols))
    cols = cols.withColumn("early", F.col("_k") <= F.greatest(F.lit(1), F.ceil(F.col("_n") / 3)))
    s = scores.join(cols.select("gradebook_id", "col_ord", "early"), ["gradebook_id", "col_ord"])
    pct0 = F.coalesce(F.col("pct"), F.lit(0.0))
    return s.groupBy("gradebook_id", "row_no").agg(
        F.count("*").alias("n_work"),
        F.avg(pct0).alias("mean_pct"),
        F.coalesce(F.avg("pct"), F.lit(0.0)).alias("mean_done_pct"),
        F.coalesce(F.stddev_pop(pct0), F.lit(0.0)).alias("sd_pct"),
        F.min(pct0).alias("min_pct"),
        F.avg((F.col("missing") & ~F.col("excused")).cast("double")).alias("missing_share"),
        F.avg(F.col("excused").cast("double")).alias("excused_share"),
        F.avg(F.coalesce(F.col("score") == 0, F.lit(False)).cast("double")).alias("zero_share"),
        F.coalesce(F.avg(F.when(F.col("early"), pct0)), F.lit(0.0)).alias("early_mean"),
    )


FEATURE_COLUMNS = [
    "mean_pct", "mean_done_pct", "sd_pct", "min_pct", "missing_share", "excused_share", "zero_share", "early_mean",
]
