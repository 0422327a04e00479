"""Invariants: excused implies missing, symmetric correlations, order-free results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lectern.plans import catalog
from lectern.sources.tables import TABLE_NAMES, read_table, table_path

from compare import assert_same_rows, rows_of, spark_rows


def test_excused_work_is_missing(spark, sf001):
    scores = catalog.gradebook_scores(spark, sf001)
    assert scores.filter(F.col("excused") & ~F.col("missing")).isEmpty()
    assert scores.filter(F.col("missing") != F.col("score").isNull()).isEmpty()


def test_correlations_are_symmetric_with_unit_diagonal(spark, sf001):
    c = catalog.assignment_correlations(spark, sf001)
    mirrored = c.select(
        "gradebook_id", F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"),
        F.col("n").alias("n2"), F.col("r").alias("r2"),
    )
    joined = c.join(mirrored, ["gradebook_id", "col_a", "col_b"])
    assert joined.count() == c.count()
    assert joined.filter((F.col("n") != F.col("n2")) | ~F.col("r").eqNullSafe(F.col("r2"))).isEmpty()
    diag = c.filter(F.col("col_a") == F.col("col_b"))
    assert diag.filter(F.col("r").isNotNull() & (F.col("r") != 1.0)).isEmpty()
    assert c.filter(F.abs("r") > 1.0).isEmpty()


def test_results_do_not_depend_on_row_order_or_partitioning(spark, odd_dir):
    shuffled = tempfile.mkdtemp(prefix="lectern-shuffled-")
    for name in TABLE_NAMES:
        df = read_table(spark, odd_dir, name)
        df.orderBy(F.rand(11)).repartition(5).write.parquet(table_path(shuffled, name))
    for report in (catalog.media_summary, catalog.gradebook_report, catalog.student_latest_standing,
                   catalog.filter_options, catalog.late_view_logs):
        want = report(spark, odd_dir)
        got = report(spark, shuffled)
        assert_same_rows(rows_of(spark_rows(want), want.columns), rows_of(spark_rows(got), want.columns),
                         report.__name__)
