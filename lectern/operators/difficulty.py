"""How hard assignments are, whoever handed them in.

A plain mean flatters work that only strong students did. Here each student and each
assignment gets a number, so that their sums come as close as possible, in squares, to the
percentages of completed work. An assignment's expected mean is then taken over all
students that completed work ties to it, directly or through others.

The students' numbers are eliminated within their own records: what remains is one
equation per assignment. Every task folds its records into sums per pair of columns, and
only these, at most the square of a gradebook's width, are solved in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOLVED_SCHEMA = "gradebook_id bigint, col_ord int, n bigint, mean_pct double, group_students bigint, expected_pct double"


def pair_sums(work: DataFrame) -> DataFrame:
    """Sums over records for every pair of columns completed together, each column with itself included.

    ``work`` holds each record's completed percentages as ``marks``. ``weight`` sums one
    share of a record per pair; ``n``, ``total`` and ``excess`` (over the record's own
    mean) belong to the column and stand beside its pair with itself, as do ``heads`` and
    ``head_means``, the records that begin with this column and the sum of their means.
    """
    size = F.size("marks")
    mean = F.aggregate("marks", F.lit(0.0), lambda total, m: total + m["pct"]) / size

    def with_all(m: Column) -> Column:
        def pair(other: Column) -> Column:
            own = m["col_ord"] == other["col_ord"]
            head = own & (m["col_ord"] == F.col("marks")[0]["col_ord"])
            return F.struct(
                m["col_ord"].alias("col_a"), other["col_ord"].alias("col_b"), (1.0 / size).alias("weight"),
                F.when(own, 1).otherwise(0).alias("n"),
                F.when(own, m["pct"]).otherwise(0.0).alias("total"),
                F.when(own, m["pct"] - F.col("mean")).otherwise(0.0).alias("excess"),
                F.when(head, 1).otherwise(0).alias("heads"),
                F.when(head, F.col("mean")).otherwise(0.0).alias("head_means"),
            )

        return F.transform("marks", pair)

    sums = ["weight", "n", "total", "excess", "heads", "head_means"]
    return (
        work.filter(size > 0)
        .withColumn("mean", mean)
        .select("gradebook_id", F.inline(F.flatten(F.transform("marks", with_all))))
        .groupBy("gradebook_id", "col_a", "col_b")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def solve(sums: pd.DataFrame) -> pd.DataFrame:
    """The expected means of one gradebook's columns from its pair sums."""
    columns, a = np.unique(sums["col_a"], return_inverse=True)
    b = np.searchsorted(columns, sums["col_b"])
    weight = np.zeros((len(columns), len(columns)))
    weight[a, b] = sums["weight"]
    own = sums[sums["col_a"] == sums["col_b"]].sort_values("col_a")
    n, total, excess, heads, head_means = (own[c].to_numpy() for c in ("n", "total", "excess", "heads", "head_means"))
    students, expected = np.zeros(len(columns), dtype=np.int64), np.zeros(len(columns))
    left = np.ones(len(columns), dtype=bool)
    while left.any():
        group = np.zeros(len(columns), dtype=bool)
        group[np.flatnonzero(left)[0]] = True
        while (wider := (weight[group] > 0).any(axis=0)).sum() > group.sum():
            group = wider
        shares = weight[np.ix_(group, group)]
        # Columns' numbers may all be moved by the same amount, so the shortest solution is taken.
        number = np.linalg.lstsq(np.diag(n[group]) - shares, excess[group], rcond=None)[0]
        records = heads[group].sum()
        record_mean = (head_means[group].sum() - shares.diagonal() @ number) / records
        students[group], expected[group] = records, record_mean + number
        left &= ~group
    return pd.DataFrame(
        {"gradebook_id": sums["gradebook_id"].iloc[0], "col_ord": columns, "n": n, "mean_pct": total / n,
         "group_students": students, "expected_pct": expected}
    )


def assignment_difficulty(work: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per assignment column: completed cells, their mean, and the mean had all tied students done it."""
    solved = pair_sums(work).groupBy("gradebook_id").applyInPandas(solve, SOLVED_SCHEMA)
    columns = assignments.select("gradebook_id", "col_ord")
    return columns.join(solved, ["gradebook_id", "col_ord"], "left").na.fill(0, ["n", "group_students"])
