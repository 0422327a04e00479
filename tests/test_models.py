"""Fail-risk model quality on held-out courses; k-means against a brute-force version."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lectern.modeling import fail_risk, score_clusters
from lectern.session import work_root

from compare import data_root


def test_fail_risk_beats_chance_on_held_out_courses(spark):
    scored = fail_risk.fail_risk_model(spark, os.path.join(data_root(), "sf0.1"))
    auc = fail_risk.held_out_auc(scored.withColumn("label", scored.is_f.cast("double")))
    assert auc > 0.8
    assert scored.count() == scored.select("gradebook_id", "row_no").distinct().count()


def _lloyd(points: dict[int, np.ndarray], k: int):
    ids = sorted(points)
    means = {i: points[i].mean() for i in ids}
    order = sorted(ids, key=lambda i: (means[i], i))
    n = len(order)
    kk = min(k, n)
    seeds = [order[int(np.floor((c + 0.5) * n / kk))] for c in range(kk)]
    cents = {c: points[s].copy() for c, s in enumerate(seeds)}

    def assign():
        out = {}
        for i in ids:
            d = [(float(((points[i] - cents[c]) ** 2).sum()), c) for c in sorted(cents)]
            out[i] = min(d)[1]
        return out

    members = assign()
    before = None
    while members != before:
        before = members
        for c in list(cents):
            group = [points[i] for i in ids if members[i] == c]
            if group:
                cents[c] = np.mean(group, axis=0)
        members = assign()
    return members


def test_kmeans_matches_brute_force(spark):
    work_root(spark)
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for gid, n_students, n_cols in ((1, 12, 4), (2, 5, 3), (3, 2, 2)):
        pts = {}
        for r in range(n_students):
            centre = rng.choice([30.0, 60.0, 90.0])
            v = np.round(centre + rng.normal(0, 8, n_cols), 3)
            pts[r] = v
            rows += [(gid, r, c, float(v[c])) for c in range(n_cols)]
        expected[gid] = _lloyd(pts, 3)
    cells = spark.createDataFrame(rows, "gradebook_id long, row_no long, col_ord int, x double")
    members, _ = score_clusters.kmeans(cells, 3)
    got = {(r.gradebook_id, r.row_no): r.cluster for r in members.collect()}
    for gid, m in expected.items():
        for r, c in m.items():
            assert got[(gid, r)] == c, (gid, r)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_clusters_cover_latest_gradebooks(spark, folder):
    out = score_clusters.student_score_clusters(spark, os.path.join(data_root(), folder))
    rows = out.collect()
    assert rows and all(0 <= r.cluster < 3 for r in rows)
    by_gb = {}
    for r in rows:
        by_gb.setdefault(r.gradebook_id, {}).setdefault(r.cluster, r.cluster_mean_pct)
    for clusters in by_gb.values():
        means = [clusters[c] for c in sorted(clusters)]
        assert means == sorted(means)


def test_a_round_shuffles_sums_not_students(spark):
    students = spark.range(100).selectExpr("id % 4 AS gradebook_id", "id AS row_no", "array(id * 1.0D, 5.0D) AS x")
    centres = spark.range(4).selectExpr("id AS gradebook_id", "array(array(10.0D, 5.0D), array(90.0D, 5.0D)) AS centres")
    plan = score_clusters.next_centres(students, centres)._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in plan[plan.rindex("Exchange hashpartitioning"):]
