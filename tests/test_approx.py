"""Approximate reports stay within their stated error of the exact figures."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lectern.operators import media
from lectern.plans import catalog


def test_approx_viewers_within_error(spark, sf001):
    approx = {(r.course_id, r.media_title): r.approx_viewers
              for r in catalog.media_unique_viewers_approx(spark, sf001).collect()}
    exact = {(r.course_id, r.media_title): r.unique_viewers
             for r in catalog.media_unique_viewers(spark, sf001).collect()}
    views = media.summary_input(catalog.Context(spark, sf001).views)
    for r in views.groupBy("course_id").agg(F.count_distinct("user_name").alias("n")).collect():
        exact[(r.course_id, None)] = r.n
    assert set(approx) == set(exact)
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)
    assert all(approx[k] == exact[k] for k in exact if exact[k] < 100)


def test_approx_quantiles_are_values_near_the_exact_rank(spark, sf001):
    q = {(r.course_id, r.media_title): r for r in catalog.media_view_ratio_quantiles_approx(spark, sf001).collect()}
    views = media.summary_input(catalog.Context(spark, sf001).views).filter(F.col("view_ratio").isNotNull())
    lists = views.groupBy("course_id", "media_name").agg(F.sort_array(F.collect_list("view_ratio")).alias("v"))
    checked = 0
    for r in lists.collect():
        got = q[(r.course_id, r.media_name)]
        values = r.v
        n = len(values)
        assert got.n == n
        for p, value in ((0.25, got.q25), (0.5, got.q50), (0.75, got.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        checked += 1
    assert checked > 0
