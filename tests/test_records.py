"""Record numbers, constant columns and weeks, worked by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lectern.operators import insights, media
from lectern.operators.gradebook import number_records


def test_records_are_numbered_alike_in_small_blocks_and_in_one(spark):
    rows = [(1, n) for n in (1, 2, 4, 5, 9, 10, 11)] + [(2, n) for n in (3, 30)]
    records = spark.createDataFrame(rows, "gradebook_id long, row_no long")
    expected = [(1, n, i, 6, True) for i, (_, n) in enumerate(rows[:7], 1)] + [(2, 3, 1, 2, False), (2, 30, 2, 2, False)]
    for block in (3, 1000):
        found = number_records(records, block=block).select("gradebook_id", "row_no", "place", "students", "has_points_row")
        assert sorted(map(tuple, found.collect())) == expected


def test_constant_columns_have_no_correlation(spark):
    marks = {1: [(0, 50.0), (1, 10.0), (2, 7.0)], 2: [(0, 50.0), (1, 20.0), (2, 9.0)], 3: [(0, 50.0), (1, 40.0), (2, 8.0)], 4: [(3, 5.0)]}
    work = spark.createDataFrame([(1, n, m) for n, m in marks.items()], "gradebook_id long, row_no long, marks array<struct<col_ord: int, pct: double>>")
    columns = spark.createDataFrame([(1, c) for c in range(4)], "gradebook_id long, col_ord int")
    found = {r.col_ord: (r.n, r.r) for r in insights.discrimination(work, columns).collect()}
    assert found[0] == (3, None) and found[3] == (0, None) and found[1][0] == 3 and abs(found[1][1] - 0.327) < 0.001
    pairs = {(r.col_a, r.col_b): (r.n, r.r) for r in insights.correlations(work, columns).collect()}
    assert len(pairs) == 16 and pairs[0, 1] == (3, None) and pairs[3, 1] == (0, None) and pairs[1, 1] == (3, 1.0)
    assert pairs[1, 2] == pairs[2, 1] and abs(pairs[1, 2][1] - 0.327) < 0.001


def test_weeks_begin_on_monday_in_utc_in_any_session_time_zone(spark):
    days = spark.createDataFrame([("2026-03-01 23:30:00",), ("2026-03-02 00:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    exported = days.select(F.to_timestamp(F.concat("t", F.lit("+00:00"))).alias("exported_at"))
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.week for r in exported.select(media.export_week("exported_at").alias("week")).collect()] == [dt.date(2026, 2, 23), dt.date(2026, 3, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
