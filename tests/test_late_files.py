"""The late-file range join against a brute-force count over all file pairs."""

from __future__ import annotations

import datetime as dt
import random

from lectern.operators.viewing import late_files


def _brute_force(files):
    out = {}
    for f in files:
        n = sum(
            1 for g in files
            if g[1] == f[1] and g[3] < f[3] and (g[2] > f[2] or (g[2] == f[2] and g[0] > f[0]))
        )
        if n:
            delay = (f[3] - f[2]).total_seconds()
            out[f[0]] = (n, int(delay))
    return out


def test_late_files_match_all_pairs(spark):
    # Made-up manifests: three courses, long and negative delays, equal export times.
    rng = random.Random(5)
    t0 = dt.datetime(2025, 1, 1)
    files = []
    for log_id in range(60):
        course = rng.choice([1, 2, 3])
        exported = t0 + dt.timedelta(hours=rng.randrange(0, 24 * 60))
        if log_id % 10 == 0:
            exported = files[-1][2] if files else exported
        kind = rng.random()
        if kind < 0.7:
            received = exported + dt.timedelta(minutes=rng.randrange(1, 600))
        elif kind < 0.9:
            received = exported + dt.timedelta(days=rng.randrange(1, 400), seconds=rng.randrange(0, 86400))
        else:
            received = exported - dt.timedelta(hours=rng.randrange(1, 500))
        files.append((log_id, course, exported, received))
    df = spark.createDataFrame(
        [(f[0], f[1], f"f{f[0]}.csv", f[2], f[3], ["Media Name"]) for f in files],
        "log_id long, course_id long, file_name string, exported_at timestamp, received_at timestamp, "
        "header array<string>",
    )
    got = {r.log_id: (r.overtaken_by, r.delay_s) for r in late_files(df).collect()}
    assert got == _brute_force(files)
    assert got
