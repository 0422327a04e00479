"""Small hand-made export tables with known answers.

All names and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from lectern.sources.tables import table_path

VIEW_HEADER = ["Media Name", "Duration", "User Name", "Total View Time", "Average View Time"]

# A viewing log covering natural order, a repeat viewer, conflicting and zero
# durations, over-watching and blank cells.
V1_ROWS = [
    ["Lecture 10", "10:00", "ana", "5:00", "2:30"],
    ["Lecture 2", "1:00:00", "ana", "30:00", "30:00"],
    ["Lecture 2", "1:00:00", "ben", "1:30:00", "45:00"],
    ["Lecture 2", "30:00", "ana", "15:00", "15:00"],
    ["lecture 1", "", "ana", "60", "60"],
    ["lecture 1", "2:00", "", "1:00", ""],
    ["Lecture 10", "10:00", "ben", "", ""],
    ["", "5:00", "cy", "5:00", "5:00"],
    ["Intro", "0", "cy", "0", "0"],
]

# Expected media summary of V1: title, position, duration, viewers, avg %, total %,
# total time, avg time, avg total time.
V1_SUMMARY = [
    ("Intro", 1, 0.0, 1.0, 0.0, None, 0.0, 0.0, 0.0),
    ("lecture 1", 2, 0.0, 1.0, 0.5, 1.0, 120.0, 30.0, 60.0),
    ("Lecture 2", 3, 3600.0, 2.0, 0.8333333333, 0.9, 8100.0, 1800.0, 2700.0),
    ("Lecture 10", 4, 600.0, 2.0, 0.25, 0.25, 300.0, 75.0, 150.0),
    ("Grand Total", 5, 1050.0, 1.5, 0.3958333333, 0.7166666667, 2130.0, 476.25, 727.5),
    ("Average Video Length and Watch Time", 6, 1050.0, None, 0.3958333333, 0.7166666667, 2130.0, 476.25, 727.5),
]

G1_HEADER = [
    "Student", "ID", "SIS User ID", "SIS Login ID", "Section", "Quiz: One (101)", "HW-1 (102)",
    "Final Project (103)", "Survey (104)", "Bonus (105)", "Current Score", "Current Grade", "Final Grade",
]

# A gradebook with metadata and points rows, identity columns, excused and
# text scores, a column only the test student scored, and a test student.
G1_ROWS = [
    [None, "", "", "", "", "Manual Posting", "", "", "", "", "", "", ""],
    ["    Points Possible", "", "", "", "", "10", "20", "2000", "5", "0", "(read only)", "(read only)", "(read only)"],
    ["Ames, A", "1", "s1", "l1", "101", "10", "18", "1800", "0", "2", "95", "A", "A"],
    ["Boyd, B", "2", "s2", "l2", "101", "8", "EX", "1,200", "", "", "80", "B", "B"],
    ["Cruz, C", "3", "s3", "l3", "102", "0", "10", "1000", "0", "", "40", "F", "F"],
    ["Diaz, D", "4", "s4", "l4", "102", "6", "14%", "-", "", "1", "55", "F", "f"],
    ["Eng, E", "5", "s5", "l5", "102", "4", "16", "", "", "", "30", "", ""],
    ["Student, Test", "6", "", "", "101", "10", "20", "2000", "5", "", "100", "A", "A"],
]

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def write_tables(spark: SparkSession, view_logs: list[tuple], gradebooks: list[tuple], courses=(10, 20)) -> str:
    """Writes a tables folder and returns its path.

    ``view_logs`` items: (log_id, course_id, header, rows, exported_at, received_at).
    ``gradebooks`` items: (gradebook_id, course_id, header, rows, exported_at).
    """
    root = tempfile.mkdtemp(prefix="lectern-fixture-", dir=os.environ.get("TMPDIR", "/tmp"))
    vf = [(lid, cid, f"log{lid}.csv", exp, rcv, header) for lid, cid, header, _, exp, rcv in view_logs]
    vr = [(lid, i + 1, row) for lid, _, _, rows, _, _ in view_logs for i, row in enumerate(rows)]
    gf = [(gid, cid, f"gb{gid}.csv", exp, exp, header) for gid, cid, header, _, exp in gradebooks]
    gr = [(gid, i, row) for gid, _, _, rows, _ in gradebooks for i, row in enumerate(rows)]
    schemas = {
        "view_log_files": ("log_id bigint, course_id bigint, file_name string, exported_at timestamp, "
                           "received_at timestamp, header array<string>", vf),
        "view_rows": ("log_id bigint, line_no bigint, fields array<string>", vr),
        "gradebook_files": ("gradebook_id bigint, course_id bigint, file_name string, exported_at timestamp, "
                            "received_at timestamp, header array<string>", gf),
        "gradebook_rows": ("gradebook_id bigint, row_no bigint, fields array<string>", gr),
        "courses": ("course_id bigint, course_code string, title string, term_code string, campus string",
                    [(c, f"C-{c}", f"Course {c}", "2025-SP", None) for c in courses]),
        "course_terms": ("term_code string, term_name string, starts_at timestamp, ends_at timestamp",
                         [("2025-SP", "Spring 2025", T0, T0 + dt.timedelta(days=100))]),
    }
    for name, (schema, rows) in schemas.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))
    return root
