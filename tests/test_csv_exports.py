"""CSV exports round-trip into the manifest and records tables."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import functions as F

from lectern.operators import media, viewing
from lectern.operators.gradebook import Gradebooks
from lectern.operators.insights import assignment_means
from lectern.sources.csv_exports import read_gradebook_csvs, read_view_log_csvs

from fixtures import G1_HEADER, G1_ROWS, V1_ROWS, V1_SUMMARY, VIEW_HEADER


def write_csv(folder: str, name: str, header: list[str], rows: list[list]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    return path


def test_view_logs_round_trip_and_summary(spark):
    folder = tempfile.mkdtemp(prefix="lectern-csv-")
    # Made-up titles with a quoted comma and a quoted line break.
    odd = [["Intro, part \"A\"", "1:00", "zoe", "30", "30"], ["Line\nbreak", "2:00", "zoe", "60", "60"]]
    write_csv(folder, "2025-01-01_media-views_X-1.csv", VIEW_HEADER, V1_ROWS + odd)
    files, rows = read_view_log_csvs(spark, folder, course_of=F.lit(7))
    assert [r.header for r in files.collect()] == [VIEW_HEADER]
    got = [r.fields for r in rows.orderBy("line_no").collect()]
    assert got == [["" if v is None else v for v in r] for r in V1_ROWS + odd]
    assert [r.line_no for r in rows.orderBy("line_no").collect()] == list(range(1, len(V1_ROWS) + 3))
    summary = media.media_summary(viewing.view_seconds(viewing.ingest_view_records(files, rows)))
    titles = [r.media_title for r in summary.orderBy("position").collect()]
    assert titles[-2:] == [V1_SUMMARY[-2][0], V1_SUMMARY[-1][0]]
    assert "Intro, part \"A\"" in titles and "Line\nbreak" in titles


def test_gradebook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="lectern-csv-")
    write_csv(folder, "20250101T0000_Grades-X-1.csv", G1_HEADER, G1_ROWS)
    files, rows = read_gradebook_csvs(spark, folder, course_of=F.lit(7))
    got = [r.fields for r in rows.orderBy("row_no").collect()]
    assert got == [["" if v is None else v for v in r] for r in G1_ROWS]
    means = {r.col_ord: r.incl_missing for r in assignment_means(Gradebooks(files, rows).scores).collect()}
    assert means[5] == 56 and means[6] == 58


def test_wide_files_keep_every_cell_blank_or_not(spark):
    folder = tempfile.mkdtemp(prefix="lectern-csv-")
    header = ["a", "b", "c", "", "e, \"f\"", *[""] * 600, "last", ""]
    lines = [["1", "", "3", "", "two\nlines", *[""] * 600, "x", ""], ["cut", "short"], ["9"] * 700]
    write_csv(folder, "wide.csv", header, lines)
    write_csv(folder, "narrow.csv", ["a", ""], [["1", "2"]])
    files, rows = read_gradebook_csvs(spark, folder)
    assert {r.file_name: r.header for r in files.collect()} == {"wide.csv": header, "narrow.csv": ["a", ""]}
    wide = rows.join(files.filter("file_name = 'wide.csv'"), "gradebook_id", "left_semi")
    assert [r.fields for r in wide.orderBy("row_no").collect()] == lines


def test_quotes_inside_unquoted_cells_end_nothing(spark, tmp_path):
    """Made-up records; only a cell that begins with a quote is quoted."""
    (tmp_path / "a.csv").write_text('size,name,note\n5" pipe,6" pipe,end\n"5"" pipe, long","a",""\n,"",x"y"\n"open, to the end\n')
    _, rows = read_gradebook_csvs(spark, str(tmp_path / "a.csv"))
    assert [r.fields for r in rows.orderBy("row_no").collect()] == [
        ['5" pipe', '6" pipe', "end"], ['5" pipe, long', "a", ""], ["", "", 'x"y"'], ["open, to the end\n"],
    ]


def test_a_large_file_is_numbered_alike_by_one_task_and_by_many(spark, tmp_path):
    text = "a,b\n" + "".join(f'{i},"text, {i}"\n' for i in range(5000))
    (tmp_path / "large.csv").write_text(text)
    (tmp_path / "breaks.csv").write_text(text + '5000,"two\nlines"\n5001,last\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        files, rows = read_view_log_csvs(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 8
        found = rows.join(files.select("log_id", "file_name"), "log_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(i + 1, [str(i), f"text, {i}"]) for i in range(5000)]
    assert sorted((r.line_no, r.fields) for r in found if r.file_name == "large.csv") == expected
    assert sorted((r.line_no, r.fields) for r in found if r.file_name == "breaks.csv") == [
        *expected, (5001, ["5000", "two\nlines"]), (5002, ["5001", "last"]),
    ]
