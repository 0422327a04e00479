"""One CSV file per sheet, each with its own columns."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from lectern.sources.sheet_files import write_sheets


def read(path):
    with open(path, newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


def files_in(path):
    return sorted(os.path.relpath(os.path.join(folder, f), path) for folder, _, files in os.walk(path) for f in files if not f.startswith("."))


def test_sheets_keep_their_own_columns_and_order(spark, tmp_path):
    sheets = {("a", "1"): [["x.y", "x.y", 'say "hi"'], ["1", "", "two\nlines"]], ("a", "2"): [["é"]] + [[str(i)] for i in range(500)], ("b", "1"): [[]]}
    rows = [(*key, i, cells) for key, lines in sheets.items() for i, cells in enumerate(lines)]
    df = spark.createDataFrame(rows[::-1], "folder string, sheet string, position int, cells array<string>")
    for _ in range(2):
        write_sheets(df, str(tmp_path))
    assert files_in(tmp_path) == ["a/1.csv", "a/2.csv", "b/1.csv"]
    assert all(read(tmp_path / folder / f"{sheet}.csv") == lines for (folder, sheet), lines in sheets.items())


def test_a_failed_job_leaves_no_part_of_a_sheet(spark, tmp_path):
    df = spark.range(20_000).select(
        F.lit("a").alias("folder"), (F.col("id") % 3).cast("string").alias("sheet"), F.col("id").alias("position"),
        F.array(F.when(F.col("id") == 19_999, F.raise_error(F.lit("stopped for the test"))).otherwise(F.lit("x" * 99))).alias("cells"),
    )
    with pytest.raises(Exception, match="stopped for the test"):
        write_sheets(df, str(tmp_path))
    assert files_in(tmp_path) == []
