"""Raw CSV exports read into the manifest and records tables.

Gradebook and viewing-log exports are CSV files whose columns differ per
file, so they are read positionally (no header binding): every record becomes
an array of cell texts, the file's first record is its header, and the rest
are numbered in file order.

A large file is read by many tasks, each with a range of its lines. Lines are
numbered within their range, and the counts of the ranges before are added. Only
files with a line break inside a quoted cell are read in one piece each.

The result has the shape of the ``*_files`` / ``*_rows`` tables, so every
report runs on freshly landed CSV files as well. Files may be of any width, and
each record keeps its own number of cells, so truncated records stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A cell is quoted only if it begins with a quote; a doubled quote stands for one.
_QUOTED = r'"(?:[^"]++|"")*+'
_PLAIN = r'[^",][^,]*+'
_CELL = rf'(?s),({_QUOTED}"?+[^,]*+|{_PLAIN}|)'
# A line whose last cell is quoted and still open, so that its record goes on.
_GOES_ON = rf'^(?:(?:{_QUOTED}"[^,]*+|{_PLAIN})?+,)*+{_QUOTED}$'
_BYTE_ORDER_MARK = "\ufeff"


def record_cells(text: Column) -> Column:
    """The cells of a CSV record."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CELL), F.lit(1))

    def unquoted(cell: Column) -> Column:
        inner = F.regexp_replace(cell, rf'(?s)^"((?:[^"]++|"")*+)"?+', "$1")
        return F.when(cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)

    return F.transform(cells, unquoted)


def _with_file(records: DataFrame, text: Column) -> DataFrame:
    """Each record's text with its file, the start of the file range it was read with, and its order there."""
    return records.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.ltrim(text, F.lit(_BYTE_ORDER_MARK)).alias("text"),
    )


def _whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of files that are read in one piece each, line breaks within cells included."""
    # Any second cell makes a record too wide for the schema, which then hands over its text.
    raw = (
        spark.read.schema("first string, text string")
        .option("columnNameOfCorruptRecord", "text")
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("maxCharsPerColumn", -1)
        .option("encoding", "UTF-8")
        .csv(paths)
    )
    quoted = F.concat(F.lit('"'), F.replace("first", F.lit('"'), F.lit('""')), F.lit('"'))
    return _with_file(raw, F.regexp_replace(F.coalesce("text", quoted, F.lit("")), r"[\r\n]+$", ""))


def _read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every record's text and cells, and its number ``_k`` in the file, from 0."""
    lines = _with_file(spark.read.text(paths).filter("value != ''"), F.col("value"))
    going_on = lines.filter(F.col("text").rlike(_GOES_ON)).select("file_path").distinct()
    in_one_piece = [r["file_path"] for r in going_on.collect()]  # names of files, as Spark lists them anyway
    if in_one_piece:
        chosen = F.col("file_path").isin(in_one_piece)
        lines = lines.filter(~chosen).union(_whole_files(spark, paths).filter(chosen))

    piece = ["file_path", "range_start"]
    earlier = Window.partitionBy("file_path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy(piece).agg(F.count("*").alias("n")).select(
        *piece, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy(piece).orderBy("_seq"))
    return (
        lines.withColumn("_place", place)
        .join(before, piece)
        .withColumn("_k", F.col("_before") + F.col("_place") - 1)
        .withColumn("fields", record_cells(F.col("text")))
    )


def read_csv_exports(
    spark: SparkSession,
    paths: str | list[str],
    id_name: str,
    line_name: str,
    first_line: int,
    course_of: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(manifest, records) for CSV export files.

    The file id is a hash of the file path; ``course_of`` maps ``file_name``
    to a course id (NULL by default). Export and arrival times are the file's
    modification time. Records are numbered from ``first_line`` after the
    header, in file order.
    """
    numbered = _read_records(spark, paths).withColumn(id_name, F.xxhash64("file_path"))
    course = course_of if course_of is not None else F.lit(None).cast("long")
    manifest = numbered.filter(F.col("_k") == 0).select(
        id_name,
        course.cast("long").alias("course_id"),
        "file_name",
        F.col("modified_at").alias("exported_at"),
        F.col("modified_at").alias("received_at"),
        F.col("fields").alias("header"),
    )
    records = numbered.filter(F.col("_k") >= 1).select(
        id_name, (F.col("_k") - 1 + first_line).cast("long").alias(line_name), "fields"
    )
    return manifest, records


def read_gradebook_csvs(spark: SparkSession, paths: str | list[str], course_of: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Gradebook CSV files as (gradebook_files, gradebook_rows); rows count from 0."""
    return read_csv_exports(spark, paths, "gradebook_id", "row_no", 0, course_of)


def read_view_log_csvs(spark: SparkSession, paths: str | list[str], course_of: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Viewing-log CSV files as (view_log_files, view_rows); lines count from 1."""
    return read_csv_exports(spark, paths, "log_id", "line_no", 1, course_of)
