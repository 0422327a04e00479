"""Batch jobs that write the reports as partitioned datasets.

Every job reads raw export tables (a tables folder) and writes Parquet (or
CSV for spreadsheet users) partitioned by ``course_id``. Ingestion jobs are
incremental: a run takes in only records that no complete run has, and what a
stopped run left behind is never read, so it can simply be started again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import insights, media, programs, report, viewing
from lectern.operators.gradebook import Gradebooks, ingest_cells
from lectern.plans import catalog
from lectern.plans.catalog import DEFAULT_CATEGORIES, DEFAULT_SECTION
from lectern.sources.runs import RunTable
from lectern.sources.sheet_files import write_sheets
from lectern.sources.tables import Tables


def _write(
    df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", by: Sequence[str] = ("course_id",)
) -> None:
    """Writes a partitioned dataset; overwriting leaves no partition of an earlier run."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


CELLS_SCHEMA = (
    "course_id bigint, gradebook_id bigint, exported_at timestamp, row_no bigint, col_ord int, "
    "header string, raw string, first_cell string"
)
RECORDS_SCHEMA = "course_id bigint, log_id bigint, line_no bigint, exported_at timestamp, received_at timestamp, " + ", ".join(
    f"{name} string" for name in viewing.VIEW_TEXT_COLUMNS
)
AUDIT_SCHEMA = "log_id bigint, course_id bigint, file_name string, missing_columns array<string>, valid boolean"


def _fresh_records(files: DataFrame, rows: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of these files that no complete run holds, and their keys, each once.

    Only keys are compared; what a record holds is read for the fresh ones.
    """
    record = stored.columns
    keys = rows.select(*record).distinct().join(stored, record, "left_anti").join(files.select(record[0]), record[0], "left_semi")
    return rows.join(keys, record, "left_semi"), keys


def ingest_gradebooks(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Adds the long cells of gradebook records not yet in ``out_dir``.

    Each run adds ``cells`` and then ``keys``, the records it took in; a run that was
    stopped counts for nothing. A record that lands after others of its file is taken in
    by the next run. Read the result with :func:`ingested_cells`.
    """
    t = Tables(spark, tables_dir)
    runs = RunTable(spark, out_dir, last_part="keys")
    rows, keys = _fresh_records(t.gradebook_files, t.gradebook_rows, runs.read("keys", "gradebook_id bigint, row_no bigint"))
    cells = ingest_cells(t.gradebook_files, rows).select(*spark.createDataFrame([], CELLS_SCHEMA).columns)
    runs.add({"cells": cells, "keys": keys})


def ingested_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cells that :func:`ingest_gradebooks` has stored so far."""
    return RunTable(spark, out_dir, last_part="keys").read("cells", CELLS_SCHEMA)


def ingest_view_logs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Adds the typed records of viewing logs not yet in ``out_dir``.

    Each run adds ``records``, their ``keys`` and then ``files``, the header audit of the
    files not met before; invalid ones are quarantined there with their missing columns.
    ``file_seq`` is not stored, as late files renumber a course; readers derive it from
    the manifest.
    """
    t = Tables(spark, tables_dir)
    runs = RunTable(spark, out_dir)
    audit = viewing.header_audit(t.view_log_files)
    rows, keys = _fresh_records(audit.filter("valid"), t.view_rows, runs.read("keys", "log_id bigint, line_no bigint"))
    records = viewing.ingest_view_records(t.view_log_files, rows).drop("file_seq")
    new = audit.join(runs.read("files", "log_id bigint"), "log_id", "left_anti")
    runs.add({"records": records, "keys": keys, "files": new})


def ingested_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed records that :func:`ingest_view_logs` has stored so far."""
    return RunTable(spark, out_dir).read("records", RECORDS_SCHEMA)


def quarantined_view_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Viewing logs kept out for lack of required columns, each once."""
    return RunTable(spark, out_dir).read("files", AUDIT_SCHEMA).filter(~F.col("valid")).drop("valid")


def write_media_summary(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Validates headers, quarantines bad records, and writes the media summary.

    Writes ``header_audit``, ``time_rejects`` and ``summary`` under ``out_dir``.
    The typed records are persisted once and feed both the rejects and the
    summary.
    """
    t = Tables(spark, tables_dir)
    audit = viewing.header_audit(t.view_log_files)
    audit.write.mode("overwrite").parquet(f"{out_dir}/header_audit")
    records = viewing.ingest_view_records(t.view_log_files, t.view_rows).persist()
    try:
        _write(viewing.time_rejects(records), f"{out_dir}/time_rejects")
        _write(media.media_summary(viewing.view_seconds(records)), f"{out_dir}/summary")
    finally:
        records.unpersist()


def write_media_report(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "csv") -> None:
    """One report folder per course, rows in position order, for spreadsheet users."""
    out = catalog.media_report_export(spark, tables_dir)
    _write(out.repartition("course_id").sortWithinPartitions("course_id", "position"), out_dir, fmt=fmt)


def write_gradebook_clean(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The cleaned cells, partitioned by course."""
    t = Tables(spark, tables_dir)
    clean = Gradebooks(t.gradebook_files, t.gradebook_rows).clean
    _write(clean.select("course_id", "gradebook_id", "row_no", "col_ord", "header", "raw", "first_cell"), out_dir)


def write_gradebook_report(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> None:
    """One cleaned report per gradebook export, each in a folder of its own under its course."""
    t = Tables(spark, tables_dir)
    gb = Gradebooks(t.gradebook_files, t.gradebook_rows)
    courses = t.gradebook_files.select("gradebook_id", "course_id")
    out = report.gradebook_report(gb).join(courses, "gradebook_id")
    ordered = out.repartition("course_id", "gradebook_id").sortWithinPartitions("gradebook_id", "position", "col_ord")
    _write(ordered, out_dir, fmt=fmt, by=("course_id", "gradebook_id"))


def write_gradebook_report_wide(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Every gradebook's report as a spreadsheet file, with a column per header of that gradebook.

    Writes ``course_id=<id>/gradebook_id=<id>.csv`` below ``out_dir``, all in one job.
    """
    t = Tables(spark, tables_dir)
    _write_gradebook_sheets(Gradebooks(t.gradebook_files, t.gradebook_rows), out_dir)


def _write_gradebook_sheets(gb: Gradebooks, out_dir: str) -> None:
    sheets = report.sheets(gb)
    shown = F.zip_with("values", "texts", lambda value, text: F.coalesce(value.cast("string"), text))
    number = F.when(F.col("position") == 0, F.lit("position")).otherwise(F.col("position").cast("string"))
    write_sheets(
        sheets.select(
            F.format_string("course_id=%d", "course_id").alias("folder"),
            F.format_string("gradebook_id=%d", "gradebook_id").alias("sheet"),
            "position",
            F.concat(F.array(number, F.col("row_title")), shown).alias("cells"),
        ),
        out_dir,
    )


def write_by_course(
    spark: SparkSession, tables_dir: str, out_dir: str, report_of: Callable[[SparkSession, str], DataFrame]
) -> None:
    """Any report of the catalog that has a course, partitioned by it.

    The report is made afresh from all exports, so late ones take their place in it.
    """
    _write(report_of(spark, tables_dir), out_dir)


def write_delivery_gaps(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The check of all deliveries, partitioned by kind, as lost files have no course."""
    _write(catalog.delivery_gaps(spark, tables_dir), out_dir, by=("kind",))


def publish_course_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Publishes each course's latest gradebook sheet and media report; returns the run's folder.

    A run writes ``gradebooks``, ``media`` and then ``published``, the list of what there
    is per course, to a new folder below ``out_dir``. Without the list a run was stopped.
    If one kind of report fails, the other is still published: the list shows ``failed``,
    and the error is raised once the list is written.
    """
    folder = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    writers = {
        "gradebook": lambda: _write_gradebook_sheets(programs.latest_exports(Tables(spark, tables_dir)), f"{folder}/gradebooks"),
        "media": lambda: write_media_report(spark, tables_dir, f"{folder}/media"),
    }
    published = catalog.publish_course_reports(spark, tables_dir)
    errors = []
    for kind, write in writers.items():
        try:
            write()
        except Exception as error:
            errors.append(error)
            failed = F.col(f"{kind}_status") == "written"
            published = published.withColumns({
                f"{kind}_status": F.when(failed, "failed").otherwise(F.col(f"{kind}_status")),
                f"{kind}_lines": F.when(failed, 0).otherwise(F.col(f"{kind}_lines")),
            })
    published.write.parquet(f"{folder}/published")
    if errors:
        raise ExceptionGroup("some course reports were not published", errors)
    return folder


def write_file_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the gradebook file audit and a quarantine list of unusable files."""
    t = Tables(spark, tables_dir)
    audit = insights.file_audit(t.gradebook_files, t.gradebook_rows).persist()
    try:
        _write(audit, f"{out_dir}/audit")
        _write(audit.filter(~F.col("usable")), f"{out_dir}/quarantine")
    finally:
        audit.unpersist()


def run_gradebook_dashboard(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    section: str | None = DEFAULT_SECTION,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
) -> None:
    """The dashboard job: clean, filter, then write KPIs, means, correlations and status.

    Cleaning and points use the whole gradebook; the outputs cover the
    chosen section's students and categories' columns.
    """
    t = Tables(spark, tables_dir)
    gb = Gradebooks(t.gradebook_files, t.gradebook_rows)
    courses = t.gradebook_files.select("gradebook_id", "course_id")
    cols = insights.filter_categories(gb.assignments, categories)
    scores = insights.filter_section(gb.scores, section).join(
        cols.select("gradebook_id", "col_ord"), ["gradebook_id", "col_ord"], "left_semi"
    )
    outputs = {
        "kpis": insights.kpis(gb, section, categories),
        "means": insights.dashboard_means(gb, section, categories),
        "correlations": insights.correlations(insights.filter_section(gb.completed_work(cols), section), cols),
        "status": insights.status_matrix(scores, cols),
    }
    for name, df in outputs.items():
        _write(df.join(courses, "gradebook_id"), f"{out_dir}/{name}")


def upsert_standing(spark: SparkSession, tables_dir: str, standing_dir: str) -> str:
    """Merges the exports' student records into the current-standing table.

    Each run writes a new snapshot folder; the newest complete snapshot is the
    table. The merge keeps, per (course_id, student_id), the record of the
    latest export, so an older export arriving late never wins and rerunning
    on the same files writes the same rows. Returns the snapshot path.
    """
    t = Tables(spark, tables_dir)
    gb = Gradebooks(t.gradebook_files, t.gradebook_rows)
    candidates = programs.standing_candidates(gb.records)
    current = latest_snapshot(spark, standing_dir)
    if current is not None:
        candidates = candidates.unionByName(current.select(*candidates.columns))
    merged = programs.latest_standing(candidates)
    version = _next_version(spark, standing_dir)
    path = f"{standing_dir}/snapshot={version:08d}"
    _write(merged, path)
    return path


def _snapshots(spark: SparkSession, standing_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(standing_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def _next_version(spark: SparkSession, standing_dir: str) -> int:
    versions = _snapshots(spark, standing_dir)
    return (versions[-1] + 1) if versions else 1


def latest_snapshot(spark: SparkSession, standing_dir: str) -> DataFrame | None:
    """The newest complete standing snapshot, or None before the first run."""
    versions = _snapshots(spark, standing_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{standing_dir}/snapshot={versions[-1]:08d}")
