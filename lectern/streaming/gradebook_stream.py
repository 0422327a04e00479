"""Gradebook exports ingested continuously into the long cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators.gradebook import ingest_cells
from lectern.plans.jobs import CELLS_SCHEMA
from lectern.sources.tables import Tables
from lectern.streaming.arrivals import ExportStream, replay_arrivals, run_folder


class GradebookIngestStream(ExportStream):
    """Appends the cells of every record once, sorted by course."""

    key, line = "gradebook_id", "row_no"
    result_schemas = {"cells": CELLS_SCHEMA}

    def results(self, files: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
        columns = self.spark.createDataFrame([], CELLS_SCHEMA).columns
        return {"cells": ingest_cells(files, records).select(*columns)}

    def result(self) -> DataFrame:
        return self.runs.read("cells", CELLS_SCHEMA)


def gradebook_ingest_stream(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Replays the gradebook exports as arrivals and returns the ingested cell table.

    The final table equals the batch ingestion of the same exports, row for row.
    """
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "gradebook_ingest_stream")
    job = GradebookIngestStream(spark, root, t.gradebook_files.schema, t.gradebook_rows.schema)
    replay_arrivals(job, t.gradebook_files, t.gradebook_rows, slices)
    return job.result()
