"""The media summary kept current while viewing logs arrive.

Each micro-batch stores what its new records add: per-title partial sums (see
:func:`lectern.operators.media.partial_metrics`), numbers for viewers not met before, and
each title's viewers as bitmaps over these numbers (:mod:`lectern.operators.viewer_sets`).
It then merges sums and bitmaps of the courses it touched and overwrites just those
partitions of the summary. The order of arrival does not matter: the first record of a title is a
minimum over (exported_at, log_id, line_no) and every other figure is a sum or a
distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import media, viewer_sets, viewing
from lectern.sources.tables import Tables
from lectern.streaming.arrivals import ExportStream, replay_arrivals, run_folder

SUMMARY_SCHEMA = "course_id bigint, position int, row_kind string, media_title string, " + ", ".join(
    f"{m} double" for m in media.METRIC_COLUMNS
)
PARTIALS_SCHEMA = (
    "course_id bigint, media_name string, "
    "first struct<exported_at: timestamp, log_id: bigint, line_no: bigint, duration_s: bigint>, "
    "records bigint, ratio_n bigint, ratio_sum double, total_sum bigint, duration_sum bigint, avg_sum bigint"
)


class MediaSummaryStream(ExportStream):
    """Stores partial sums and sets of viewers per batch and publishes the summary per course."""

    key, line = "log_id", "line_no"
    result_schemas = {
        "partials": PARTIALS_SCHEMA,
        "numbers": viewer_sets.NUMBERS_SCHEMA,
        "viewers": viewer_sets.SETS_SCHEMA,
    }
    # A row per title, not per record. Records that add to no title change no summary.
    changes = "partials"

    def __init__(self, spark: SparkSession, root: str, file_schema, row_schema):
        super().__init__(spark, root, file_schema, row_schema)
        self.summary = f"{root}/summary"

    def typed(self, files: DataFrame, rows: DataFrame) -> DataFrame:
        return viewing.timed_texts(viewing.view_texts(files, rows)).drop("file_seq", "received_at")

    def results(self, files: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
        views = viewing.with_ratio(records)
        named = media.summary_input(views).filter("user_name is not null")
        viewers = self.worked_out_once(named.select("course_id", "media_name", "user_name").distinct())
        known = self.runs.read("numbers", viewer_sets.NUMBERS_SCHEMA)
        new = self.worked_out_once(viewer_sets.number_viewers(viewers, known))
        return {
            "partials": media.partial_metrics(views),
            "numbers": new,
            "viewers": viewer_sets.viewer_sets(viewers, known.unionByName(new)),
        }

    def fold(self, part: str, rows: DataFrame) -> DataFrame:
        if part == "partials":
            return media.merge_partials(rows)
        return viewer_sets.merge_sets(rows) if part == "viewers" else super().fold(part, rows)

    def publish(self, courses: DataFrame) -> None:
        partials = self.runs.read("partials", PARTIALS_SCHEMA).join(courses, "course_id", "left_semi")
        sets = self.runs.read("viewers", viewer_sets.SETS_SCHEMA).join(courses, "course_id", "left_semi")
        counts = viewer_sets.count_viewers(viewer_sets.merge_sets(sets))
        metrics = media.metrics_from_partials(media.merge_partials(partials), counts)
        media.summary_from_metrics(metrics).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("course_id").parquet(self.summary)

    def result(self) -> DataFrame:
        found = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.summary)
        return found.select(*self.spark.createDataFrame([], SUMMARY_SCHEMA).columns)


def media_summary_stream(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Replays the viewing logs as arrivals and returns the streamed summary.

    The final table equals the batch media summary over the same logs.
    """
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "media_summary_stream")
    job = MediaSummaryStream(spark, root, t.view_log_files.schema, t.view_rows.schema)
    replay_arrivals(job, t.view_log_files, t.view_rows, slices)
    return job.result()
