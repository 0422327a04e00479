"""Per-video audience and watch-time metrics, and the media summary report.

Input is the output of :func:`lectern.operators.viewing.view_seconds`. Every
metric is keyed by (course_id, media_name), matched exactly. All aggregates
are algebraic (partial aggregation before the shuffle), except distinct
viewer counts, which shuffle on (course, title, viewer) and so spread a hot
video across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.clock import clock_text, day_fraction
from lectern.functions.naming import natural_sort_key

# Metric columns of the media summary, in report order.
METRIC_COLUMNS = [
    "video_duration_s",
    "unique_viewers",
    "avg_view_pct",
    "total_view_pct",
    "total_view_time_s",
    "avg_view_time_s",
    "avg_total_view_time_s",
]

# Titles of the two footer rows, and their row kinds.
GRAND_TOTAL_TITLE = "Grand Total"
AVERAGE_TITLE = "Average Video Length and Watch Time"


def summary_input(views: DataFrame) -> DataFrame:
    """Records the summary uses: valid clock times and a non-null title."""
    return views.filter(F.col("valid_times") & F.col("media_name").isNotNull())


def record_order_key() -> F.Column:
    """A number that orders a course's records: file sequence, then line number.

    One decimal holds every ``file_seq`` and every 64-bit ``line_no``, so
    first-record lookups stay hash aggregates.
    """
    per_file = F.lit(str(10**20)).cast("decimal(21,0)")
    return F.col("file_seq").cast("decimal(10,0)") * per_file + F.col("line_no").cast("decimal(20,0)")


def viewer_totals(views: DataFrame) -> DataFrame:
    """One row per (course_id, media_name, user_name) with the sums the viewing reports are made from.

    ``records`` counts all records, untitled and rejected ones too; ``valid`` and
    the sums take those with valid clock times.
    """
    ok = F.col("valid_times")
    measures = ("duration_s", "total_s", "avg_s", "view_ratio")
    return (
        views.withColumn("order_key", F.when(ok, record_order_key()))
        .withColumns({c: F.when(ok, F.col(c)) for c in measures})
        .groupBy("course_id", "media_name", "user_name")
        .agg(
            F.min_by("duration_s", "order_key").alias("first_duration"),
            F.min("order_key").alias("first_key"),
            F.count("*").alias("records"),
            F.count_if(ok).alias("valid"),
            F.count("view_ratio").alias("ratio_n"),
            F.sum("view_ratio").alias("ratio_sum"),
            F.sum("total_s").alias("total_sum"),
            F.sum("duration_s").alias("duration_sum"),
            F.sum("avg_s").alias("avg_sum"),
        )
    )


def title_totals(views: DataFrame) -> DataFrame:
    """The sums of :func:`viewer_totals` per (course_id, media_name), with its first duration and viewers.

    Two hash aggregates: first per (course, title, viewer), which folds a
    viewer's repeat records and spreads a hot title over many tasks, then
    per title, where each distinct viewer arrives as one row.
    """
    sums = ("records", "valid", "ratio_n", "ratio_sum", "total_sum", "duration_sum", "avg_sum")
    return viewer_totals(views).groupBy("course_id", "media_name").agg(
        F.min_by("first_duration", "first_key").alias("video_duration_s"),
        F.count(F.when(F.col("valid") > 0, F.col("user_name"))).alias("unique_viewers"),
        *[F.sum(c).alias(c) for c in sums],
    )


def shared_title_totals(views: DataFrame) -> DataFrame:
    """:func:`title_totals` for reports that read them more than once.

    Generated rows keep all their columns and are filtered only afterwards, so every
    reader has the same plan up to here and Spark works it out once.
    """
    totals = title_totals(views)
    return totals.select(F.inline(F.array(F.struct(*totals.columns))))


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """The seven video metrics of every title with valid records."""
    return totals.filter((F.col("valid") > 0) & F.col("media_name").isNotNull()).select(
        "course_id", "media_name", "video_duration_s", "unique_viewers",
        F.coalesce(F.col("ratio_sum") / F.col("ratio_n"), F.lit(0.0)).alias("avg_view_pct"),
        F.try_divide(F.col("total_sum"), F.col("duration_sum")).alias("total_view_pct"),
        F.col("total_sum").alias("total_view_time_s"),
        (F.col("avg_sum") / F.col("valid")).alias("avg_view_time_s"),
        (F.col("total_sum") / F.col("valid")).alias("avg_total_view_time_s"),
    )


def media_metrics(views: DataFrame) -> DataFrame:
    """One row per (course_id, media_name) with the seven video metrics."""
    return metrics_from_totals(title_totals(views))


def natural_positions(titles: DataFrame, title_col: str = "media_name") -> DataFrame:
    """Adds ``position``: natural order of titles per course, ties by exact title."""
    w = Window.partitionBy("course_id").orderBy(natural_sort_key(title_col), F.col(title_col))
    return titles.withColumn("position", F.row_number().over(w))


def partial_metrics(views: DataFrame) -> DataFrame:
    """Mergeable per-title state: the first record and running sums.

    Combining two partial tables of the same title (union, then
    :func:`merge_partials`) gives the partial of all their records, so
    incremental jobs can fold new records into stored state. Records fold per
    log first, by plain numbers, so no record has to be sorted or shuffled.
    """
    per_log = summary_input(views).groupBy("course_id", "media_name", "exported_at", "log_id").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("duration_s", "line_no").alias("duration_s"),
        F.count("*").alias("records"),
        F.count("view_ratio").alias("ratio_n"),
        F.sum("view_ratio").alias("ratio_sum"),
        F.sum("total_s").alias("total_sum"),
        F.sum("duration_s").alias("duration_sum"),
        F.sum("avg_s").alias("avg_sum"),
    )
    return merge_partials(per_log.withColumn("first", F.struct("exported_at", "log_id", "line_no", "duration_s")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Folds partial rows of the same (course_id, media_name) into one."""
    sums = ("records", "ratio_n", "ratio_sum", "total_sum", "duration_sum", "avg_sum")
    return partials.groupBy("course_id", "media_name").agg(
        F.min("first").alias("first"), *[F.sum(c).alias(c) for c in sums]
    )


def metrics_from_partials(partials: DataFrame, counts: DataFrame) -> DataFrame:
    """The seven video metrics from merged partial state and each title's ``unique_viewers``."""
    return partials.join(counts, ["course_id", "media_name"], "left").select(
        "course_id", "media_name",
        F.col("first.duration_s").alias("video_duration_s"),
        F.coalesce(F.col("unique_viewers"), F.lit(0)).alias("unique_viewers"),
        F.coalesce(F.col("ratio_sum") / F.col("ratio_n"), F.lit(0.0)).alias("avg_view_pct"),
        F.try_divide(F.col("total_sum"), F.col("duration_sum")).alias("total_view_pct"),
        F.col("total_sum").alias("total_view_time_s"),
        (F.col("avg_sum") / F.col("records")).alias("avg_view_time_s"),
        (F.col("total_sum") / F.col("records")).alias("avg_total_view_time_s"),
    )


def media_summary(views: DataFrame) -> DataFrame:
    """Title rows in natural order, then the two footer rows of each course.

    Footers are unweighted means over the course's title rows (NULLs skipped);
    the second footer leaves viewers blank. Courses without titles get no rows.
    """
    return summary_from_metrics(metrics_from_totals(shared_title_totals(views)))


def summary_from_metrics(metrics: DataFrame) -> DataFrame:
    """Orders per-title metrics naturally and appends each course's two footers.

    One shuffle by course: the natural-order rank and the course means are
    windows over the same partitioning, and the course's last title row also
    emits the two footer rows.
    """
    order = Window.partitionBy("course_id").orderBy(natural_sort_key("media_name"), F.col("media_name"))
    course = Window.partitionBy("course_id")
    ranked = metrics.select(
        "course_id", "media_name",
        *[F.col(m).cast("double").alias(m) for m in METRIC_COLUMNS],
        F.row_number().over(order).alias("position"),
        F.count("*").over(course).alias("titles"),
        *[F.avg(F.col(m).cast("double")).over(course).alias(f"mean_{m}") for m in METRIC_COLUMNS],
    )

    def row(position, kind, title, values):
        return F.struct(
            position.cast("int").alias("position"), F.lit(kind).alias("row_kind"), title.alias("media_title"),
            *[v.alias(m) for v, m in zip(values, METRIC_COLUMNS)],
        )

    title_row = row(F.col("position"), "media", F.col("media_name"), [F.col(m) for m in METRIC_COLUMNS])
    grand_row = row(F.col("titles") + 1, "grand_total", F.lit(GRAND_TOTAL_TITLE),
                    [F.col(f"mean_{m}") for m in METRIC_COLUMNS])
    average_row = row(F.col("titles") + 2, "average", F.lit(AVERAGE_TITLE),
                      [F.lit(None).cast("double") if m == "unique_viewers" else F.col(f"mean_{m}")
                       for m in METRIC_COLUMNS])
    rows = F.when(F.col("position") == F.col("titles"), F.array(title_row, grand_row, average_row)).otherwise(
        F.array(title_row)
    )
    return ranked.select("course_id", F.explode(rows).alias("r")).select("course_id", "r.*")


def title_rows(summary: DataFrame) -> DataFrame:
    """The summary without footers, told apart by kind, never by title."""
    return summary.filter(F.col("row_kind") == "media")


def relative_scale(summary: DataFrame) -> DataFrame:
    """Each title's duration and Average View % between its course's min and max."""
    w = Window.partitionBy("course_id")

    def scaled(c: str) -> F.Column:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return F.when(hi != lo, (F.col(c) - lo) / (hi - lo))

    return title_rows(summary).select(
        "course_id", "position", "media_title",
        scaled("video_duration_s").alias("duration_scale"),
        scaled("avg_view_pct").alias("view_pct_scale"),
    )


def report_export(summary: DataFrame) -> DataFrame:
    """The summary as spreadsheet users read it: day fractions and clock texts."""
    return summary.select(
        "course_id", "position", "row_kind", "media_title",
        day_fraction("video_duration_s").alias("duration_day"),
        "unique_viewers", "avg_view_pct", "total_view_pct",
        clock_text("total_view_time_s").alias("total_view_time"),
        clock_text("avg_view_time_s").alias("avg_view_time"),
        clock_text("avg_total_view_time_s").alias("avg_total_view_time"),
    )


def display_table(summary: DataFrame) -> DataFrame:
    """The summary as a dashboard shows it: all four times as clock text."""
    times = {"video_duration": "video_duration_s", "total_view_time": "total_view_time_s",
             "avg_view_time": "avg_view_time_s", "avg_total_view_time": "avg_total_view_time_s"}
    shown = {name: clock_text(seconds).alias(name) for name, seconds in times.items()}
    return summary.select(
        "course_id", "position", "row_kind", "media_title", shown.pop("video_duration"),
        "unique_viewers", "avg_view_pct", "total_view_pct", *shown.values(),
    )


def export_week(exported_at: str) -> Column:
    """The Monday of the UTC week, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(exported_at) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "week")


def weekly_summary(views: DataFrame) -> DataFrame:
    """The media summary made afresh for each course and week of export (from Monday, UTC)."""
    week = export_week("exported_at").alias("week_start")
    per_week = media_summary(views.withColumn("course_id", F.struct("course_id", week)))
    return per_week.select("course_id.*", *[c for c in per_week.columns if c != "course_id"])


def top_viewed(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k titles per course with most unique viewers, ties by natural position.

    The rank filter lets Spark keep only k rows per course in each task before
    the shuffle.
    """
    w = Window.partitionBy("course_id").orderBy(F.col("unique_viewers").desc(), F.col("position"))
    return (
        title_rows(summary)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "course_id", F.col("rank").cast("int"), "media_title",
            F.col("unique_viewers").cast("long"), "avg_view_pct", "position",
        )
    )


def duration_values(views: DataFrame) -> DataFrame:
    """Per (course, title, duration): its records and its earliest record key.

    Folding to one row per duration value first keeps the per-title steps
    free of distinct aggregates and spreads a hot title over many tasks.
    """
    return (
        summary_input(views)
        .withColumn("order_key", record_order_key())
        .groupBy("course_id", "media_name", "duration_s")
        .agg(F.count("*").alias("records"), F.min("order_key").alias("first_key"))
    )


def first_durations(views: DataFrame) -> DataFrame:
    """Per title: the duration on its first record and how many durations it shows."""
    return duration_values(views).groupBy("course_id", "media_name").agg(
        F.min_by("duration_s", "first_key").alias("video_duration_s"),
        F.count("*").alias("distinct_durations"),
    )


def duration_conflicts(views: DataFrame) -> DataFrame:
    """Per title with two or more durations: each duration, its records, and the reported one."""
    title = Window.partitionBy("course_id", "media_name")
    values = duration_values(views).select(
        "*",
        F.count("*").over(title).alias("distinct_durations"),
        F.min("first_key").over(title).alias("title_first_key"),
    )
    return values.filter(F.col("distinct_durations") >= 2).select(
        "course_id",
        F.col("media_name").alias("media_title"),
        "duration_s",
        "records",
        (F.col("first_key") == F.col("title_first_key")).alias("is_reported"),
    )


def unique_viewers(views: DataFrame) -> DataFrame:
    """Per title: distinct non-null viewer names (exact text) and records.

    Records fold per (course, title, viewer) first, so each viewer reaches
    the per-title step as one row.
    """
    per_viewer = summary_input(views).groupBy("course_id", "media_name", "user_name").agg(
        F.count("*").alias("records")
    )
    return per_viewer.groupBy("course_id", "media_name").agg(
        F.count("user_name").alias("unique_viewers"), F.sum("records").alias("records")
    )


def view_ratio_histogram(views: DataFrame) -> DataFrame:
    """Records per tenth of the duration watched; ratios of 1 or more share bucket 10."""
    base = summary_input(views).filter(F.col("view_ratio").isNotNull())
    bucket = F.when(F.col("view_ratio") >= 1, F.lit(10)).otherwise(F.floor(F.col("view_ratio") * 10)).cast("long")
    counts = base.groupBy("course_id", "media_name", bucket.alias("bucket")).agg(F.count("*").alias("records"))
    w = Window.partitionBy("course_id", "media_name")
    return counts.select(
        "course_id", F.col("media_name").alias("media_title"), "bucket", "records",
        (F.col("records") / F.sum("records").over(w)).alias("share"),
    )


def view_ratio_quantiles(views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the per-record view ratio per title.

    Uses mergeable quantile sketches, so a hot title is summarised in parallel;
    rank error is at most n / accuracy.
    """
    base = summary_input(views).filter(F.col("view_ratio").isNotNull())
    q = F.percentile_approx("view_ratio", [0.25, 0.5, 0.75], accuracy)
    return base.groupBy("course_id", "media_name").agg(F.count("*").alias("n"), q.alias("q")).select(
        "course_id", F.col("media_name").alias("media_title"), "n",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def approx_viewers(views: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct viewers per title and per course.

    One HLL sketch per title is built in parallel; the course figure is the
    union of its titles' sketches, so records are read once. Small counts
    are exact, since the sketch keeps a list of hashes until it fills.
    """
    sketches = summary_input(views).groupBy("course_id", "media_name").agg(
        F.hll_sketch_agg("user_name", lg_config_k).alias("sketch")
    )
    per_title = sketches.select(
        "course_id", F.col("media_name").alias("media_title"),
        F.hll_sketch_estimate("sketch").alias("approx_viewers"),
    )
    per_course = sketches.groupBy("course_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_viewers")
    ).select("course_id", F.lit(None).cast("string").alias("media_title"), "approx_viewers")
    return per_title.unionByName(per_course)
