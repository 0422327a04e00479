"""Viewing-log ingestion: header audit, typed records, clock seconds, rejects.

Each viewing-log export is a CSV whose columns may come in any order. Files
missing a required column are quarantined by file; records are mapped by
header name, so reordered files line up. Re-delivered records (the same
``log_id`` and ``line_no``) are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.clock import clock_is_valid, clock_seconds
from lectern.functions.text import blank_to_null

# The columns a viewing log must have, in report order.
REQUIRED_VIEW_COLUMNS = ["Media Name", "Duration", "User Name", "Total View Time", "Average View Time"]

# Snake-case names of the required columns in the typed record table.
VIEW_TEXT_COLUMNS = ["media_name", "duration", "user_name", "total_view_time", "average_view_time"]

# The three clock columns and the seconds columns they become.
CLOCK_COLUMNS = [("duration", "duration_s", "Duration"), ("total_view_time", "total_s", "Total View Time"),
                 ("average_view_time", "avg_s", "Average View Time")]


def header_audit(view_log_files: DataFrame) -> DataFrame:
    """Per file, the required columns its header lacks (exact, case-sensitive).

    Columns: log_id, course_id, file_name, missing_columns, valid.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_VIEW_COLUMNS])
    missing = F.filter(required, lambda name: F.array_position(F.col("header"), name) == 0)
    return view_log_files.select(
        "log_id",
        "course_id",
        "file_name",
        missing.alias("missing_columns"),
    ).withColumn("valid", F.size("missing_columns") == 0)


def valid_view_files(view_log_files: DataFrame) -> DataFrame:
    """Valid files with their course order and the position of each required column.

    ``file_seq`` numbers a course's valid files 1, 2, ... by export time, then
    ``log_id``; the manifest is small, so this window is cheap.
    """
    positions = {
        name: F.array_position(F.col("header"), F.lit(col)).cast("int")
        for name, col in zip(VIEW_TEXT_COLUMNS, REQUIRED_VIEW_COLUMNS)
    }
    files = view_log_files.select(
        "log_id", "course_id", "exported_at", "received_at",
        *[pos.alias(f"pos_{name}") for name, pos in positions.items()],
    )
    has_all = F.lit(True)
    for n in VIEW_TEXT_COLUMNS:
        has_all = has_all & (F.col(f"pos_{n}") > 0)
    files = files.filter(has_all)
    seq = Window.partitionBy("course_id").orderBy("exported_at", "log_id")
    return files.withColumn("file_seq", F.row_number().over(seq))


def view_texts(view_log_files: DataFrame, view_rows: DataFrame, blank_tokens: list[str] | None = None) -> DataFrame:
    """The records of valid files, copies included, with their cells mapped by header name."""
    files = valid_view_files(view_log_files)
    return view_rows.select("log_id", "line_no", "fields").join(files, "log_id").select(
        "course_id",
        "log_id",
        "line_no",
        "file_seq",
        "exported_at",
        "received_at",
        *[blank_to_null(F.get("fields", F.col(f"pos_{n}") - 1), blank_tokens).alias(n) for n in VIEW_TEXT_COLUMNS],
    )


def ingest_view_records(view_log_files: DataFrame, view_rows: DataFrame,
                        blank_tokens: list[str] | None = None) -> DataFrame:
    """One typed record per distinct (log_id, line_no) of a valid file.

    Text cells are mapped by header name; blank cells (the default tokens, or
    ``blank_tokens``) become NULL, other texts are kept exactly. Records of invalid or unknown files are left out.
    Records meet the manifest first and are then shuffled once, by course, title
    and viewer, with only the five texts left. Reports that fold a viewer's
    records of a video find them together and shuffle only the folded rows.
    When the manifest is too large to broadcast, Spark can split the join's
    tasks of one very large file.
    """
    return drop_copies(view_texts(view_log_files, view_rows, blank_tokens))


def drop_copies(records: DataFrame) -> DataFrame:
    """One of each record, those of a course, title and viewer together."""
    # Copies of a record are identical, so a distinct over all columns removes
    # them, and any of these columns brings them together.
    return records.repartition("course_id", "media_name", "user_name").distinct()


def timed_texts(texts: DataFrame) -> DataFrame:
    """Records with seconds in place of their clock texts."""
    rest = [c for c in texts.columns if c not in [text for text, _, _ in CLOCK_COLUMNS]]
    # As a generated row, the seconds are worked out once for each record, also when
    # a report filters by them.
    seconds = F.struct(*[clock_seconds(text).alias(seconds) for text, seconds, _ in CLOCK_COLUMNS])
    return texts.select(*rest, F.inline(F.array(seconds)))


def ingest_view_seconds(view_log_files: DataFrame, view_rows: DataFrame,
                        blank_tokens: list[str] | None = None) -> DataFrame:
    """The records of :func:`ingest_view_records` with the columns of :func:`view_seconds`, without clock texts.

    Clock texts become numbers before the shuffle, so less is sent and compared.
    """
    texts = view_texts(view_log_files, view_rows, blank_tokens).drop("received_at")
    return with_ratio(drop_copies(timed_texts(texts)))


def with_ratio(timed: DataFrame) -> DataFrame:
    """Adds ``view_ratio`` and ``valid_times`` to records with seconds."""
    valid = F.lit(True)
    for _, sec_col, _ in CLOCK_COLUMNS:
        valid = valid & F.col(sec_col).isNotNull()
    ratio = F.when(F.col("duration_s") != 0, F.try_divide(F.col("total_s"), F.col("duration_s")))
    return timed.withColumn("view_ratio", ratio.cast("double")).withColumn("valid_times", valid)


def view_seconds(records: DataFrame, on_error: str = "flag") -> DataFrame:
    """Adds ``duration_s``, ``total_s``, ``avg_s``, ``view_ratio`` and ``valid_times``.

    NULL text is 0 seconds; invalid text gives NULL seconds and marks the
    record invalid (``on_error='flag'``, for bulk runs that quarantine such
    records) or stops the job naming the text (``on_error='raise'``, for a
    single export that must be clean). The ratio is NULL when the duration is
    0 or unknown.
    """
    if on_error not in ("flag", "raise"):
        raise ValueError("on_error must be 'flag' or 'raise'")
    seconds = []
    for text_col, sec_col, _ in CLOCK_COLUMNS:
        secs = clock_seconds(text_col)
        if on_error == "raise":
            secs = F.when(clock_is_valid(text_col), secs).otherwise(
                F.raise_error(F.concat(F.lit("not a clock time: "), F.col(text_col)))
            )
        seconds.append(secs.alias(sec_col))
    # As a generated row, the seconds are worked out once for each record. Filters on
    # plain columns would be moved before the shuffle and parse the texts again there.
    return with_ratio(records.select("*", F.inline(F.array(F.struct(*seconds)))))


def time_rejects(records: DataFrame) -> DataFrame:
    """Records whose clock texts are not all valid, naming the offending columns."""
    bad = F.filter(
        F.array(*[F.when(~clock_is_valid(t), F.lit(label)) for t, _, label in CLOCK_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    valid = F.lit(True)
    for text_col, _, _ in CLOCK_COLUMNS:
        valid = valid & clock_is_valid(text_col)
    return records.filter(~valid).select(
        "course_id", "log_id", "line_no", bad.alias("bad_columns"),
        "duration", "total_view_time", "average_view_time",
    )


def repeat_lines(records: DataFrame) -> DataFrame:
    """Record contents that occur on two or more line numbers of one file.

    Grouping treats NULLs as equal. Such lines are real repeats in the export,
    unlike re-deliveries of one line, which ingestion already removed.
    """
    # Records are already one per (log_id, line_no), so counting rows counts
    # distinct line numbers.
    return (
        records.groupBy("log_id", *VIEW_TEXT_COLUMNS)
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .filter(F.col("lines") >= 2)
    )


def late_files(view_log_files: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Files that landed after a later export of the same course.

    G overtakes F when G's export key (exported_at, log_id) is greater and G
    was received earlier. A file cannot normally land before it was written,
    so every such G was exported inside F's delay window [exported_at,
    received_at): the join matches F only with files exported in the time
    buckets its own delay spans, never with all files of a course. Files whose
    received_at precedes their exported_at are matched on the course key
    alone, which keeps the count exact for such records too.
    """
    f = view_log_files.select(
        "log_id", "course_id", "exported_at", "received_at",
        F.unix_micros("exported_at").alias("exp_us"),
        F.unix_micros("received_at").alias("rcv_us"),
    )
    bucket_us = bucket_seconds * 1_000_000
    normal = f.filter(F.col("exp_us") <= F.col("rcv_us"))
    anomalous = f.filter(F.col("exp_us") > F.col("rcv_us"))

    first_bucket = F.floor(F.col("exp_us") / bucket_us).cast("long")
    last_bucket = F.floor(F.col("rcv_us") / bucket_us).cast("long")
    probes = f.filter(F.col("exp_us") <= F.col("rcv_us")).select(
        "log_id", "course_id", "exp_us", "rcv_us",
        F.explode(F.sequence(first_bucket, last_bucket)).alias("bucket"),
    )
    targets = normal.select(
        F.col("log_id").alias("g_log_id"), "course_id",
        F.col("exp_us").alias("g_exp_us"), F.col("rcv_us").alias("g_rcv_us"),
        F.floor(F.col("exp_us") / bucket_us).cast("long").alias("bucket"),
    )
    overtakes = (F.col("g_rcv_us") < F.col("rcv_us")) & (
        (F.col("g_exp_us") > F.col("exp_us"))
        | ((F.col("g_exp_us") == F.col("exp_us")) & (F.col("g_log_id") > F.col("log_id")))
    )
    by_window = probes.join(targets, ["course_id", "bucket"]).filter(overtakes).select("log_id", "g_log_id")

    odd = anomalous.select(
        F.col("log_id").alias("g_log_id"), "course_id",
        F.col("exp_us").alias("g_exp_us"), F.col("rcv_us").alias("g_rcv_us"),
    )
    by_course = (
        f.select("log_id", "course_id", "exp_us", "rcv_us")
        .join(odd, "course_id")
        .filter(overtakes)
        .select("log_id", "g_log_id")
    )
    counts = (
        by_window.unionByName(by_course)
        .groupBy("log_id")
        .agg(F.count_distinct("g_log_id").alias("overtaken_by"))
    )
    delay = F.floor((F.col("rcv_us") - F.col("exp_us")) / 1_000_000)
    return f.join(counts, "log_id").select(
        "log_id", "course_id", "exported_at", "received_at",
        F.col("overtaken_by").cast("long"),
        F.when(delay >= 0, delay).otherwise(F.ceil((F.col("rcv_us") - F.col("exp_us")) / 1_000_000))
        .cast("long").alias("delay_s"),
    )
