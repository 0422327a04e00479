"""Copies of a tables folder restricted to some files, to rehearse late arrivals."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import TABLE_NAMES, read_table, table_path


def copy_tables(spark: SparkSession, src: str, gradebook_ids: DataFrame | None = None,
                log_ids: DataFrame | None = None) -> str:
    """Writes a copy of ``src`` keeping only the given gradebook and log files."""
    dst = tempfile.mkdtemp(prefix="lectern-subset-")
    for name in TABLE_NAMES:
        df = read_table(spark, src, name)
        if gradebook_ids is not None and name in ("gradebook_files", "gradebook_rows"):
            df = df.join(gradebook_ids, "gradebook_id", "left_semi")
        if log_ids is not None and name in ("view_log_files", "view_rows"):
            df = df.join(log_ids, "log_id", "left_semi")
        df.write.parquet(table_path(dst, name))
    return dst


def split_by_time(files: DataFrame, key: str, column: str, newest: bool) -> DataFrame:
    """File ids from the older (or newer) half of a manifest by a timestamp column."""
    cut = files.select(F.percentile_approx(F.unix_micros(column), 0.5).alias("m")).first()["m"]
    cond = F.unix_micros(column) > cut if newest else F.unix_micros(column) <= cut
    return files.filter(cond).select(key)
