"""Readers for the raw export tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files). Gradebook and viewing-log exports
arrive as two tables each: a ``*_files`` manifest (one row per CSV file, with
its header) and a ``*_rows`` table (one row per CSV record, cells as text).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "course_terms",
    "courses",
    "gradebook_files",
    "gradebook_rows",
    "view_log_files",
    "view_rows",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass
class Tables:
    """Lazy access to the raw tables of one folder."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "tables_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
