"""Results that are kept so that later steps don't compute them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lectern.session import work_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read from there."""
    work_root(df.sparkSession)
    return df.checkpoint()


#: Spark reads up to 4,096 rows of a row group at once, so large rows need small groups.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}


def stored(df: DataFrame) -> DataFrame:
    """The same rows, which may be large, as a compressed table in the shared checkpoint folder."""
    path = f"{work_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **LARGE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
