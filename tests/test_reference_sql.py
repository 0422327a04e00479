"""Each report with reference SQL must return exactly the rows DuckDB returns."""

from __future__ import annotations

import duckdb
import pytest

from lectern.plans import catalog
from lectern.streaming import gradebook_stream, media_stream
from lectern.plans.reference_sql import REFERENCE_SQL
from lectern.sources.tables import TABLE_NAMES, table_path

from compare import assert_same_rows, rows_of, spark_rows


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "roster"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    streams = {
        "media_summary_stream": media_stream.media_summary_stream,
        "gradebook_ingest_stream": gradebook_stream.gradebook_ingest_stream,
    }
    fn = streams.get(name) or getattr(catalog, f"{name}_cells", None) or getattr(catalog, name)
    df = fn(spark, tables_dir)
    got = spark_rows(df)
    want = duckdb_rows(tables_dir, REFERENCE_SQL[name])
    assert list(want.columns) == df.columns, f"column names differ: {list(want.columns)} vs {df.columns}"
    assert_same_rows(rows_of(want, df.columns), rows_of(got, df.columns), name)
