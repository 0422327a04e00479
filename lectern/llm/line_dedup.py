"""Removal of lines that many documents share.

A line's key is its text without surrounding white space, with A-Z lower-cased.
A key that is long enough and occurs in enough documents keeps its lines in one
document, the one with the largest id, and loses them everywhere else.

Only 128-bit key hashes with the line's document and position are shuffled. They
are range-partitioned by hash and document and sorted by position within, so a
line that a third of all documents share still spreads over many tasks. The first
occurrence in each document is streamed off that order and folded into one row
per key before anything is gathered by key. The outcome is a compressed keep
bitmap for each document that loses lines, never text.

Defined results: a null text is one empty line. Rows that repeat a document id
count as one document. A null id is a document like any other and the smallest
one. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.lineage import cut_lineage
from lectern.llm.text import WHITESPACE, ascii_lower, quoted

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """One row (doc_id, text_hash, keep_runs) for each text that loses lines.

    ``keep_runs`` is the run-length compressed keep bitmap: the lengths of kept and
    dropped runs of lines in turn, beginning with a kept run that may be empty.
    Lines after the last run are kept.
    """
    line = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", F.btrim("line", F.lit(WHITESPACE)).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_hash", "pos", ascii_lower(F.col("line")).alias("key"))
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"))
    )
    in_document = Window.partitionBy("h1", "h2", "doc_id").orderBy("pos")
    shared = cut_lineage(
        line.repartitionByRange("h1", "h2", "doc_id")
        .withColumn("occurrence", F.row_number().over(in_document))
        .where("occurrence = 1")
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped = line.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))

    by_text = Window.partitionBy("doc_id", "text_hash")
    runs = (
        dropped.withColumn("run", F.col("pos") - F.dense_rank().over(by_text.orderBy("pos")))
        .groupBy("doc_id", "text_hash", "run")
        .agg(F.min("pos").alias("start"), (F.max("pos") + 1).alias("stop"))
        .withColumn("kept", F.col("start") - F.lag("stop", 1, 0).over(by_text.orderBy("start")))
    )
    pair = F.struct("start", F.array(F.col("kept"), F.col("stop") - F.col("start")).alias("lengths"))
    return runs.groupBy("doc_id", "text_hash").agg(
        F.flatten(F.sort_array(F.collect_list(pair)).getField("lengths")).alias("keep_runs")
    )


def keep_lines(text: Column, keep_runs: Column) -> Column:
    """The kept lines joined by newlines; a null bitmap keeps the whole text."""
    flags = F.flatten(F.transform(keep_runs, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    lines = F.arrays_zip(lines_of(text).alias("line"), flags.alias("keep"))
    kept = F.filter(lines, lambda x: F.coalesce(x["keep"], F.lit(True)))
    return F.when(keep_runs.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept["line"], "\n"))


def dropped_lines(keep_runs: Column) -> Column:
    """Number of lines that a keep bitmap drops."""
    odd = F.filter(F.coalesce(keep_runs, F.array().cast("array<int>")), lambda n, i: i % 2 == 1)
    return F.aggregate(odd, F.lit(0).cast("long"), lambda total, n: total + n)


def with_keep_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """The documents' own columns in a struct ``document``, with their ``keep_runs`` (null: all kept)."""
    left = docs.select(F.struct(*[docs[quoted(c)] for c in docs.columns]).alias("document"))
    bitmaps = keep_bitmaps(docs, id_col, text_col, **limits)
    document = left["document"]
    same = document[id_col].eqNullSafe(bitmaps["doc_id"]) & (F.xxhash64(document[text_col]) == bitmaps["text_hash"])
    return left.join(bitmaps, same, "left").select("document", "keep_runs")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """The documents with the shared lines gone from their text; a null text stays null."""
    marked = with_keep_runs(docs, id_col, text_col, **limits)
    document = F.col("document")
    kept = F.when(document[text_col].isNotNull(), keep_lines(document[text_col], F.col("keep_runs")))
    return marked.select(*[(kept if c == text_col else document[c]).alias(c) for c in docs.columns])


def line_dedup_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line counts and the SHA-256 of the kept text for every document."""
    marked = with_keep_runs(docs, id_col, text_col)
    text, runs = F.col("document")[text_col], F.col("keep_runs")
    return marked.select(
        F.col("document")[id_col].alias("doc_id"),
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        dropped_lines(runs).alias("n_dropped"),
        F.sha2(keep_lines(text, runs), 256).alias("kept_sha256"),
    )
