"""From raw documents to token ids, stage by stage.

Each stage takes what the one before it kept: bad documents go, then lines that many
documents share, then near-duplicates but one of each group; the sources are mixed to
their target weights, and the texts are encoded. ``run`` writes every stage's result
as Parquet to the shared checkpoint folder and reads it for the next, so a lost
executor never repeats the stages before it. A new run starts from the documents.

Defined results: an empty table of documents gives no rows; without usable labels the
first stage keeps everything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import byte_bpe, line_dedup, line_quality, queries, simhash_index, source_mix
from lectern.session import work_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_quality.good_documents(docs, queries.table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_index.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row (doc_id, token_ids) per document of the mix."""
    return byte_bpe.encode_documents(docs, queries.rank_file(spark))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the folder's documents."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
