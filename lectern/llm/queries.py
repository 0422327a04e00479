"""Each corpus operator over the tables of one folder, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    byte_bpe,
    collocations,
    line_dedup,
    line_quality,
    piece_bpe,
    pseudonyms,
    simhash_index,
    source_mix,
    target_sampling,
    token_counts,
    vector_graph,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(spark: SparkSession, tokenizer_dir: str | None = None) -> bytes:
    """The multilingual byte-level vocabulary, from ``tokenizer_dir`` or else $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.read_rank_file(spark, f"{folder}/{MULTILINGUAL_RANKS}")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return byte_bpe.token_report(table(spark, folder, "documents"), rank_file(spark))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.line_dedup_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return line_quality.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return simhash_index.near_duplicate_report(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    return source_mix.mix_sources(table(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    pieces = token_counts.read_pieces(spark, f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    return table(spark, folder, "documents").select("doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vector_graph.near_vectors(table(spark, folder, "embeddings"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The documents with pseudonyms, under ``key`` or else the one in $PSEUDONYM_KEY."""
    key = key or os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("set PSEUDONYM_KEY to a secret; without one, anybody could undo the pseudonyms")
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of two to four words in every language."""
    return collocations.collocations(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's distribution."""
    return target_sampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    model = piece_bpe.read_model(spark, f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    return piece_bpe.token_report(table(spark, folder, "documents"), model)
