"""Byte-level BPE encoding and decoding with the ranks of a .tiktoken file.

A long text is cut into overlapping chunks, which are spread over the cluster. Every
chunk pre-tokenises its two overlaps. Neighbours are stitched at the first pre-token
boundary in their overlap that holds whatever stands before it, since from there on
their pre-tokens are the same. The piece between two stitches is encoded where it
lies, and a document's ids are its pieces' ids in order. Where an overlap has no such
boundary, the texts on both sides are encoded as one. Shorter texts are never moved.

Decoding concatenates the raw bytes of the ids.

Defined results: a null or empty text has no ids and decodes to no bytes. Equal rows
stay as many rows. Texts that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabularies split a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKEN = regex.compile(SPLIT_PATTERN)
#: Pre-tokens always end after a letter or digit that something else follows, and
#: after punctuation that white space follows.
SURE_END = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=\s)")
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
#: Rows whose results are handed over at a time, as those of a whole batch could fill the memory.
ROWS_AT_ONCE = 128


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer for a rank file's content."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file's content, from any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def stitch(overlap: str) -> int | None:
    """Where the pre-tokens of two chunks that share this overlap agree from; None if nowhere."""
    ends = (m.end() for m in PRE_TOKEN.finditer(overlap))
    return next((end for end in ends if end < len(overlap) and SURE_END.match(overlap, end)), None)


def slices(batches: Iterator) -> Iterator:
    for batch in batches:
        yield from (batch.iloc[i : i + ROWS_AT_ONCE] for i in range(0, len(batch), ROWS_AT_ONCE))


def encode_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids in four bytes each, as a list of numbers takes nine times as much."""
    return np.array(encoding.encode_ordinary(text or ""), dtype=np.int32)


def encoded_chunk(
    encoding: tiktoken.Encoding, text: str, first: bool, last: bool, chunk_chars: int, overlap_chars: int
) -> tuple[np.ndarray | None, str | None, bool]:
    """A chunk's ids, or its text where a neighbour belongs to the same piece, and whether a piece starts in it."""
    start = 0 if first else stitch(text[:overlap_chars])
    end = None if last else stitch(text[chunk_chars : chunk_chars + overlap_chars])
    if start is not None and (last or end is not None):
        return encode_ids(encoding, text[start:] if last else text[start : chunk_chars + end]), None, True
    return None, text[start or 0 :] if last else text[start or 0 : chunk_chars + (end or 0)], start is not None


def joined_ids(encoding: tiktoken.Encoding, parts: list) -> np.ndarray:
    """A document's ids from its chunks' parts in order."""
    ids, text = [], ""
    for part in parts:
        if part["starts"]:
            ids.append(encode_ids(encoding, text))
            text = ""
        if part["ids"] is not None:
            ids.append(part["ids"])
        text += part["text"] or ""
    return np.concatenate([*ids, encode_ids(encoding, text)]).astype(np.int32)


def encode_texts(text: Column, rank_file: bytes) -> Column:
    """The ids of texts that are encoded in one go."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tokenizer(rank_file)
        for texts in slices(batches):
            yield pd.Series([encode_ids(encoding, t) for t in texts])

    return encode(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The raw bytes that the ids stand for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tokenizer(rank_file)
        for batch in slices(batches):
            yield pd.Series([encoding.decode_bytes(x.tolist()) for x in batch])

    return decode(ids)


def encode_documents(
    docs: DataFrame,
    rank_file: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row (doc_id, token_ids) for every row of ``docs``."""
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be no longer than a chunk")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.char_length("text") > chunk_chars
    short = rows.where(~F.coalesce(is_long, F.lit(False))).select("doc_id", encode_texts(F.col("text"), rank_file).alias("token_ids"))

    def encode_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer(rank_file)
        for b in slices(batches):
            parts = [
                encoded_chunk(encoding, text, n == 0, n == last, size, overlap_chars)
                for text, n, last, size in zip(b["chunk"], b["n"], b["last"], b["size"])
            ]
            out = b[["doc_id", "text_hash", "n", "copies"]].copy()
            out["ids"], out["text"], out["starts"] = zip(*parts) if parts else ([], [], [])
            yield out

    # At most 64 chunks a text, as reaching each takes a walk from its beginning.
    size = F.greatest(F.lit(chunk_chars), F.ceil(F.char_length("text") / 64)).cast("int")
    chunks = (
        rows.where(is_long)
        .groupBy("doc_id", "text")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("size", size)
        .withColumn("last", F.floor((F.char_length("text") - 1) / F.col("size")).cast("int"))
        .select("*", F.xxhash64("text").alias("text_hash"), F.explode(F.sequence(F.lit(0), F.col("last"))).alias("n"))
        .withColumn("chunk", F.substring("text", F.col("n") * F.col("size") + 1, F.col("size") + overlap_chars))
        .drop("text")
        .repartition("doc_id", "text_hash", "n")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = chunks.mapInPandas(
        encode_chunks, f"doc_id {id_type}, text_hash long, n int, copies long, ids array<int>, text string, starts boolean"
    )

    @F.pandas_udf("array<int>")
    def join_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tokenizer(rank_file)
        for batch in slices(batches):
            yield pd.Series([None if parts is None else joined_ids(encoding, parts) for parts in batch])

    part = F.struct("n", "ids", "text", "starts")
    long = (
        encoded.groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"), F.max("copies").cast("int").alias("copies"))
        .withColumn("open", F.when(F.exists("parts", lambda x: x["text"].isNotNull()), F.col("parts")))
        .select("doc_id", F.coalesce(join_parts("open"), F.flatten("parts.ids")).alias("token_ids"), "copies")
        .select("doc_id", "token_ids", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("doc_id", "token_ids")
    )
    return short.union(long)


def token_report(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts with the SHA-256 of every document's ids and of the bytes they decode to."""
    ids = F.col("token_ids")
    return encode_documents(docs, rank_file, id_col, text_col).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ids, rank_file), 256).alias("decoded_sha256"),
    )
