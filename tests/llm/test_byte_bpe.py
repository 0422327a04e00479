import hashlib
import os
import random

import pytest

from lectern.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def odd_texts():
    rng = random.Random(1)
    mixed = ["".join(rng.choice("ab é漢1,.' \n\t 😀") for _ in range(n)) for n in (7, 100, 700, 2500)]
    return [None, "", " ", "\n\n", "x" * 900, " " * 900, "it's " * 300, "<|endoftext|>", "12345 " * 99, *mixed, *mixed[-1:]]


def test_chunks_give_the_ids_of_the_whole_text(spark, rank_file):
    """With small chunks, every kind of text is cut, stitched or joined, and comes back whole."""
    encoding = byte_bpe.tokenizer(rank_file)
    texts = odd_texts()
    docs = spark.createDataFrame([(i % 12, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_documents(docs, rank_file, chunk_chars=64, overlap_chars=16)
    rows = encoded.select("doc_id", "token_ids", byte_bpe.decode_ids(encoded["token_ids"], rank_file).alias("raw")).collect()
    expected = sorted((i % 12, encoding.encode_ordinary(t or "")) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.token_ids) for r in rows) == expected
    assert sorted((r.doc_id, bytes(r.raw)) for r in rows) == sorted((i % 12, (t or "").encode()) for i, t in enumerate(texts))


def test_report_of_an_empty_table_and_a_null_text(spark, rank_file):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in byte_bpe.token_report(docs, rank_file).collect()] == [(1, 0, empty, empty)]
    assert byte_bpe.token_report(docs.limit(0), rank_file).count() == 0
