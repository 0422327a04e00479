"""The whole way from documents to token ids, on the smallest tables and on none."""

import os

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from compare import data_root
from lectern.llm import line_quality, queries


def in_order(lines, text_lines):
    left = iter(text_lines)
    return all(line in left for line in lines)


def test_the_mix_holds_lines_of_kept_documents(spark):
    folder = os.path.join(data_root(), "sf0.001")
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}
    bad = {r.doc_id for r in queries.table(spark, folder, "labels").collect() if r.quality == 0}
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS))
    decoder = tiktoken.Encoding("trial", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and len({r.doc_id for r in rows} & bad) <= 0.02 * len(bad)
    for r in rows:
        assert in_order(decoder.decode(r.token_ids).split("\n"), texts[r.doc_id].split("\n"))


def test_without_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    with pytest.warns(UserWarning, match="all documents are kept"):
        assert line_quality.good_documents(docs, none).count() == 2
    with pytest.warns(UserWarning):
        assert line_quality.good_documents(docs.limit(0), none).count() == 0
