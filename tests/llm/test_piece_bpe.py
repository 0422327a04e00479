import hashlib
import os
import random

import numpy as np
import pytest

from lectern.llm import piece_bpe


@pytest.fixture(scope="module")
def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def odd_texts():
    """Invented texts with long runs, ties, characters without a piece and what looks like special tokens."""
    rng = random.Random(2)
    kinds = ["ab ", "the in", " \n\t=-", "abcdefghijklmnopqrstuvwxyz", "ABCé漢1,.' 😀", "0123 "]
    mixed = ["".join(rng.choice(rng.choice(kinds)) for _ in range(n)) for n in (5, 40, 300) * 60]
    runs = [" " * 16, " " * 17 + "a", " " * 33 + "漢", " " * 999, "a" * 5000, "=" * 777 + "x", "the" * 900, "abab" * 50]
    return [None, "", " ", "<s> </s> <0x0A> ▁x▁▁y", "①é漢字かな\x00", "  lead", "tail  ", *runs, *mixed]


def test_ids_are_those_of_the_library(model_file, monkeypatch):
    encoder, texts = piece_bpe.PieceEncoder(model_file), odd_texts()
    expected = encoder.model.encode([t or "" for t in texts])
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    monkeypatch.setattr(piece_bpe, "BLOCK_CHARS", 7)
    monkeypatch.setattr(piece_bpe, "REMEMBERED_CHARS", 50)
    assert [ids.tolist() for ids in piece_bpe.PieceEncoder(model_file).encode(texts)] == expected


def test_merges_wait_for_pairs_that_go_first():
    """Joining the first ``ab`` makes ``aba`` possible, which scores better than the second ``ab``."""
    pieces = [("a", 0.0), ("b", 0.0), ("ab", -2.0), ("aba", -1.0)]

    class Model:
        __len__ = lambda self: len(pieces)
        is_unknown = is_control = is_byte = is_unused = lambda self, i: False
        id_to_piece, get_score = (lambda self, i: pieces[i][0]), (lambda self, i: pieces[i][1])
        piece_to_id, unk_id = (lambda self, piece: 0), (lambda self: 0)

    ids, starts = piece_bpe.MergeTable(Model()).encode_words(["abab", "ab", "ababab"])
    assert np.split(ids, starts[1:-1])[0].tolist() == [3, 1] and ids[starts[1] :].tolist() == [2, 3, 1, 2]


def test_report_with_nulls_repeated_rows_and_clashing_columns(spark, model_file):
    rows = [(1, None), (2, "a  b"), (2, "a  b"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS token_ids", "2 AS `n.tokens`")
    found = piece_bpe.token_report(docs, model_file)
    nothing = hashlib.sha256(b"").hexdigest()
    text = hashlib.sha256(b"a  b").hexdigest()
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded_sha256) for r in found.collect()) == [(0, 0, nothing), (1, 0, nothing), (2, 3, text), (2, 3, text)]
    assert piece_bpe.token_report(docs.limit(0), model_file).count() == 0
