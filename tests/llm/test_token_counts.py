"""Counts equal the number of tokens that a unigram tokenizer makes; the vocabulary is made up."""

from __future__ import annotations

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from lectern.llm import token_counts
from lectern.llm.token_counts import MARK, PieceCounter, token_count

# "ab" + "c" and "a" + "bc" tie, as do "aa" + "a" and "a" + "aa".
PIECES = [(MARK, -2.0), ("a", -3.0), ("b", -3.0), ("c", -3.0), ("ab", -4.0), ("bc", -4.0), ("aa", -4.0), ("abcab", -5.5),
          (f"{MARK}a", -3.5), (f"{MARK}abc", -6.0), ("é", -5.0), ("1", -4.0), (".", -4.0), ("..", -4.5)]
ODD = [None, "", " ", "abc", "aaa", "aaaaa", "  abc  abcab", "zzz", "a漢字b", "😀 a", "é.1..", "x" * 70, "tab\tand\nline"]


def library_count(text: str | None) -> int:
    special = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    library = Tokenizer(models.Unigram(special + PIECES, unk_id=0, byte_fallback=True))
    return len(library.encode(MARK + text.replace(" ", MARK)).ids) if text else 0


def test_counts_equal_the_library(spark):
    chance = random.Random(3)
    texts = ODD + ["".join(chance.choices("aaabbbccc  é1.漢z", k=chance.randrange(1, 60))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n for r in table.select("doc_id", token_count(F.col("text"), PIECES).alias("n")).collect()}
    assert got == {i: library_count(t) for i, t in enumerate(texts)}
    assert table.limit(0).select(token_count(F.col("text"), PIECES)).isEmpty()


@pytest.mark.parametrize("block", [1, 2, 5, 7, 64])
def test_blocks_of_a_long_word_count_like_the_whole(monkeypatch, block):
    monkeypatch.setattr(token_counts, "BLOCK", block)
    chance = random.Random(block)
    counter = PieceCounter(PIECES)
    for letters in ("abc", "abcz", "ab漢"):
        text = "".join(chance.choices(letters, k=500))
        assert counter.tokens(text) == library_count(text)


def test_memory_does_not_grow_with_a_word():
    counter = PieceCounter(PIECES)
    text = "abcz" * 500_000
    each = library_count("abcz" * 11) - library_count("abcz" * 10)
    tracemalloc.start()
    assert counter.tokens(text) == library_count("abcz") + 499_999 * each
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40_000_000 and not any(len(part) > token_counts.REMEMBERED_LENGTH for part in counter)
