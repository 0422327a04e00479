"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits a text into the pieces with the highest sum of scores. An
Aho-Corasick automaton lists the pieces that end at each character, and one pass
carries the best score and its number of pieces. Where scores tie, the piece that
begins first stays, as in the tokenizer. A character that no piece covers counts as
the bytes that stand for it.

Scores are summed in double precision. White space becomes the mark ▁, one more stands
before the text. No piece goes on past a mark's word, or from letters to other
characters. So these parts of a text count independently, and short ones are counted once
for as long as they are remembered. Long ones are passed in blocks, of which only the last
characters are kept, as many as the longest piece has: memory doesn't grow with the text.

Defined results: a null or empty text has no tokens. Repeated rows and ids are counted each
on its own, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import ahocorasick
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: What pieces never cross: marks with the letters, or with the other characters, after them.
PART = regex.compile(rf"{MARK}*[\p{{L}}\p{{M}}]+|{MARK}*[^{MARK}\p{{L}}\p{{M}}]+|{MARK}+")
#: How far a character without a piece scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_PARTS = 1 << 20
#: Longer parts are rare and not remembered.
REMEMBERED_LENGTH = 64
#: Characters of a long part that are passed together.
BLOCK = 1 << 16


def read_pieces(spark: SparkSession, path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a SentencePiece file, from any storage that Spark reads."""
    content = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model)) if not special(i)]


class PieceCounter(dict):
    """Number of pieces by part of a text; parts not met yet are counted on access."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        if any(not PART.fullmatch(piece) for piece, _ in pieces):
            raise ValueError("a piece joins a letter and another character, or a mark stands inside it")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max(len(piece) for piece, _ in pieces)
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, part: str) -> int:
        best, count = [0.0], [0]
        for start in range(0, len(part), BLOCK):
            # Pieces that end in this block begin at most so far before it.
            before = min(start, self.longest)
            best, count = best[-before - 1 :], count[-before - 1 :]
            self._pass_block(part[start - before : start + BLOCK], before, best, count)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = count[-1]
        return count[-1]

    def _pass_block(self, block: str, passed: int, best: list, count: list) -> None:
        """Extends scores and counts, which hold the first ``passed`` characters, to the block's end."""
        best += [-inf] * (len(block) - passed)
        count += [0] * (len(block) - passed)
        whole = self.single.issuperset(block)
        known = passed
        for last, (length, score) in self.automaton.iter(block):  # at each end the longest piece comes first
            start, end = last + 1 - length, last + 1
            if end <= known:
                continue
            if not whole and last > passed:
                self._pass_unknown(block, passed, last, best, count)
                passed = last
            total = best[start] + score
            if total > best[end]:
                best[end], count[end] = total, count[start] + 1
        if not whole:
            self._pass_unknown(block, passed, len(block), best, count)

    def _pass_unknown(self, part: str, start: int, stop: int, best: list, count: list) -> None:
        """Offers the characters from ``start`` up to ``stop`` as unknown where no piece is that character."""
        for i in range(start, stop):
            total = best[i] + self.unknown
            if part[i] not in self.single and total > best[i + 1]:
                best[i + 1], count[i + 1] = total, count[i] + len(part[i].encode("utf-8", "replace"))

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(self[found[0]] for found in PART.finditer(MARK + text.replace(" ", MARK)))


def token_count(text: Column, pieces: list[tuple[str, float]]) -> Column:
    """Number of tokens of each text."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces)
        for texts in batches:
            yield pd.Series([counter.tokens(t) for t in texts], dtype="int64")

    return counts(text)
