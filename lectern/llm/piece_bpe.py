"""SentencePiece BPE encoding and decoding with the file of a trained model.

A text begins as its single characters. BPE joins, again and again, the two neighbours
whose joint piece scores best, the leftmost where scores tie. No piece goes on past a
word, so words are encoded apart, and each distinct word once for as long as it is
remembered.

New words are encoded together. Their symbols lie in one flat array, and each merge
round finds the best pair rank of every word, joins all its occurrences from the left on
and compacts the array, until no pair remains. Words are also cut between characters
that stand side by side in no piece, which keeps the rounds few in texts without spaces.

The library normalises texts before and decodes ids after.

Defined results: a null or empty text has no ids and decodes to an empty text. Characters
that no piece covers become the pieces of their bytes, or the unknown piece in a model
without those. Texts that look like special tokens are ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: Characters of text whose words are looked up together, and characters of words that are remembered.
BLOCK_CHARS = 1 << 20
REMEMBERED_CHARS = 1 << 22
#: Rows whose results are handed over at a time, as those of a whole batch could fill the memory.
ROWS_AT_ONCE = 512
NO_RANK = np.iinfo(np.int32).max


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class MergeTable:
    """The pairs of pieces that a model joins, best first."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
        ids = {model.id_to_piece(i): i for i in range(len(model)) if not special(i)}
        if any(MARK in piece.lstrip(MARK) for piece in ids):
            raise ValueError("a piece goes on past a word")
        ranks = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
        rank = {piece: ranks[model.get_score(i)] for piece, i in ids.items()}

        found = [
            (ids[piece[:k]] << 32 | ids[piece[k:]], rank[piece], i)
            for piece, i in ids.items()
            for k in range(1, len(piece))
            if piece[:k] in ids and piece[k:] in ids
        ]
        self.pairs, self.ranks, self.joined = np.array(sorted(found) + [(1 << 62, NO_RANK, -1)], dtype=np.int64).T
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for piece in ids for a, b in zip(piece, piece[1:])])
        #: The piece of each character; -1 where there is none.
        self.of_char = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.bytes = None
        if model.piece_to_id("<0x00>") != model.unk_id():
            self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.unknown = model.unk_id()

        # Where pieces of marks alone join last and come in every length, a long run of marks is
        # taken from the left in pieces of the longest, so it can be cut there.
        runs = sorted((len(piece), rank[piece]) for piece in ids if not piece.strip(MARK) and len(piece) > 1)
        regular = [n for n, _ in runs] == list(range(2, len(runs) + 2)) and all(r == len(ranks) - 1 for _, r in runs)
        cut = f"{MARK}{{{len(runs) + 1}}}(?={MARK})|" if regular else ""
        self.words = re.compile(f"{cut}{MARK}*[^{MARK}]+|{MARK}+")

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joint piece of each pair; NO_RANK where they don't join."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        known = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NO_RANK), self.joined[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's begin, with the end of the last."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        firsts = np.cumsum([0, *map(len, words)])
        starts = ~np.isin(chars[:-1] << 32 | chars[1:], self.neighbours)
        starts[firsts[1:-1] - 1] = True
        part = np.concatenate([[0], np.cumsum(starts)])[: len(chars)]
        place, symbol = self._merge(self.of_char[chars], part)

        unknown = np.flatnonzero(symbol < 0)
        sizes = np.ones(len(symbol), dtype=np.int64)
        if len(unknown) and self.bytes is not None:
            raw = [chr(c).encode("utf-8", "replace") for c in chars[place[unknown]]]
            sizes[unknown] = [len(b) for b in raw]
            ids = np.repeat(symbol, sizes)
            ids[ids < 0] = self.bytes[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        else:
            ids = np.where(symbol < 0, self.unknown, symbol)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids.astype(np.int32), ends[np.searchsorted(place, firsts)]

    def _merge(self, symbol: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of each part begin, and the pieces; characters without a piece stay -1."""
        place, done = np.arange(len(symbol)), []
        rank = np.full(len(symbol), NO_RANK, dtype=np.int64)  # of each symbol with the next one
        inner = np.flatnonzero(part[:-1] == part[1:])
        rank[inner] = self.look_up(symbol[inner], symbol[inner + 1])[0]
        while len(symbol):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(first, append=len(part))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            if (ready := least == NO_RANK).any():
                done.append((place[ready], symbol[ready]))
                place, symbol, part, rank, least = (x[~ready] for x in (place, symbol, part, rank, least))
                if not len(symbol):
                    break

            at = np.flatnonzero(rank == least)
            in_row = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[in_row % 2 == 0]
            new = self.look_up(symbol[at], symbol[at + 1])[1]
            at, new = self._in_turn(symbol, part, least, at, new)

            symbol[at] = new
            stay = np.ones(len(symbol), dtype=bool)
            stay[at + 1] = False
            place, symbol, part, rank = place[stay], symbol[stay], part[stay], rank[stay]
            at -= np.arange(len(at))
            for pair in (at, at[at > 0] - 1):
                same = (pair + 1 < len(part)) & (part[np.minimum(pair + 1, len(part) - 1)] == part[pair])
                rank[pair] = NO_RANK
                rank[pair[same]] = self.look_up(symbol[pair[same]], symbol[pair[same] + 1])[0]
        place, symbol = (np.concatenate(x) for x in zip(*done)) if done else (place, symbol)
        order = np.argsort(place)
        return place[order], symbol[order]

    def _in_turn(self, symbol: np.ndarray, part: np.ndarray, least: np.ndarray, at: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merges without those that must wait, as a merge before them makes a pair that goes first."""
        last = len(symbol) - 1
        follows = np.diff(at, prepend=-3) == 2
        before = np.where(follows, np.roll(new, 1), symbol[at - 1])
        with_before = np.where((at > 0) & (part[at - 1] == part[at]), self.look_up(before, new)[0], NO_RANK)
        after = np.minimum(at + 2, last)
        with_after = np.where((at + 2 <= last) & (part[after] == part[at]), self.look_up(new, symbol[after])[0], NO_RANK)
        early = part[at[np.minimum(with_before, with_after) <= least[at]]]
        if not len(early):
            return at, new
        kept = ~np.isin(part[at], early) | (np.diff(part[at], prepend=-1) > 0)
        return at[kept], new[kept]


@lru_cache(maxsize=2)
def processor(model_file: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


class PieceEncoder:
    """Encodes texts and remembers the ids of their words."""

    def __init__(self, model_file: bytes):
        self.model = processor(model_file)
        self.table = MergeTable(self.model)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts, self.chars = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64), 0

    def _learn(self, words: list[str]) -> None:
        """Encodes the words that aren't remembered yet."""
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        size = sum(map(len, new))
        if self.number and self.chars + size > REMEMBERED_CHARS:
            self._forget()
            self._learn(words)
        elif new:
            ids, starts = self.table.encode_words(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.starts = np.concatenate([self.starts, starts[1:] + self.starts[-1]])
            self.ids, self.chars = np.concatenate([self.ids, ids]), self.chars + size

    def _blocks(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
        """The texts' words in blocks, with the number of words that each text has in the block."""
        counts, block, chars = [0] * len(texts), [], 0
        for row, text in enumerate(texts):
            text, start, size = self.model.normalize(text or ""), 0, BLOCK_CHARS
            while start < len(text):
                words = self.table.words.findall(text, start, start + size)
                if start + size < len(text):
                    words.pop()  # it may go on
                    if not words:
                        size *= 2
                        continue
                taken = sum(map(len, words))
                start, size, chars = start + taken, BLOCK_CHARS, chars + taken
                counts[row] += len(words)
                block += words
                if chars >= BLOCK_CHARS:
                    yield counts, block
                    counts, block, chars = [0] * len(texts), [], 0
        yield counts, block

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        parts: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int32)] for _ in texts]
        for counts, words in self._blocks(texts):
            self._learn(words)
            number = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
            starts, sizes = self.starts[number], self.starts[number + 1] - self.starts[number]
            ids = self.ids[ranges(starts, sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
            for row in np.flatnonzero(counts):
                parts[row].append(ids[ends[row - 1] if row else 0 : ends[row]])
        return [np.concatenate(p) for p in parts]


@lru_cache(maxsize=2)
def encoder(model_file: bytes) -> PieceEncoder:
    """The encoder for a model file's content."""
    return PieceEncoder(model_file)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's content, from any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield from (batch.iloc[i : i + ROWS_AT_ONCE] for i in range(0, len(batch), ROWS_AT_ONCE))


def encode_texts(text: Column, model_file: bytes) -> Column:
    """The ids of each text, without marks for its begin or end."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = encoder(model_file)
        for texts in _slices(batches):
            yield pd.Series(known.encode(texts.tolist()), dtype=object)

    return encode(text)


def decode_ids(ids: Column, model_file: bytes) -> Column:
    """The text that the ids stand for; null for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = processor(model_file)
        for batch in _slices(batches):
            yield pd.Series([None if x is None else model.decode(x.tolist()) if len(x) else "" for x in batch], dtype=object)

    return decode(ids)


def token_report(docs: DataFrame, model_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts with the SHA-256 of every document's ids and of the text they decode to."""
    encoded = docs.select(docs[id_col].alias("doc_id"), encode_texts(docs[text_col], model_file).alias("token_ids"))
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ids, model_file), 256).alias("decoded_sha256"),
    )
