"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, lower-cased; a word that occurs n times weighs 1 + ln(n).
Every sample draws one word from a text with a chance in proportion to its weight, by
Ioffe's scheme (2010): two gamma variates and a uniform one, which depend on the word
and the sample's number alone, give each word a value, and the smallest wins. Texts
with the same words and weights draw alike, and the share of samples in which two
texts agree estimates their generalised Jaccard similarity, the sum of smaller weights
over the sum of larger ones.

A sample stands for the winning word and the level that it was drawn at, not for the
value, whose last digits depend on the processor. Words and weights that recur in a batch
are drawn for once.

Defined results: a null text is an empty one. A text without words has a fingerprint of
zeros, which agrees only with that of another such text. Repeated rows change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLES = 64
#: Characters of text whose words are drawn for together, and words drawn for at a time.
BLOCK_CHARS = 1 << 22
BLOCK_WORDS = 1 << 9


def uniform(words: np.ndarray, samples: int, stream: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1 for each word's hash and each sample."""
    step = np.arange(stream * samples + 1, (stream + 1) * samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = words[:, None] + step
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    halves = x.view(np.uint32).astype(np.float32)
    halves += np.float32(0.5)
    halves *= np.float32(2.0**-32)
    np.minimum(halves, np.float32(1 - 2.0**-24), out=halves)
    return halves[:, ::2], halves[:, 1::2]


def draws(words: np.ndarray, weights: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """The value with which each word of a weight takes part in each sample, and 16 bits for the word and its level."""
    a, b = uniform(words, samples, 0)
    rate = -np.log(a * b)  # Gamma(2, 1)
    a, b = uniform(words, samples, 1)
    size = -np.log(a * b)  # Gamma(2, 1)
    shift, _ = uniform(words, samples, 2)
    level = np.floor(np.log(weights)[:, None] / rate + shift)
    code = (words[:, None] + level.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return np.log(size) - rate * (level - shift + 1), (code >> np.uint64(48)).astype(np.uint16)


def signatures(texts: list[str | None], samples: int = SAMPLES) -> np.ndarray:
    """A row of 16-bit samples for each text."""
    out = np.zeros((len(texts), samples), dtype=np.uint16)
    bags = [(t or "").lower().split() for t in texts]
    codes, known = pd.factorize(np.array([*chain.from_iterable(bags)], dtype=object))
    if not len(known):
        return out
    text_of = np.repeat(np.arange(len(texts)), [len(bag) for bag in bags])
    members, times = np.unique(text_of * len(known) + codes, return_counts=True)
    text_of, codes = np.divmod(members, len(known))
    weighted, member_of = np.unique(codes * (times.max() + 1) + times, return_inverse=True)
    codes, times = np.divmod(weighted, times.max() + 1)

    hashes = np.array([xxhash.xxh64_intdigest(w) for w in known], dtype=np.uint64)[codes]
    weights = (1 + np.log(times)).astype(np.float32)
    values = np.empty((len(weighted), samples), dtype=np.float32)
    codes = np.empty((len(weighted), samples), dtype=np.uint16)
    for i in range(0, len(weighted), BLOCK_WORDS):
        part = slice(i, i + BLOCK_WORDS)
        values[part], codes[part] = draws(hashes[part], weights[part], samples)
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for row, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            members = member_of[start:end]
            winner = members[values[members].argmin(axis=0)]
            out[row] = codes[winner, np.arange(samples)]
    return out


def fingerprints(*texts: Column, samples: int = SAMPLES) -> Column:
    """An array with each text's fingerprint: its samples in hexadecimal, four digits each.

    Texts of one row are best given together, as words that they share are drawn for once.
    """

    @F.pandas_udf("array<string>")
    def sampled(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            chars = sum(column.str.len().fillna(0) for column in columns)
            out = []
            for _, rows in chars.groupby((chars.cumsum() // BLOCK_CHARS).to_numpy()):
                flat = [column[i] for i in rows.index for column in columns]
                found = [row.astype(">u2").tobytes().hex() for row in signatures(flat, samples)]
                out += [found[i : i + len(columns)] for i in range(0, len(found), len(columns))]
            yield pd.Series(out, dtype="object")

    return sampled(*texts)


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1; null beside a null."""

    @F.pandas_udf("double")
    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        def share(x: str | None, y: str | None) -> float | None:
            if x is None or y is None:
                return None
            return float((np.frombuffer(bytes.fromhex(x), ">u2") == np.frombuffer(bytes.fromhex(y), ">u2")).mean())

        return pd.Series([share(x, y) for x, y in zip(left, right)], dtype="float64")

    return agreement(a, b)
