"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field scores a line by its words and by its
own shape and that of the lines before and after it, and scores each step from line
to line. Forward and backward sums give every line's probability of being good, and
their mean, weighted by the lines' lengths, is the document's quality.

Only whole documents have labels, so in training every line has its document's label.
Training takes a bounded sample of labelled documents (``max_documents``), chosen by a
hash of their ids; everything that is scored is scored whole. The ``max_words`` words found
in most of these documents, in ``min_word_documents`` at least, get weights; rarer ones would
only be learned by heart.

Defined results: a null or empty text is one empty line and has a score. Labels other
than 0 and 1, labels without a document and documents without a label teach nothing.
Where nothing at all is learned, every score is 0.5, and no document is dropped.
"""

from __future__ import annotations

import warnings
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOCUMENTS = 8000
THRESHOLD = 0.7
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'-\"?()"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in STOPS)
SHAPES = 7
MIN_WORD_DOCUMENTS = 20
MAX_WORDS = 4_000
#: Pull of the weights towards zero.
WORD_DECAY, SHAPE_DECAY = 1e-4, 1e-6


@dataclass
class LineModel:
    """Weights of a field: log odds of good against bad for a line, and for its step from the line before."""

    words: dict[str, float]
    shapes: np.ndarray
    steps: np.ndarray


def shape_of(line: str, words: list[str]) -> tuple[float, ...]:
    """What a line looks like, whatever its words."""
    raw = line.encode("utf-8", "replace")
    size, n = max(1, len(raw)), max(1, len(words))
    return (
        1.0,
        (len(raw) - len(raw.translate(None, UPPER))) / size,
        (len(raw) - len(raw.translate(None, SYMBOLS))) / n,
        (len(raw) - len(raw.translate(None, DIGITS))) / size,
        min(4.0, size / n / 8),
        min(3.0, np.log1p(len(words)) / 3),
        sum(map(eq, words, words[1:])) / n,
    )


def lines_and_words(text: str | None) -> tuple[list[str], list[list[str]]]:
    lines = (text or "").split("\n")
    return lines, [line.lower().split() for line in lines]


def shape_matrix(lines: list[str], words: list[list[str]]) -> np.ndarray:
    """Each line's shape beside those of its neighbours; before the first and after the last stand zeros."""
    own = np.array([shape_of(line, w) for line, w in zip(lines, words)])
    padded = np.vstack([np.zeros((1, SHAPES)), own, np.zeros((1, SHAPES))])
    return np.hstack([padded[:-2], own, padded[2:]])


def marginals(odds: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line, the probability that it is good; per pair of states, the expected number of steps.

    ``odds`` are the lines' scores for good, document after document; documents must
    come in falling order of their lengths, so that the first ones are those that
    still have a line at each position.
    """
    scores = np.stack([np.zeros_like(odds), odds], axis=1)
    forward, backward = scores.copy(), np.zeros_like(scores)
    rows = [starts[: np.searchsorted(-lengths, -t, side="left")] + t for t in range(int(lengths.max(initial=0)))]
    for before, now in zip(rows, rows[1:]):
        came = forward[before[: len(now)], :, None] + steps
        forward[now] += np.logaddexp(came[:, 0], came[:, 1])
    for now, after in zip(rows[-2::-1], rows[:0:-1]):
        goes = steps + (scores[after] + backward[after])[:, None, :]
        backward[now[: len(after)]] = np.logaddexp(goes[:, :, 0], goes[:, :, 1])
    total = forward + backward
    good = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500)))
    expected = np.zeros((2, 2))
    inner = np.ones(len(odds), dtype=bool)
    inner[starts] = False
    after = np.flatnonzero(inner)
    if len(after):
        pair = forward[after - 1][:, :, None] + steps + (scores[after] + backward[after])[:, None, :]
        norm = np.logaddexp(total[after, 0], total[after, 1])
        expected = np.exp(pair - norm[:, None, None]).sum(axis=0)
    return good, expected


def fit(
    texts: list[str | None],
    labels: list[int],
    rounds: int = 120,
    rate: float = 0.1,
    max_words: int = MAX_WORDS,
    min_word_documents: int = MIN_WORD_DOCUMENTS,
) -> LineModel:
    """The field that makes the labels likeliest, by gradient ascent with Adam's step sizes."""
    order = sorted(range(len(texts)), key=lambda i: -(texts[i] or "").count("\n"))
    seen = Counter(word for text in texts for word in set((text or "").lower().split()))
    known = [w for w, n in sorted(seen.items(), key=lambda x: (-x[1], x[0])) if n >= min_word_documents][:max_words]
    number = {w: i for i, w in enumerate(known)}
    del seen

    # Words become numbers text by text; all of them as texts would fill the memory.
    counts, shapes, sizes, hits, word_numbers = [], [np.zeros((0, 3 * SHAPES))], array("i"), array("i"), array("i")
    for i in order:
        lines, words = lines_and_words(texts[i])
        counts.append(len(lines))
        shapes.append(shape_matrix(lines, words))
        for line in words:
            found = [number[w] for w in line if w in number]
            sizes.append(len(line))
            hits.append(len(found))
            word_numbers.extend(found)
    lengths = np.array(counts, dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    label = np.repeat(np.array([labels[i] for i in order], dtype=float), lengths)
    shapes = np.vstack(shapes)
    word_of = np.array(word_numbers, dtype=np.int32)
    line_of = np.repeat(np.arange(len(label), dtype=np.int32), np.array(hits, dtype=np.int64))
    share = 1 / np.maximum(1, np.array(sizes))[line_of]

    constant = np.array([(1 - label).sum() - (1 - label[starts]).sum(), label.sum() - label[starts].sum()])
    weights = np.zeros(len(known) + 3 * SHAPES + 4)
    decay = np.where(np.arange(len(weights)) < len(known), WORD_DECAY, SHAPE_DECAY)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1 if texts else 0):
        words, shape, steps = np.split(weights, [len(known), len(known) + 3 * SHAPES])
        odds = shapes @ shape + np.bincount(line_of, words[word_of] * share, len(label))
        good, expected = marginals(odds, starts, lengths, steps.reshape(2, 2))
        error = label - good
        slope = np.concatenate([np.bincount(word_of, error[line_of] * share, len(known)), error @ shapes, (np.diag(constant) - expected).ravel()])
        slope = slope / len(texts) - decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
    words, shape, steps = np.split(weights, [len(known), len(known) + 3 * SHAPES])
    return LineModel({w: float(x) for w, x in zip(known, words) if abs(x) > 1e-3}, shape, steps.reshape(2, 2))


def line_probabilities(model: LineModel, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Per line, the probability that it is good, and its weight: its length and one."""
    lines, words = lines_and_words(text)
    weight = model.words.get
    odds = shape_matrix(lines, words) @ model.shapes + np.array(
        [sum(map(weight, line, repeat(0.0))) / max(1, len(line)) for line in words]
    )
    good, _ = marginals(odds, np.zeros(1, dtype=np.int64), np.array([len(lines)]), model.steps)
    return good, np.array([len(line) + 1.0 for line in lines])


def quality(model: LineModel, text: str | None) -> float:
    good, size = line_probabilities(model, text)
    return float(good @ size / size.sum())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the field on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = MAX_DOCUMENTS,
    max_words: int = MAX_WORDS,
    min_word_documents: int = MIN_WORD_DOCUMENTS,
) -> LineModel:
    """A field fitted to at most ``max_documents`` labelled documents that aren't held out."""
    chosen = (
        labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("labelled_id").isNotNull() & ~held_out(F.col("labelled_id")))
        .groupBy("labelled_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_documents)
    )
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # max_documents rows at most
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
        .orderBy("doc_id")
        .collect()
    )
    return fit(
        [r.text for r in rows], [r.label for r in rows], max_words=max_words, min_word_documents=min_word_documents
    )


def score(text: Column, model: LineModel) -> Column:
    """Quality from 0 to 1; higher where label 1 is likelier."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([quality(model, t) for t in texts], dtype="float64")

    return scores(text)


def quality_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's score, whether it was held out of training, and the label predicted for it."""
    model = train(docs, labels, id_col, text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), score(F.col(text_col), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose quality reaches the threshold, as they are; all of them, with a warning, if no label is usable."""
    model = train(docs, labels, id_col, text_col)
    if not model.shapes.any():
        warnings.warn("no document has a usable quality label, so all documents are kept")
        return docs
    return docs.where(score(F.col(text_col), model) >= THRESHOLD)
