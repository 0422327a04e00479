"""Importance resampling of documents towards a target distribution.

Words and pairs of neighbouring words are hashed into buckets. A bucket gains by how much
more often its features occur in the target texts than in the documents, and a document
weighs as much as its features gain on average. With Gumbel noise added, taking the
highest scores draws documents without replacement, with chances in proportion to the
exponentials of their weights.

The texts are read twice: once to count buckets and once to weigh documents. Each time a
batch's features are interned in an open-addressed table, which finds them by their
XXH64 and compares their bytes. A slot stands for one feature and holds its bucket and
its count, so hashing to buckets is done once for a distinct feature, and gains are
gathered by the slots of all occurrences.

Ranks are distributed: scores are counted, and each document stands behind all with
higher scores and those with its own score and a smaller id.

Defined results: a null text has no words. A text without features weighs 0. Repeated rows
are documents of their own. A null id stands before all others and draws like an empty
one. Without target texts, all buckets' gains come from the documents alone. Empty tables
give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.lineage import cut_lineage

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: Bytes of text whose features are interned together.
BLOCK_BYTES = 1 << 21
#: ASCII letters in lower case and digits; all other ASCII characters become blanks.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


class FeatureTable:
    """An open-addressed table of one batch's features."""

    def __init__(self, features: list[bytes], buckets: int = BUCKETS):
        size = 1 << max(4, (2 * len(features)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, features), dtype=np.uint64, count=len(features))
        values = np.empty(len(features), dtype=object)
        values[:] = features
        owner = np.full(size, -1, dtype=np.int64)  # the occurrence that took the slot
        home, open_ones = (keys & np.uint64(size - 1)).astype(np.int64), np.arange(len(features))
        #: Every occurrence's slot.
        self.slots = home
        while len(open_ones):
            at = self.slots[open_ones]
            free = owner[at] < 0
            owner[at[free]] = open_ones[free]
            held = owner[at]
            same = keys[held] == keys[open_ones]
            same[same] = values[held[same]] == values[open_ones[same]]
            open_ones = open_ones[~same]
            self.slots[open_ones] = (self.slots[open_ones] + 1) & (size - 1)
        taken = np.flatnonzero(owner >= 0)
        #: Every slot's bucket and count.
        self.buckets = np.zeros(size, dtype=np.int64)
        self.buckets[taken] = np.fromiter(map(crc32, values[owner[taken]]), dtype=np.int64, count=len(taken)) % buckets
        self.counts = np.bincount(self.slots, minlength=size)


def feature_blocks(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The features of the texts in blocks, with the row of the text that each is from."""
    block, rows, sizes, taken = [], [], [], 0
    for row, text in enumerate(texts):
        raw, start, last = (text or "").encode("utf-8", "replace").translate(WORD_BYTES), 0, []
        while start < len(raw):
            end = start + BLOCK_BYTES
            if end < len(raw):  # a word that goes on past a block belongs to it as a whole
                end = raw.find(b" ", end) % (len(raw) + 1)
            words = last + raw[start:end].split()
            own = words[len(last) :] + [b"%b %b" % pair for pair in zip(words, words[1:])]
            block += own
            rows.append(row)
            sizes.append(len(own))
            last, taken, start = words[-1:], taken + end - start, end
            if taken >= BLOCK_BYTES:
                yield block, np.repeat(rows, sizes)
                block, rows, sizes, taken = [], [], [], 0
    if block:
        yield block, np.repeat(rows, sizes)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features, _ in feature_blocks(batch["text"].tolist()):
                table = FeatureTable(features, buckets)
                np.add.at(total, table.buckets, table.counts)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():  # a row for each bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target texts to that in the documents."""
    all_documents, all_target, buckets = float(documents.sum()), float(target.sum()), len(documents)
    ratio = [(t + 1.0) * (all_documents + buckets) / ((s + 1.0) * (all_target + buckets)) for s, t in zip(documents, target)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], dtype=np.int64)


@dataclass
class Weights:
    """What texts weigh by the gains of their features' buckets."""

    gains: np.ndarray

    def of_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of features and its weight, the floored mean of their gains."""
        count, gain = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for features, rows in feature_blocks(texts):
            table = FeatureTable(features, len(self.gains))
            np.add.at(gain, rows, self.gains[table.buckets][table.slots])
            count += np.bincount(rows, minlength=len(texts))
        return count, gain // np.maximum(count, 1)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """A struct of n_features and weight for each text."""

    @F.pandas_udf("n_features long, weight long")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = Weights(gains)
        for texts in batches:
            count, weight = weights.of_texts(texts.tolist())
            yield pd.DataFrame({"n_features": count, "weight": weight})

    return weighed(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every document's features, weight and score, with its rank if it is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    weighed = docs.select(docs[id_col].alias("doc_id"), weigh(docs[text_col], gains).alias("found"))
    scored = cut_lineage(
        weighed.select("doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    )
    # n words have n - 1 pairs beside them.
    able = F.col("n_features") >= max(0, 2 * min_words - 1)
    drawn = scored.where(able).count() * percent // 100
    by_score = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))  # whole numbers in a narrow range
    higher = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    places = by_score.select("score", F.coalesce(higher, F.lit(0)).alias("higher"))
    in_score = Window.partitionBy("score", able).orderBy("doc_id", "n_features", "weight")
    rank = F.col("higher") + F.row_number().over(in_score)
    return scored.join(places, "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(able & (rank <= drawn), rank).alias("rank")
    )
