"""Phrases whose words belong together, mined language by language.

Occurrences of phrases form a relation: piece, position and phrase. As in SETM (Houtsma
and Swami, 1995), it is kept sorted by piece and position and grows by one word a round:

1. the phrases are grouped and counted over all documents;
2. a semi-join leaves the occurrences of frequent phrases;
3. a merge-join of what is left with itself, by piece and adjacent position, gives the
   phrases that are one word longer.

The relation is stored in blocks. A block holds whole pieces, so the merge-join needs no
shuffle, and only the distinct phrases of a block with their counts are sent on to be
grouped. The semi-join looks phrases up in a bit table of fixed size, however many are
frequent. Its rare false hits go when the longer phrases are counted.

Most of the longer phrases are rare. Before any of them is written out, their occurrences
are counted in hashed cells, two bytes each, as in the method of Park, Chen and Yu (1995).
Phrases in a cell that stays below the least count can't be frequent and go at once. The
cells grow with the text up to ``MAX_CELL_BITS``; on texts of hundreds of gigabytes they
fill up, so that fewer rare phrases go early, and the result stays the same.

Defined results: a null text has no words. Documents without a language are a language of
their own, ``und``. Repeated rows count as often as they stand there. Empty tables give
empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.lineage import cut_lineage, stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: A phrase goes where a longer one that holds it occurs this often, in hundredths of its own count.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
#: Parts in which a language's phrases are ranked before they are ranked together.
PARTS = 64
#: Bytes of text in a block of the relation, and size of the table of frequent phrases.
BLOCK_BYTES = 1 << 22
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15
#: Cells are counted in slices of 2^16. There is one for about four occurrences, within these powers of two.
SLICE_BITS = 16
MAX_CELL_BITS = 29
#: Occurrences whose cells are sent together, so that the lists sent don't grow with blocks times slices.
SENT_CELLS = 1 << 21

#: The characters that end a piece become full stops, tabs become blanks.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKED = bytes.maketrans(PIECE_ENDS + b"\t", b"." * len(PIECE_ENDS) + b" ")
#: A block of occurrences in order. A gap of 1 leads to the next position of the same piece.
BLOCK = "lang string, gaps array<int>, codes array<int>, phrases array<string>, counts array<long>"


def block_of(lang: str, places: np.ndarray, codes: np.ndarray, phrases: pa.Array) -> pa.RecordBatch:
    """One row with the occurrences of a block's phrases in order."""
    lists = {
        "gaps": pa.array(np.diff(places, prepend=-1), "int32"),
        "codes": pa.array(codes, "int32"),
        "phrases": phrases,
        "counts": pa.array(np.bincount(codes, minlength=len(phrases)), "int64"),
    }
    columns = [pa.array([lang]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in lists.values())]
    return pa.RecordBatch.from_arrays(columns, ["lang", *lists])


def word_block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """The occurrences of single words."""
    text = b" . ".join([b"", *texts]).lower().translate(BLANKED).replace(b".", b" . ").strip()
    words = pc.ascii_split_whitespace(pa.array([text], "string")).values.dictionary_encode()
    codes = words.indices.to_numpy()
    places = np.flatnonzero(codes)  # the first word is a full stop
    return block_of(lang, places, codes[places] - 1, words.dictionary[1:])


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for i in range(batch.num_rows):  # row by row, as a batch's texts would fill the memory once more
            text = batch["text"][i].as_buffer().to_pybytes()
            waiting.setdefault(batch["lang"][i].as_py(), []).append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield from (word_block(*item) for item in waiting.items())
                waiting, size = {}, 0
    yield from (word_block(*item) for item in waiting.items())


def place_in_table(lang: Column, phrase: Column, bits: int) -> Column:
    return F.xxhash64(lang, phrase).bitwiseAND(F.lit(bits - 1)).cast("int")


def frequent_table(frequent: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits with those of all frequent phrases set."""
    place = place_in_table(F.col("lang"), F.col("phrase"), bits) + 1
    parts = (
        frequent.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
        .collect()  # at most bits / 8 bytes
    )
    table = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts:
        start = (row["part"] - 1) * BITMAP_BITS // 8
        table[start : start + BITMAP_BITS // 8] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return table


def longer_places(gaps: np.ndarray, codes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two frequent phrases stand at adjacent positions: the position and both codes."""
    kept = frequent[codes]
    codes, places = codes[kept], np.cumsum(gaps, dtype=np.int64)[kept] - 1
    next_to = np.flatnonzero(np.diff(places) == 1)
    return places[next_to], codes[next_to], codes[next_to + 1]


def cells_of(heads: np.ndarray, tails: np.ndarray, cell_bits: int) -> np.ndarray:
    """The cell of each longer phrase, hashed from the table places of its two parts."""
    mixed = (heads.astype(np.uint64) << np.uint64(32)) | tails.astype(np.uint64)
    for _ in range(2):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed & np.uint64((1 << cell_bits) - 1)


def is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


def with_table_places(blocks: DataFrame, table: np.ndarray) -> DataFrame:
    places = F.transform("phrases", lambda p: place_in_table(F.col("lang"), p, 8 * len(table)))
    return blocks.select("lang", "gaps", "codes", "phrases", places.alias("places"))


def full_cells(blocks: DataFrame, table: np.ndarray, cell_bits: int, min_count: int) -> np.ndarray:
    """A table of 2^``cell_bits`` bits with those of cells set that hold ``min_count`` occurrences or more."""

    def by_slice(waiting: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(waiting), return_counts=True)
        found = np.repeat(found, np.minimum(n, min_count))  # no need to tell more of a very frequent phrase
        slices, starts = np.unique(found >> np.uint32(SLICE_BITS), return_index=True)
        ends = np.append(starts, len(found)).astype(np.int32) * 2
        inner = found.astype("<u2")  # the lower 16 bits
        packed = pa.Array.from_buffers(pa.binary(), len(slices), [None, pa.py_buffer(ends), pa.py_buffer(inner)])
        return pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), packed], ["slice", "cells"])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for gaps, codes, place in zip(*batch.columns):
                place = place.values.to_numpy()
                _, heads, tails = longer_places(gaps.values.to_numpy(), codes.values.to_numpy(), is_set(table, place))
                waiting.append(cells_of(place[heads], place[tails], cell_bits).astype(np.uint32))
                if sum(map(len, waiting)) >= SENT_CELLS:
                    yield by_slice(waiting)
                    waiting = []
        if waiting:
            yield by_slice(waiting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, found in zip(batch["slice"].to_pylist(), batch["cells"]):
                known = counts.setdefault(number, np.zeros(1 << SLICE_BITS, dtype=np.uint32))
                np.add.at(known, np.frombuffer(found.as_buffer(), dtype="<u2"), 1)
        for number, known in counts.items():
            bits = np.packbits(known >= min_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], "int32"), pa.array([bits], "binary")], ["slice", "cells"])

    schema = "slice int, cells binary"
    tasks = max(1, (1 << cell_bits - SLICE_BITS) // 8)  # a fixed number, so that few slices meet in a task
    sent = with_table_places(blocks, table).select("gaps", "codes", "places").mapInArrow(cells, schema)
    full = np.zeros((1 << cell_bits) // 8, dtype=np.uint8)
    width = (1 << SLICE_BITS) // 8
    # At most 2^cell_bits / 8 bytes come back, all slices in one job.
    for row in sent.repartition(tasks, "slice").mapInArrow(count, schema).collect():
        full[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["cells"], dtype=np.uint8)
    return full


def last_words(phrases: pa.Array) -> pa.Array:
    """The last word of each phrase; all have the same number of words."""
    parts = pc.split_pattern(phrases, " ", max_splits=1, reverse=True).flatten()
    each = max(1, len(parts) // max(1, len(phrases)))
    return parts.take(pa.array(np.arange(each - 1, len(parts), each)))


def longer_phrases(blocks: DataFrame, table: np.ndarray, full: np.ndarray) -> DataFrame:
    """The merge-join of frequent phrases with those at the next position, block by block, without those in cells that aren't full."""
    cell_bits = (8 * len(full)).bit_length() - 1

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, gaps, codes, phrases, place in zip(*batch.columns):
                place, phrases = place.values.to_numpy(), phrases.values
                where, heads, tails = longer_places(gaps.values.to_numpy(), codes.values.to_numpy(), is_set(table, place))
                kept = is_set(full, cells_of(place[heads], place[tails], cell_bits))
                pairs, new_codes = np.unique(heads[kept] * np.int64(len(phrases)) + tails[kept], return_inverse=True)
                heads, tails = np.divmod(pairs, max(1, len(phrases)))
                longer = pc.binary_join_element_wise(phrases.take(pa.array(heads)), last_words(phrases.take(pa.array(tails))), " ")
                yield block_of(lang.as_py(), where[kept], new_codes, longer)

    return with_table_places(blocks, table).mapInArrow(extend, BLOCK)


def frequent_phrases(blocks: DataFrame, min_count: int) -> DataFrame:
    """One row (lang, phrase, n) for each phrase that occurs often enough."""
    counted = blocks.select("lang", F.inline(F.arrays_zip("phrases", "counts")))
    return counted.groupBy("lang", F.col("phrases").alias("phrase")).agg(F.sum("counts").alias("n")).where(F.col("n") >= min_count)


def joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def best_scores(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each phrase's lowest-scoring cut: a, l, r and score."""
    words = F.split("phrase", " ", -1)
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")
    known = lambda name: frequent.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * SCORE_SCALE, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    return (
        candidates.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), cut)
        .select("lang", "phrase", "a", "cut", joined(F.col("words"), 1, F.col("cut")).alias("l_part"), joined(F.col("words"), F.col("cut") + 1, F.size("words")).alias("r_part"))
        .join(known("l"), ["lang", "l_part"])
        .join(known("r"), ["lang", "r_part"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )


def covered_phrases(candidates: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the highest count of these."""
    words = F.split("phrase", " ", -1)
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size(words) - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda start: joined(words, start, length)),
        )
    )
    longer = candidates.where(F.size(words) > 2)
    return longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Each language's best phrases of 2 to ``max_words`` words.

    A phrase that occurs a times is cut where it scores lowest: its parts occur l and r
    times, and the score is 2 a / (l + r) in millionths. A phrase goes if a longer one
    holds it and occurs at least 80 % as often. ``n`` counts all words of the language.
    ``filter_bits`` is a power of two from 2^15 on.
    """
    rows = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), docs[text_col].alias("text"))
    blocks = stored(rows.where("text != ''").mapInArrow(word_blocks, BLOCK))
    totals = blocks.groupBy("lang").agg(F.sum(F.size("codes")).alias("words"))
    found = [cut_lineage(frequent_phrases(blocks, min_count))]
    for _ in range(max_words - 1):
        table = frequent_table(found[-1], filter_bits)
        occurrences = found[-1].agg(F.sum("n")).first()[0] or 0
        cell_bits = min(MAX_CELL_BITS, max(SLICE_BITS, (occurrences // 4).bit_length()))
        blocks = stored(longer_phrases(blocks, table, full_cells(blocks, table, cell_bits, min_count)))
        found.append(cut_lineage(frequent_phrases(blocks, min_count)))

    candidates = reduce(DataFrame.union, found[1:])
    covered = F.coalesce(100 * F.col("longer").cast("decimal(20,0)") >= COVERED_PERCENT * F.col("a").cast("decimal(20,0)"), F.lit(False))
    # The best of each part of a language first, so that a large one isn't ranked in one task.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    in_language = Window.partitionBy("lang").orderBy(*order)
    return (
        best_scores(candidates, reduce(DataFrame.union, found))
        .join(covered_phrases(candidates), ["lang", "phrase"], "left")
        .where(~covered)
        .withColumn("rank", F.row_number().over(in_part))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(in_language))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
    )
