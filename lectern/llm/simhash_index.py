"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is eight positional bytes. Fingerprints that differ in at most
three bits differ in at most three bytes, so they share at least five. The inverted
index lists every distinct fingerprint under combinations of four positions with
their bytes. The fourteen combinations are the blocks of the Steiner system
S(3, 4, 8): whichever three positions differ, one block avoids them all. So every
pair that can link meets in the index, and a list is 2^24 times shorter than that
of a single byte. Within a list the shared positional bytes are tallied for each
pair, pairs with five or more are retained, and their bits are compared.

Equal fingerprints are folded into one before indexing, and a list passes on only
links that join parts not joined yet, so groups of copies never turn into all pairs.

Defined results: a text without words, or a null one, has the fingerprint zero and
links like any other. A null id names a component only if no other id is in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.lineage import cut_lineage
from lectern.llm.text import quoted

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Pairs compared at a time.
PAIR_BLOCK = 1 << 20


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint: the majority of each bit over the shingles' XXH64."""
    words = (text or "").encode().lower().split()  # on bytes, both treat ASCII alone
    if not words:
        return 0
    joined, size = memoryview(b" ".join(words)), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[size - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(values.view(np.int64))

    return fingerprints(text)


def position_blocks() -> list[int]:
    """Bit masks of the fourteen blocks of four byte positions.

    Numbered 0 to 7 as points of a binary cube, four positions are a block when
    their numbers cancel out under exclusive or.
    """
    blocks = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    return [sum(0xFF << 8 * p for p in block) for block in blocks]


def list_links(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join the distinct fingerprints of one index list as all close pairs would."""
    values = members.view(np.uint64)
    parent = np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links, step = [], max(1, PAIR_BLOCK // len(values))
    for start in range(0, len(values), step):
        differing = values[start : start + step, None] ^ values[None, :]
        shared = sum(((differing >> np.uint64(8 * p)) & np.uint64(255)) == 0 for p in range(8))
        rows, cols = np.nonzero(shared >= 8 - max_bits)
        close = (cols < rows + start) & (np.bitwise_count(differing[rows, cols]) <= max_bits)
        for i, j in zip((rows[close] + start).tolist(), cols[close].tolist()):
            if (a := root(i)) != (b := root(j)):
                parent[max(a, b)] = min(a, b)
                links.append((int(members[i]), int(members[j])))
    return links


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join distinct fingerprints exactly as all pairs within ``max_bits`` would."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds pairs that differ in at most three bits")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for m in batch["members"] for link in list_links(np.asarray(m, dtype=np.int64), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    signed = [m - (1 << 64) if m >> 63 else m for m in position_blocks()]
    entries = [F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)]
    lists = (
        fingerprints.select("fingerprint", F.explode(F.array(*entries)).alias("entry"))
        .groupBy("entry.block", "entry.bytes")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return lists.select("members").mapInPandas(linked, "a long, b long")


def _marked(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every row's key and fingerprint, and for each fingerprint the first row key of its component.

    A row key is (id is null, id, text hash), so the smallest has the smallest id.
    """
    marked = cut_lineage(
        docs.select(row_key(docs[id_col], docs[text_col]), fingerprint(docs[text_col], shingle_words).alias("fingerprint"))
    )
    copies = marked.groupBy("fingerprint").agg(F.min("row_key").alias("row_key"))
    parts = connected_components(near_links(copies.select("fingerprint"), max_bits))
    placed = copies.join(parts, copies["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "row_key", F.coalesce("component", "fingerprint").alias("part")
    )
    first = placed.groupBy("part").agg(F.min("row_key").alias("first"))
    return marked, placed.join(first, "part").select("fingerprint", "first")


def row_key(doc_id: Column, text: Column) -> Column:
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("row_key")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document's fingerprint and component, the smallest id reachable over links."""
    marked, components = _marked(docs, id_col, text_col, shingle_words, max_bits)
    return marked.join(components, "fingerprint").select(
        F.col("row_key.doc_id").alias("doc_id"), "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents with one of each group of near-duplicates: that with the smallest id.

    Equal rows count as one. A document without an id stays only where its whole group
    has none.
    """
    _, components = _marked(docs, id_col, text_col, shingle_words, max_bits)
    kept = components.select(F.col("first").alias("row_key")).distinct()
    row = docs.select(row_key(docs[id_col], docs[text_col]), F.struct(*[docs[quoted(c)] for c in docs.columns]).alias("document"))
    stay = row.join(kept, "row_key", "left_semi").groupBy("row_key").agg(F.first("document").alias("document"))
    return stay.select(*[F.col("document")[c].alias(c) for c in docs.columns])


def near_duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints as 16 hexadecimal digits, with every document's component."""
    found = near_duplicates(docs, id_col, text_col)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
