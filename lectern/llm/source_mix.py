"""Mixing of sources to target weights.

Every document draws a key from a hash of its id. Within a source the documents
stand in key order, and the mix takes whole passes over the source, then a last
pass that ends where the running sum of sizes meets the source's budget.

The running sums are distributed: a source of n documents is cut into about
sqrt(n) key ranges of about sqrt(n) documents each. Sums run inside each range,
and a window over one row per range supplies the sum before it. So neither a hot
source nor a large one meets in one task. Texts are read once and never shuffled.

The table of sources, one row each, is summed up on the driver.

Defined results: a null text has size 0, a null source is a source of its own and
the last in order. Documents with equal ids stand side by side in the order of
their sizes. A source without words has the target 0. Empty tables give empty
results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.lineage import cut_lineage
from lectern.llm.text import quoted, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3


def source_targets(sizes: Sequence[int], weights: Sequence[float], max_epochs: float) -> list[float]:
    """Shares of the total size by weight, none above ``max_epochs`` times its source's size.

    What a source cannot take is shared again by weight among the others.
    """
    targets, left, open_sources = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * level > max_epochs * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_epochs * sizes[i]) if full else weights[i] * level
        left -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def draw(doc_id: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) * F.lit(2.0**-53)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        draw(F.col(id_col), seed).alias("draw"),
    )


def _budgets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row per source with its size, target, whole epochs and the words of the last one."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))  # Python orders texts by code point
    sizes = [r["size"] for r in rows]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], max_epochs)
    budgets = []
    for number, (row, size, target) in enumerate(zip(rows, sizes, targets)):
        epochs, rest = divmod(round(target), size) if size else (0, 0)
        budgets.append((number, row.source, size, target, epochs, rest, int(row.documents**0.5) + 1))
    schema = "source_no int, source string, source_size long, target double, epochs long, rest long, ranges long"
    return sized.sparkSession.createDataFrame(budgets, schema)


def _positions(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Every document with ``before``, the words of its source that stand before it."""
    known = budgets.withColumnRenamed("source", "known_source")
    placed = (
        sized.join(known, F.col("source").eqNullSafe(F.col("known_source")))
        .drop("source", "known_source")
        .withColumn("range", F.floor(F.col("draw") * F.col("ranges")))
    )
    in_range = Window.partitionBy("source_no", "range").orderBy("draw", "doc_id", "size")
    ranges = placed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("source_no", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    running = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        placed.withColumn("before", running - F.col("size"))
        .join(offsets, ["source_no", "range"])
        .withColumn("before", F.col("before") + F.col("offset"))
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, size, source_size, target and taken. The last document of a
    source's last pass gives only the words that its budget still holds.
    """
    sized = cut_lineage(_sized(docs, id_col, text_col, source_col, seed))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return _positions(sized, _budgets(sized, weights, max_epochs)).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mix, whole, each as many times as the mix takes it.

    The last pass ends with the document that brings its source nearest to the
    target. Sources without words keep their documents once.
    """
    sized = cut_lineage(_sized(docs, id_col, text_col, source_col, seed))
    budgets = _budgets(sized, weights, max_epochs)
    taken = _positions(sized, budgets).where(F.col("before") + F.col("size") / 2 < F.col("rest"))
    cuts = taken.groupBy("source_no").agg(F.max("draw").alias("cut"))
    plan = budgets.join(cuts, "source_no", "left").select(
        F.col("source").alias("known_source"),
        F.when(F.col("source_size") == 0, 1).otherwise(F.col("epochs")).cast("int").alias("epochs"),
        "cut",
    )
    row = docs.select(F.struct(*[docs[quoted(c)] for c in docs.columns]).alias("document"))
    document = F.col("document")
    in_last = F.coalesce(draw(document[id_col], seed) <= F.col("cut"), F.lit(False)).cast("int")
    return (
        row.join(plan, document[source_col].eqNullSafe(F.col("known_source")))
        .select("document", F.explode(F.array_repeat(F.lit(0), F.col("epochs") + in_last)))
        .select(*[document[c].alias(c) for c in docs.columns])
    )
