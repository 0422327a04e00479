"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.lineage import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for each linked node; the component is its smallest node.

    Works by the large-star and small-star steps of Kiveris et al. (2014): each
    round ties a node's neighbours to the smallest of them, so that paths halve and
    every component ends as a star. Each round's links are written to the shared
    checkpoint folder. Links with a null end or equal ends are ignored.
    """
    stars = cut_lineage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("low"), F.col("high")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        tied = (
            stars.select(F.col("low").alias("node"), "high")
            .join(least.where("least < node"), "node", "left")
            .select("high", F.coalesce("least", "node").alias("low"))
        ).distinct()
        lowest = tied.groupBy("high").agg(F.min("low").alias("lowest"))
        stars = cut_lineage(
            tied.join(lowest, "high")
            .select(F.explode(F.array(F.struct("high", F.col("lowest").alias("low")), F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("link"))
            .select("link.high", "link.low")
            .where("high != low")
            .distinct()
        )
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select(F.col("low"), F.col("low")).distinct()
    )


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
