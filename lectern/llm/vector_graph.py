"""Near-duplicate vectors by navigable small-world graphs.

Vectors are compared only within their label. Equal vectors are folded into one first,
so a group of copies, however large, is searched for once. A label's vectors are dealt
by hash into shards, and each shard builds a hierarchical navigable small-world graph
(Malkov and Yashunin, 2018). Every vector of the label then queries every shard, in
blocks.

The beam of all queries is widened until an audit passes: for some vectors of the shard,
each one's hits are held against a comparison with the whole shard. A query whose worst
hit is still close enough to link is compared with the whole shard, too. The cosine of
every hit is computed anew in double precision, and hits below the threshold go.

Each shard and block passes on link counts, and only those links that join parts not
joined yet; the connected components are then found over all of them.

Defined results: vectors that are null, zero, or hold a null or non-finite component
link with nothing, nor do vectors without a label. Vectors of different lengths don't
link. Repeated rows are vectors of their own, linked to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.lineage import cut_lineage

MIN_COSINE = 0.98
SHARD_VECTORS = 8192
QUERY_BLOCK = 256
#: How far single precision may be off while searching.
SLACK = 1e-4
AUDITED, AUDIT_RECALL = 64, 0.99


class SmallWorldGraph:
    """A hierarchical graph over unit vectors, built and searched in batches."""

    def __init__(self, vectors: np.ndarray, degree: int = 16, build_beam: int = 48, seed: int = 0):
        self.vectors, self.degree = vectors.astype(np.float32), degree
        n = len(vectors)
        levels = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(degree)).astype(int)
        levels[:1] = levels.max(initial=0)
        #: For each level, every vector's neighbours; -1 fills the rest.
        self.neighbours = [np.full((n, 2 * degree), -1, dtype=np.int32) for _ in range(levels.max(initial=0) + 1)]
        done = 1
        while done < n:
            batch = np.arange(done, min(n, done + min(QUERY_BLOCK, done)))
            self._insert(batch, levels, build_beam)
            done = batch[-1] + 1

    def _insert(self, batch: np.ndarray, levels: np.ndarray, beam: int) -> None:
        queries = self.vectors[batch]
        entry = np.zeros((len(batch), 1), dtype=np.int32)
        for level in range(len(self.neighbours) - 1, -1, -1):
            found, scores = self._search_level(queries, entry, level, beam if (levels[batch] >= level).any() else 1)
            entry = found[:, :1]
            own = np.flatnonzero(levels[batch] >= level)
            if not len(own):
                continue
            among = queries[own] @ queries[own].T  # the batch's vectors are neighbours of each other, too
            np.fill_diagonal(among, -2)
            ids = np.hstack([found[own], np.broadcast_to(batch[own], among.shape)])
            best = np.hstack([scores[own], among])
            for node, row, score in zip(batch[own], ids, best):
                self._connect(level, node, row[np.argsort(-score, kind="stable")[: 4 * self.degree]])

    def _connect(self, level: int, node: int, candidates: np.ndarray) -> None:
        """Links a vector with near ones that lie in different directions, both ways."""
        links = self.neighbours[level]
        chosen = self._spread(node, candidates[candidates >= 0], self.degree)
        # Vectors of the same batch may have linked to this one already.
        own = [*dict.fromkeys([*chosen.tolist(), *links[node][links[node] >= 0].tolist()])][: links.shape[1]]
        links[node] = -1
        links[node, : len(own)] = own
        for other in chosen:
            row = links[other]
            free = np.flatnonzero(row < 0)
            if node in row:
                continue
            if len(free):
                row[free[0]] = node
            else:
                every = np.append(row, node)
                every = every[np.argsort(-(self.vectors[every] @ self.vectors[other]), kind="stable")]
                kept = self._spread(other, every, len(row))
                links[other] = -1
                links[other, : len(kept)] = kept

    def _spread(self, node: int, candidates: np.ndarray, most: int) -> np.ndarray:
        """From near to far, those nearer to ``node`` than to any chosen before; the nearest others fill up."""
        candidates = candidates[candidates != node]
        if len(candidates) <= 2:
            return candidates[:most]
        near = self.vectors[candidates]
        to_node, between = (near @ self.vectors[node]).tolist(), near @ near.T
        rest, chosen, to_chosen = np.ones(len(candidates), dtype=bool), [], np.full(len(candidates), -2, dtype=np.float32)
        for i, score in enumerate(to_node):
            if to_chosen[i] < score:
                chosen.append(i)
                np.maximum(to_chosen, between[i], out=to_chosen)
                if len(chosen) == most // 2:
                    break
        rest[chosen] = False
        return candidates[[*chosen, *np.flatnonzero(rest)[: most - len(chosen)]]]

    def _search_level(self, queries: np.ndarray, entry: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors met from the entry on, with their scores, best first; -1 and -2 fill up."""
        rows, links = np.arange(len(queries))[:, None], self.neighbours[level]
        ids = np.full((len(queries), beam), -1, dtype=np.int32)
        scores = np.full(ids.shape, -2, dtype=np.float32)
        ids[:, :1], scores[:, :1] = entry, np.einsum("qd,qd->q", self.vectors[entry[:, 0]], queries)[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)  # the last one stands for -1
        seen[rows, entry], seen[:, -1] = True, True
        spent = ids < 0
        while len(active := np.flatnonzero(~spent.all(axis=1))):
            at = np.argmin(spent[active], axis=1)  # the best one not yet followed
            spent[active, at] = True
            near = links[ids[active, at]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            value = np.where(fresh, np.einsum("qnd,qd->qn", self.vectors[near], queries[active]), -2)
            all_scores = np.hstack([scores[active], value])
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[active] = np.take_along_axis(all_scores, order, axis=1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(fresh, near, -1)]), order, axis=1)
            spent[active] = np.take_along_axis(np.hstack([spent[active], ~fresh]), order, axis=1)
        return ids, scores

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), dtype=np.int32)
        for level in range(len(self.neighbours) - 1, 0, -1):
            entry = self._search_level(queries, entry, level, 1)[0]
        return self._search_level(queries, entry, 0, min(beam, len(self.vectors)))

    def close_to(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) that score at least ``least``, each pair once.

        A query whose beam is full of hits lies in a dense group. It is compared with the
        whole shard, which is quicker than beams as wide as such a group.
        """
        for start in range(0, len(queries), QUERY_BLOCK):
            rows = np.arange(start, min(len(queries), start + QUERY_BLOCK))
            full = np.ones(len(rows), dtype=bool)
            if beam < len(self.vectors) // 2:
                ids, scores = self.search(queries[rows], beam)
                full = scores[:, -1] >= least
                row, place = np.nonzero((scores >= least) & ~full[:, None])
                yield rows[row], ids[row, place]
            row, found = np.nonzero(queries[rows[full]] @ self.vectors.T >= least)
            yield rows[full][row], found

    def audited_beam(self, least: float, beam: int = 16) -> int:
        """The narrowest beam, doubled from ``beam``, that finds what comparing with every vector finds.

        Recall is averaged over vectors, not hits, so a large group of near copies can't hide
        what others miss. Vectors that hit only themselves are averaged apart for the same reason.
        """
        sample = self.vectors[:: max(1, len(self.vectors) // AUDITED)]
        true = (sample @ self.vectors.T >= least).sum(axis=1)
        linked = true > 1
        while beam < len(self.vectors):
            found = np.zeros(len(sample), dtype=np.int64)
            for rows, _ in self.close_to(sample, least, beam):
                found += np.bincount(rows, minlength=len(sample))
            recall = (found - linked) / np.maximum(true - linked, 1)  # a hit on itself is no link
            if all(recall[part].mean() >= AUDIT_RECALL for part in (linked, ~linked) if part.any()):
                return beam
            beam *= 2
        return beam


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, in double precision and without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def join_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the parts of linked vectors in place; each part is numbered by its first vector."""
    while ((x := part[a]) != (y := part[b])).any():
        np.minimum.at(part, np.maximum(x, y), np.minimum(x, y))
        while (part[part] != part).any():
            part[:] = part[part]


def shard_links(queries: pd.Series, shard: pd.Series, graph: SmallWorldGraph, beam: int, least: float) -> pd.DataFrame:
    """Per query vector, how many vectors of the shard it links to; and links that join their parts."""
    dim = queries["dim"]
    asked, known = (unit(np.asarray(x, dtype=np.float64).reshape(-1, dim)) for x in (queries["vectors"], shard["vectors"]))
    asked_ids, known_ids = np.asarray(queries["nodes"]), np.asarray(shard["nodes"])
    copies, links = np.asarray(shard["copies"]), np.zeros(len(asked), dtype=np.int64)
    nodes = np.unique(np.concatenate([asked_ids, known_ids]))
    of_asked, of_known, part = np.searchsorted(nodes, asked_ids), np.searchsorted(nodes, known_ids), np.arange(len(nodes))
    for rows, found in graph.close_to(asked.astype(np.float32), least - SLACK, beam):
        for i in range(0, len(rows), 1 << 16):
            a, b = rows[i : i + (1 << 16)], found[i : i + (1 << 16)]
            good = (np.einsum("nd,nd->n", asked[a], known[b]) >= least) & (asked_ids[a] != known_ids[b])
            a, b = a[good], b[good]
            links += np.bincount(a, copies[b], len(asked)).astype(np.int64)
            join_parts(part, of_asked[a], of_known[b])
    joined = np.flatnonzero(part != np.arange(len(nodes)))
    return pd.DataFrame({
        "a": np.concatenate([asked_ids, nodes[joined]]),
        "b": np.concatenate([asked_ids, nodes[part[joined]]]),
        "links": np.concatenate([links, np.zeros(len(joined), dtype=np.int64)]),
    })


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above all numbers
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Every vector's number of links and its component, the smallest id reachable over links.

    Returns vec_id, n_links, component_id and kept, which is true for the vector that
    names its component.
    """
    vector, label = F.col(vector_col), F.col(label_col)
    marked = vectors.select(
        F.col(id_col).alias("vec_id"),
        label.alias("label"),
        F.when(usable(vector) & label.isNotNull(), vector).alias("vector"),
    ).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    folded = cut_lineage(
        marked.where("node is not null")
        .groupBy("node", "label", "vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("dim", F.size("vector"))
    )
    space = ["label", "dim"]
    shard_counts = folded.groupBy(space).agg(F.ceil(F.count(F.lit(1)) / shard_vectors).alias("shards"))
    item = F.struct("node", "copies", "vector")
    shards = cut_lineage(
        folded.join(shard_counts, space)
        .groupBy(*space, "shards", F.pmod("node", "shards").alias("shard"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select(
            *space, "shards", "shard",
            F.col("items.node").alias("nodes"), F.col("items.copies").alias("copies"), F.flatten("items.vector").alias("vectors"),
        )
    )
    asking = shards.select(
        *space, F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), F.struct("dim", "nodes", "vectors").alias("queries")
    )
    asked = shards.select(*space, "shard", F.struct("nodes", "copies", "vectors").alias("known"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built, graph, beam = None, None, 0
        for batch in batches:
            for row in batch.to_dict("records"):
                if built != (key := (row["label"], row["dim"], row["shard"])):
                    known = unit(np.asarray(row["known"]["vectors"], dtype=np.float64).reshape(-1, row["dim"]))
                    built, graph = key, SmallWorldGraph(known)
                    beam = graph.audited_beam(min_cosine)
                yield shard_links(row["queries"], row["known"], graph, beam, min_cosine)

    found = cut_lineage(asking.join(asked, [*space, "shard"]).mapInPandas(search, "a long, b long, links long"))
    parts = connected_components(found.where("a != b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = (
        folded.select("node", "copies", "first_id")
        .join(counts, "node")
        .join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = placed.join(first, "component").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return (
        marked.select("vec_id", "node")
        .join(known, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
