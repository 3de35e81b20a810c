"""Link vectors of the same label whose cosine is high, through navigable small-world graphs.

The distinct vectors of a label are dealt to shards of bounded size.  Each shard
builds a hierarchical navigable small-world graph of its own vectors, and every
vector of the label is looked up in every shard.  A task holds two shards, or one
to be compared with itself, and looks each up in the other, so a link is known on
both sides.  All lookups of a task advance together, one array operation a step.

A lookup keeps its best finds in a beam.  For an audit, each graph also holds
vectors made to be barely near enough to some of its members, and the beams are
widened until lookups of these members find nearly all of them.  A vector with more links than the widest beam holds is
compared with the whole shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.components import connected_components, saved
from custlake.llm.memo import forget
from custlake.llm.similar_sets import spanning_links

SHARD = 8000
NEIGHBOURS = 16
WIDEST = 256
AUDITED = 200
SEARCHES = 1000


class Graph:
    """Layers of links between unit vectors, the sparsest last."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        random = np.random.default_rng(seed)
        level = np.minimum(random.geometric(1 - 1 / NEIGHBOURS, len(vectors)) - 1, 3) if len(vectors) else np.empty(0, int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(level.max(initial=0) + 1):
            members = np.flatnonzero(level >= k)
            self.layers.append((members, self._link(members, random)))

    def _link(self, members: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Links of one layer, built by inserting its vectors in batches that double in size."""
        links = np.full((len(self.vectors), 2 * NEIGHBOURS), -1)
        order = random.permutation(members)
        done = min(len(order), 4 * NEIGHBOURS)
        self._join(links, order[:done], order[:done])
        while done < len(order):
            new = order[done : 2 * done]
            searches = [self.vectors[new[low : low + SEARCHES]] for low in range(0, len(new), SEARCHES)]
            near = [self._walk(links, q, np.repeat(order[:1], len(q))[:, None], 2 * NEIGHBOURS)[0] for q in searches]
            self._join(links, new, np.concatenate(near))
            for low in range(0, len(new), 512):  # a batch's own vectors may be each other's nearest
                self._join(links, new[low : low + 512], new[low : low + 512])
            done += len(new)
        return links

    def _join(self, links: np.ndarray, new: np.ndarray, near: np.ndarray) -> None:
        """Link each new vector to its nearest candidates and back; each keeps its nearest links and some random ones."""
        if near.ndim == 1:
            products = self.vectors[new] @ self.vectors[near].T
            np.fill_diagonal(products, -2)
            near = near[np.argsort(-products, axis=1)[:, :NEIGHBOURS]]
        near = near[:, :NEIGHBOURS]
        left, right = np.repeat(new, near.shape[1]), near.ravel()
        keep = (right >= 0) & (left != right)
        left, right = np.r_[left[keep], right[keep]], np.r_[right[keep], left[keep]]
        touched = np.unique(left)
        old = links[touched]
        left, right = np.r_[left, np.repeat(touched, old.shape[1])], np.r_[right, old.ravel()]
        left, right = np.unique(np.stack([left, right])[:, right >= 0], axis=1)
        product = np.einsum("ij,ij->i", self.vectors[left], self.vectors[right])
        # Half of the links go to the nearest; the rest are spread, so that clusters stay reachable.
        order = np.lexsort((-product, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.r_[True, np.diff(left) != 0])
        rank = np.arange(len(left)) - np.repeat(first, np.diff(np.r_[first, len(left)]))
        spread = np.where(rank < NEIGHBOURS, rank, NEIGHBOURS + (right * 7919 + left) % 104729)
        order = np.lexsort((spread, left))
        left, right = left[order], right[order]
        inside = rank < links.shape[1]
        links[touched] = -1
        links[left[inside], rank[inside]] = right[inside]

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best finds of each query and their products, the best first; -1 where there are fewer."""
        rows = np.arange(len(queries))[:, None]
        beam = np.full((len(queries), width), -1)
        product = np.full(beam.shape, -2.0)
        entry = entry[:, :width]
        beam[:, : entry.shape[1]] = entry
        product[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("qkd,qd->qk", self.vectors[entry], queries), -2)
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)  # the last column takes the -1
        seen[rows, entry] = True
        fresh = beam >= 0
        active = np.arange(len(queries))
        while len(active):
            at = np.where(fresh[active], product[active], -3).argmax(1)
            open_ = fresh[active, at]
            active, at = active[open_], at[open_]
            if not len(active):
                break
            fresh[active, at] = False
            following = links[beam[active, at]]
            known = seen[active[:, None], following] | (following < 0)
            seen[active[:, None], following] = True
            found = np.where(known, -2.0, np.einsum("qkd,qd->qk", self.vectors[following], queries[active]))
            both = np.concatenate([product[active], found], 1)
            best = np.argpartition(-both, width - 1, axis=1)[:, :width]
            take = lambda a, b: np.take_along_axis(np.concatenate([a, b], 1), best, 1)
            beam[active] = take(beam[active], np.where(known, -1, following))
            fresh[active] = take(fresh[active], ~known)
            product[active] = np.take_along_axis(both, best, 1)
        order = np.argsort(-product, axis=1, kind="stable")
        return np.take_along_axis(beam, order, 1), np.take_along_axis(product, order, 1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.repeat(self.layers[-1][0][:1], len(queries))[:, None]
        for _, links in reversed(self.layers[1:]):
            entry = self._walk(links, queries, entry, 4)[0]
        return self._walk(self.layers[0][1], queries, entry, width)


def planted_links(members: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Some places among the members, and for each a vector whose cosine with the member there is just above ``least``."""
    some = np.linspace(0, len(members) - 1, min(AUDITED, len(members))).astype(int)
    aside = np.random.default_rng(1).normal(size=(len(some), members.shape[1]))
    aside -= (aside * members[some]).sum(1, keepdims=True) * members[some]
    aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-12)
    cosine = least + 0.05 * (1 - least)
    return some, cosine * members[some] + np.sqrt(1 - cosine * cosine) * aside


def width_needed(graph: Graph, some: np.ndarray, least: float, recall: float) -> int:
    """The narrowest beam with which the vectors at ``some`` find ``recall`` of the links planted at the graph's end; over ``WIDEST`` if none does."""
    planted = np.arange(len(graph.vectors) - len(some), len(graph.vectors))
    width = 2 * NEIGHBOURS
    while width <= WIDEST:
        found, product = graph.search(graph.vectors[some], width)
        if ((found == planted[:, None]).any(1) | (product >= least).all(1)).mean() >= recall:  # a full beam is widened anyway
            break
        width *= 2
    return width


def look_up(queries: np.ndarray, members: np.ndarray, least: float, recall: float, near: np.ndarray) -> None:
    """Mark in ``near`` (query, member) the pairs of unit vectors whose product is at least ``least``."""
    some, planted = planted_links(members, least)
    graph = Graph(np.concatenate([members, planted]))
    waiting = np.arange(len(queries))
    width = width_needed(graph, some, least, recall)
    while len(waiting) and width <= WIDEST:
        full = []
        for low in range(0, len(waiting), SEARCHES):
            own = waiting[low : low + SEARCHES]
            found, product = graph.search(queries[own], width)
            row, column = np.nonzero((product >= least) & (found >= 0) & (found < len(members)))
            near[own[row], found[row, column]] = True
            full.append(own[(product >= least).all(1)])
        waiting = np.concatenate(full)
        width *= 2
    for low in range(0, len(waiting), SEARCHES):  # more links than the widest beam holds, or an audit that never passed
        own = waiting[low : low + SEARCHES]
        near[own] = queries[own] @ members.T >= least


def deal(distinct: DataFrame) -> DataFrame:
    """The rows of every task: the vectors of shards ``low`` and ``high`` of a label; ``own`` is a vector's shard.

    ``distinct`` has label, embedding, first (an id) and copies.
    """
    space = ["label", F.size("embedding").alias("dimensions")]
    shards = distinct.groupBy(*space).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    placed = distinct.withColumn("dimensions", F.size("embedding")).join(shards, ["label", "dimensions"])
    placed = placed.withColumn("own", F.pmod(F.xxhash64("first"), "shards").cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    return other.select("label", "dimensions", "first", "copies", "embedding", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def link_near_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``least``.  ``n_links`` counts the other vectors
    linked with one, ``component_id`` is the smallest vec_id that links lead to,
    and ``kept`` tells whether that is the vector itself.  Every pair reported
    is exact and counts on both sides; audits hold the share of pairs found to ``recall``.

    A vector that is missing, zero or not finite, or has no label, is linked
    with nothing, as is one without a vec_id.  Only vectors of the same length
    are compared.  Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size > 0) & (size < float("inf")) & ~F.isnan(size)
    usable = vectors.where(F.coalesce(sound, F.lit(False)))
    # Equal vectors are looked up once, and count for all of them.
    distinct = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        forget()
        low, high = key[2].as_py(), key[3].as_py()
        embedding = rows.column("embedding").combine_chunks()
        values = embedding.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
        values /= np.sqrt((values * values).sum(1, keepdims=True))
        ids, copies, own = (rows.column(c).to_numpy() for c in ("first", "copies", "own"))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        near = np.zeros((len(left), len(right)), dtype=bool)
        if len(left) and len(right):
            look_up(values[left], values[right], least, recall, near)
            look_up(values[right], values[left], least, recall, near.T) if low != high else np.logical_or(near, near.T, out=near)
        if low == high:
            np.fill_diagonal(near, False)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.arange(len(ids))
        count = np.zeros(len(ids), dtype=np.int64)
        label = np.arange(len(ids))
        for at in range(0, len(left), SEARCHES):  # near copies may make a pair of every two vectors
            row, column = np.nonzero(near[at : at + SEARCHES])
            a, b = left[at + row], right[column]
            count += np.bincount(a, copies[b], minlength=len(ids)).astype(np.int64)
            if low != high:
                count += np.bincount(b, copies[a], minlength=len(ids)).astype(np.int64)
            label = spanning_links(np.r_[np.arange(len(ids)), rank[a]], np.r_[label, rank[b]], len(ids))
        label = label[rank]
        linked = (count > 0) | (ids[order][label] != ids)
        return pa.table({"a": ids[linked], "b": ids[order][label][linked], "links": count[linked]})

    found = saved(deal(distinct).groupBy("label", "dimensions", "low", "high").applyInArrow(compare, "a long, b long, links long"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "first", "left").join(components, "first", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    linked = usable.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component")
    rest = vectors.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    return linked.union(rest).select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
