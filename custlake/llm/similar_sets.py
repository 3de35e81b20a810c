"""Group documents whose sets of word shingles are nearly equal, by exact Jaccard similarity.

Shingles are counted over all documents.  If a set is sorted from its rarest
shingle to its most frequent one, a similar set has one of the first too, as too
few are left behind them.  Documents that share one of these form a group of
similar documents, and no link leaves a group.  So passages found in many
documents do not tie unlike ones, and most documents, which have enough shingles
of their own, are compared with none.  As similar sets differ in few shingles, it
is enough to count those of each set with the smallest hashes (see ``looked_at``).

Within a group, a token-group matrix decides what to compare: small bundles of
alike documents store the union of their shingles, and a document opens a bundle
only if enough of its own shingles lie in that union.  Large groups are cut into
blocks of few documents and few shingles, and a task compares two blocks.  Equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.llm.batches import id_and_text, map_parts
from custlake.llm.components import connected_components, saved
from custlake.llm.hashing import Pieces, mix
from custlake.llm.memo import forget

SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
BUNDLE = 16
BLOCK = 2000
BLOCK_SHINGLES = 1_000_000
BLOCK_CELLS = 400_000_000
COUNTED = 1000


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles.

    Words are runs without ASCII white space, with A to Z in lower case.  A text
    of fewer than ``words`` words has one shingle of all of them, or none.
    """
    raw = [t.encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    data = SMALL[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    ends = np.flatnonzero(blank & np.r_[False, ~blank[:-1]])
    word = Pieces(data).hash(starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, raw)]))
    joined = np.zeros(max(0, len(word) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined = mix(joined + word[k : k + len(joined)], k)
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            out.append(np.unique(joined[first : last - words + 1]))
        else:
            whole = np.zeros(1, dtype=np.uint64)
            for h in word[first:last]:
                whole = mix(whole + h, 99)
            out.append(whole[: int(last > first)])
    return out


def similar_pairs(sets: list[np.ndarray], queries: np.ndarray, members: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) of set numbers that are at least ``percent`` similar, through a token-group matrix."""
    sizes = np.array([len(s) for s in sets])
    tokens, number = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(number, np.cumsum(sizes)[:-1])
    # Alike documents lie side by side: by their smallest hashes, which similar sets mostly share.
    members = members[np.lexsort([sizes[members], *([sets[m][min(k, sizes[m] - 1)] for m in members] for k in (1, 0))])]
    flat = np.concatenate([own[m] for m in members])
    first = np.cumsum(np.r_[0, sizes[members]])
    bundles = -(-len(members) // BUNDLE)
    unions = np.zeros((bundles, len(tokens)), dtype=bool)
    unions[np.repeat(np.arange(len(members)) // BUNDLE, sizes[members]), flat] = True
    inside = np.zeros(len(tokens), dtype=bool)
    left, right = [], []
    for q in queries:
        least = -(-sizes[q] * percent // 100)
        opened = np.flatnonzero(unions[:, own[q]].sum(1) >= least)
        if not len(opened):
            continue
        inside[own[q]] = True
        for bundle in opened:
            low, high = bundle * BUNDLE, min(len(members), (bundle + 1) * BUNDLE)
            shared = np.add.reduceat(inside[flat[first[low] : first[high]]], first[low:high] - first[low], dtype=np.int64)
            near = members[low:high][100 * shared >= percent * (sizes[q] + sizes[members[low:high]] - shared)]
            left.append(np.full(len(near), q))
            right.append(near)
        inside[own[q]] = False
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size``, the smallest number that the pairs lead to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def looked_at(size: np.ndarray | int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of a set's smallest hashes are counted, and how many of these, at least, any similar set has too.

    Similar sets differ in few shingles, so a part of each set, the same for all
    by the order of the hashes, tells enough.
    """

    def least(n):
        return -(-n * percent // 100)

    def common(n):
        return np.minimum(-(-n // 4), least(n))

    return size - least(size) + common(size), common(least(size))


def shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that more than one set holds, with the number of sets, at most ``COUNTED``.

    Rows (shingle, whole) come sorted; a repeated row counts once.
    """
    forget()
    held, sent = np.empty((2, 0), dtype=np.int64), 0
    for batch in chain(batches, [None]):
        rows = np.concatenate([held, np.stack([batch.column(n).to_numpy() for n in ("shingle", "whole")])], axis=1) if batch else held
        if not rows.shape[1]:
            continue
        rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)]]
        starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
        lengths = np.diff(np.r_[starts, rows.shape[1]])
        if sent:  # the first shingle is one of those with more sets than are counted
            lengths[0] = max(lengths[0], COUNTED)
        sets = np.minimum(np.repeat(lengths, np.diff(np.r_[starts, rows.shape[1]])), COUNTED)
        # The last shingle may go on in the next batch.
        end = rows.shape[1] if batch is None or lengths[-1] >= COUNTED else starts[-1]
        out = np.flatnonzero(sets[sent:end] > 1) + sent
        yield pa.record_batch([pa.array(rows[1, out]), pa.array(sets[out]), pa.array(rows[0, out])], names=["whole", "sets", "shingle"])
        sent = int(end == rows.shape[1])
        held = rows[:, end - sent :]


def rarest_shingles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of each set, the shared shingles of which a similar set has at least one among its own.

    Rows (whole, sets, shingle) come sorted.  A set's first row has 0 for
    ``sets`` and the set's size for ``shingle``.
    """
    forget()
    held = np.empty((2, 0), dtype=np.int64)
    for batch in chain(batches, [None]):
        rows = np.concatenate([held, np.stack([batch.column(n).to_numpy() for n in ("whole", "shingle")])], axis=1) if batch else held
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
        lengths = np.diff(np.r_[starts, rows.shape[1]])
        counted, common = looked_at(rows[1, starts], percent)
        alone = counted - (lengths - 1)
        wanted = counted - common + 1 - alone
        at = np.arange(rows.shape[1]) - np.repeat(starts, lengths)
        end = rows.shape[1] if batch is None else starts[-1]
        out = np.flatnonzero((at > 0) & (at <= np.repeat(wanted, lengths)))
        out = out[out < end]
        yield pa.record_batch([pa.array(rows[1, out]), pa.array(rows[0, out])], names=["shingle", "whole"])
        held = rows[:, end:]


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100.  ``component_id`` is
    the smallest doc_id that links lead to, the document's own included.

    A text that is missing or without words has no shingles and is linked with
    nothing.  Every row gives one row.  Rows that share a doc_id are linked by
    it; rows without one get no component.  Other columns are ignored.
    """

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(part.column("text").to_pylist(), words)
        whole = np.array([mix(s, 5).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
        sizes = pa.array([len(s) for s in sets], pa.int64())
        return pa.record_batch([part.column("doc_id"), sizes, pa.array(whole)], names=["doc_id", "n_shingles", "whole"])

    def spread(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(part.column("text").to_pylist(), words)
        whole = np.array([mix(s, 5).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
        sets = [s[: looked_at(len(s), percent)[0]] for s in sets]
        whole = np.repeat(whole, [len(s) for s in sets])
        return pa.record_batch([pa.array(x.view(np.int64)) for x in (np.concatenate(sets), whole)], names=["shingle", "whole"])

    # The texts are read twice, as that costs less than keeping all shingles.
    described = saved(map_parts(id_and_text(docs), describe, "doc_id long, n_shingles long, whole long"))
    # One document stands for all with the same set.
    some = described.where("n_shingles > 0 and doc_id is not null")
    first = some.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"))

    each = map_parts(id_and_text(docs).where("doc_id is not null"), spread, "shingle long, whole long")
    shared = each.repartition("shingle").sortWithinPartitions("shingle", "whole").mapInArrow(shared_shingles, "whole long, sets long, shingle long")
    known = shared.union(first.select("whole", F.lit(0).cast("long"), "size"))
    rarest = known.repartition("whole").sortWithinPartitions("whole", "sets", "shingle").mapInArrow(
        lambda batches: rarest_shingles(batches, percent), "shingle long, whole long"
    )
    ties = rarest.select(F.col("whole").alias("a"), F.min("whole").over(Window.partitionBy("shingle")).alias("b"))
    groups = connected_components(ties).withColumnRenamed("component", "group")

    standing = saved(first.join(groups, first["whole"] == groups["id"]).select(F.col("first").alias("doc_id"), "group", "size"))
    n, shingles = F.col("n"), F.col("shingles")
    needed = F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES, F.sqrt(n * shingles / BLOCK_CELLS))).cast("int").alias("blocks")
    blocks = standing.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("shingles")).where("n > 1").select("group", needed)
    compared = standing.drop("size").join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))

    # Always by a shuffle, so that the job moves as much for its size on a small table as on a large one.
    texts = id_and_text(docs).join(compared.hint("merge"), "doc_id")
    # Texts travel rather than their shingles, as they take far less room when compressed.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = texts.select("doc_id", "group", "block", "text", other).select(
        "doc_id", "block", "text", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        forget()
        low, high = key[1].as_py(), key[2].as_py()
        ids, block = rows.column("doc_id").to_numpy(), rows.column("block").to_numpy()
        sets = shingle_sets(rows.column("text").to_pylist(), words)
        left, right = similar_pairs(sets, np.flatnonzero(block == low), np.flatnonzero(block == high), percent) if (block == high).any() else ([], [])
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.arange(len(ids))
        label = spanning_links(rank[left], rank[right], len(ids)) if len(left) else np.arange(len(ids))
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[order][linked], "b": ids[order][label[linked]]})

    links = tasks.groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")
    components = connected_components(links)
    classes = first.join(components, first["first"] == components["id"], "left").select("whole", F.coalesce("component", "first").alias("component"))
    joined = described.join(classes, (described["whole"] == classes["whole"]) & (described["n_shingles"] > 0), "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))
