"""Remove passages that occur earlier in the corpus, byte for byte.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or further up in the same one) is removed; overlapping strings join.

A suffix array finds such strings, but sorting every suffix of a large corpus
together is neither possible nor needed.  Each string belongs to the piece of a
few dozen bytes in it that has the lowest hash, its anchor.  Equal strings have
equal anchors, and the strings around one place of an anchor form a stretch of
text.  So stretches, described by two hashes, are sorted by anchor:

* a stretch equal to an earlier one is a repeat as a whole;
* an anchor seen in only one kind of stretch has no repeats;
* the few anchors with several kinds of stretches, at the edges of what was
  copied, go through a suffix array of the stretches' text;
* if an anchor has too many kinds of stretches for one array, as a common line in
  ever different surroundings has, its strings are dealt out one by one, by their
  own hash, and equal ones meet in a suffix array of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from custlake.llm.batches import id_and_text, map_parts, parts
from custlake.llm.components import saved
from custlake.llm.hashing import Pieces, mix
from custlake.llm.suffix_order import common_prefixes, suffix_order

ANCHOR = 32
SORTED_BYTES = 8 << 20


def lowest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest of the ``width`` hashes from each place on; the first of equal ones."""
    n = len(hashes) - width + 1
    rows = -(-len(hashes) // width)
    values = np.full(rows * width, np.uint64(2**64 - 1))
    values[: len(hashes)] = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    values = values.reshape(rows, width)
    ahead = np.minimum.accumulate(values, axis=1).ravel()
    back = np.minimum.accumulate(values[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, anchor and content of each stretch."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    anchor = min(ANCHOR, length)
    pieces = Pieces(data)
    hashes = pieces.windows(anchor)
    lowest = lowest_places(hashes, length - anchor + 1)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(lowest)]
    inside = np.arange(len(lowest)) + length <= ends[text]
    at = np.flatnonzero(inside & np.r_[True, (np.diff(lowest) != 0) | ~inside[:-1] | (np.diff(text) != 0)])
    last = np.flatnonzero(inside & np.r_[(np.diff(lowest) != 0) | ~inside[1:] | (np.diff(text) != 0), True])
    content = mix(pieces.hash(at, last + length), 3)
    start = at - (ends - sizes)[text[at]]
    return text[at], start, last - at + 1, hashes[lowest[at]].view(np.int64), content.view(np.int64)


class Sorter:
    """Reads stretches in order of anchor, content, doc_id and start, and tells repeats and doubtful ones."""

    def __init__(self):
        self.last: tuple | None = None  # anchor, content, doc_id and start of the last row
        self.waiting: np.ndarray | None = None  # the only kind of stretch of the last anchor so far

    def read(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` has columns anchor, content, doc_id, start, n; the result adds 1 for a doubtful row, 0 for a repeat."""
        if not len(rows):
            return np.empty((0, 6), np.int64)
        before = np.roll(rows, 1, axis=0)
        before[0, :4] = self.last if self.last is not None else ~rows[0, :4]
        alike = (rows[:, 0] == before[:, 0]) & (rows[:, 1] == before[:, 1])
        copy = alike & (rows[:, 2] == before[:, 2]) & (rows[:, 3] == before[:, 3])  # a repeated row of the table
        self.last = tuple(rows[-1, :4])
        kinds = rows[~alike]
        if self.waiting is not None:
            kinds = np.concatenate([self.waiting, kinds])
        doubtful = kinds[:0]
        if len(kinds):
            opens = np.flatnonzero(np.r_[True, np.diff(kinds[:, 0]) != 0])
            count = np.diff(np.r_[opens, len(kinds)])
            several = np.repeat(count > 1, count)
            # The last anchor may go on in the next rows; its last kind then stands for it again.
            self.waiting = kinds[-1:]
            doubtful = kinds[several]
        repeats = rows[alike & ~copy]
        return np.concatenate([np.c_[repeats, np.zeros(len(repeats), np.int64)], np.c_[doubtful, np.ones(len(doubtful), np.int64)]])


def repeated_strings(places: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """doc_id, start and number of the strings in the stretches ``texts`` that start earlier in another one.

    ``places`` has doc_id and start of each stretch.
    """
    order = np.lexsort((places[:, 1], places[:, 0]))
    sizes = np.array([len(texts[k]) for k in order])
    text = np.zeros(sizes.sum() + len(sizes), dtype=np.int16)
    begins = np.cumsum(sizes + 1) - sizes - 1
    filled = np.ones(len(text), dtype=bool)
    filled[begins + sizes] = False
    text[filled] = np.frombuffer(b"".join(texts[k] for k in order), dtype=np.uint8) + np.int16(1)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(order)), counts)
    starts = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    ranked = suffix_order(text, starts, length)
    opens = np.flatnonzero(common_prefixes(text, ranked, length) < length)
    first = np.repeat(np.minimum.reduceat(ranked, opens), np.diff(np.r_[opens, len(ranked)]))
    later = np.sort(ranked[ranked != first])
    owner = np.searchsorted(begins, later, side="right") - 1
    doc, start = places[order[owner], 0], places[order[owner], 1] + later - begins[owner]
    runs = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(doc) != 0)]) if len(later) else np.empty(0, int)
    return np.c_[doc[runs], start[runs], np.diff(np.r_[runs, len(later)])]


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, start and n: strings of ``length`` bytes from ``start`` and the n - 1 next places that start earlier too."""
    docs = id_and_text(docs).where("doc_id is not null")

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        text, start, n, anchor, content = stretches([t.encode() for t in part.column("text").to_pylist()], length)
        ids = part.column("doc_id").to_numpy()[text]
        return pa.record_batch([pa.array(c) for c in (anchor, content, ids, start.astype(np.int32), n.astype(np.int32))], names=["anchor", "content", "doc_id", "start", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = Sorter()
        for batch in batches:
            found = sorter.read(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1))
            yield pa.record_batch([pa.array(found[:, k]) for k in (0, 2, 3, 4, 5)], names=["anchor", "doc_id", "start", "n", "doubtful"])

    described = map_parts(docs, describe, "anchor long, content long, doc_id long, start int, n int")
    in_order = described.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
    sorted_out = saved(in_order.mapInArrow(compare, "anchor long, doc_id long, start long, n long, doubtful long"))

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        """The text of doubtful stretches; those of a crowded anchor come as single strings, with their hash for an anchor."""
        rows = []
        for doc_id, text, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
            data = text.encode()
            own = Pieces(np.frombuffer(data, dtype=np.uint8)).windows(length).view(np.int64) if any(p["crowded"] for p in places) else None
            for p in places:
                if p["start"] + p["n"] + length - 1 > len(data):
                    continue
                if p["crowded"]:
                    rows += [(int(own[k]), doc_id, k, data[k : k + length]) for k in range(p["start"], p["start"] + p["n"])]
                else:
                    rows.append((p["anchor"], doc_id, p["start"], data[p["start"] : p["start"] + p["n"] + length - 1]))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "doc_id", "start", "piece"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of anchor, doc_id and start; whole anchors are sorted together until there is enough text for one array.

        An anchor that fills an array alone is that of one string; its first place stands for it in the next array.
        """
        held: list[pa.RecordBatch] = []
        size = 0

        def result(rows: pa.Table) -> pa.RecordBatch:
            found = np.empty((0, 3), np.int64)
            if len(rows):
                found = repeated_strings(np.stack([rows.column(c).to_numpy() for c in ("doc_id", "start")], 1), rows.column("piece").to_pylist(), length)
            return pa.record_batch([pa.array(found[:, k].astype(np.int64)) for k in range(3)], names=["doc_id", "start", "n"])

        for batch in parts(batches, "piece", SORTED_BYTES >> 3):
            held.append(batch)
            size += batch.column("piece").nbytes
            if size >= SORTED_BYTES:
                rows = pa.Table.from_batches(held)
                anchors = rows.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                yield result(rows.slice(0, whole) if whole else rows)
                if whole:
                    rows = rows.slice(whole)
                else:
                    first: dict[bytes, int] = {}
                    for k, piece in enumerate(rows.column("piece").to_pylist()):
                        first.setdefault(piece, k)
                    rows = rows.take(list(first.values()))
                held = rows.to_batches()
                size = sum(b.column("piece").nbytes for b in held)
        if held:
            yield result(pa.Table.from_batches(held))

    # A stretch has less than 2 * length bytes, so all stretches of any other anchor fit one array.
    doubtful = sorted_out.where("doubtful = 1").distinct()
    crowded = doubtful.groupBy("anchor").count().where(F.col("count") > SORTED_BYTES // (2 * length + 4)).select("anchor", F.lit(True).alias("crowded"))
    place = F.struct("anchor", "start", "n", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    doubtful = doubtful.join(crowded, "anchor", "left").groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    cut_out = map_parts(docs.join(doubtful.hint("merge"), "doc_id"), cut, "anchor long, doc_id long, start long, piece binary")
    edges = cut_out.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(sort_suffixes, "doc_id long, start long, n long")
    return sorted_out.where("doubtful = 0").select("doc_id", "start", "n").union(edges)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    The text column is dropped; other columns stay, except of the new names.  A
    missing text counts as the empty text.  Rows that share a doc_id are taken
    for copies of one document and treated alike; rows without one are left
    whole and count for nothing.
    """
    new = [StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    others = [f for f in docs.schema if f.name not in {"text", "repeats", *(n.name for n in new)}]
    schema = StructType([*others, *new])
    repeats = find_repeats(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    texts = docs.select(*(f"`{f.name}`" for f in others), F.coalesce("text", F.lit("")).alias("text")).join(repeats.hint("merge"), "doc_id", "left")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, found in zip(part.column("text").to_pylist(), part.column("repeats")):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            if not found.is_valid:
                rows.append((data.tobytes(), len(data), 0, 0))
                continue
            start, n = (found.values.field(k).to_numpy() for k in (0, 1))
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edge, np.minimum(start, len(data)), 1)
            np.add.at(edge, np.minimum(start + n + length - 1, len(data)), -1)
            gone = np.cumsum(edge)[:-1] > 0
            runs = np.count_nonzero(gone & np.r_[True, ~gone[:-1]])
            rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
        return pa.record_batch([*(part.column(f.name) for f in others), *columns], names=schema.names)

    return map_parts(texts, work, schema)
