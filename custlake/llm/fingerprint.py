"""Fingerprints of documents that add up: a hash of the multiset of a text's paragraphs.

Every paragraph, cut into runs of a few words, is hashed to a wide vector, and a
text's fingerprint is the sum of the vectors.  The order of the paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting its
vector.

The vector has two parts.  Four numbers modulo 2**64 tell equal multisets from
unequal ones.  26 levels of 32 numbers modulo 2**8 tell how alike two unequal
ones are: each run changes one number of a level, and takes part in each level
with half the chance of the one before, so that some level always shows how many
runs differ: the last one is not full before 2**31 runs, more than a text can have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.llm.batches import parts
from custlake.llm.hashing import Pieces, mix

WORDS_PER_RUN = 4
EQUAL, LEVELS, SLOTS = 4, 26, 32
LEVELS_PER_HASH = 12  # each takes five bits
LAYOUT = np.dtype([("runs", "<u4"), ("equal", "<u8", EQUAL), ("levels", "u1", (LEVELS, SLOTS))])
# Numbers of differing runs among which the likeliest is chosen.
DIFFERENT = np.r_[0.0, np.geomspace(1, 2.0**32, 290)]


def sums(texts: list[bytes]) -> np.ndarray:
    """The fingerprint of each text, as an array of LAYOUT."""
    out = np.zeros(len(texts), dtype=LAYOUT)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if not len(data):
        return out
    # A run ends after every few blanks of a line, at each line's end and at the text's end.
    line_end = data == 10
    line_end[ends[ends > 0] - 1] = True
    blanks = np.cumsum(data == 32)
    at = np.flatnonzero((data == 32) | line_end)
    line = np.r_[0, np.cumsum(line_end[at])[:-1]]
    before = np.r_[0, blanks[np.flatnonzero(line_end)]][line]
    at = at[line_end[at] | ((blanks[at] - before) % WORDS_PER_RUN == 0)] + 1
    # The line end is no part of a run, so that a line is the same at the end of a text as elsewhere.
    hashes = Pieces(data).hash(np.r_[0, at[:-1]], at - (data[at - 1] == 10))
    text = np.searchsorted(ends, at - 1, side="right")
    out["runs"] = np.bincount(text, minlength=len(texts))
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    for k in range(EQUAL):
        out["equal"][text[first], k] = np.add.reduceat(mix(hashes, k + 1), first)
    value = (mix(hashes, 6) & np.uint64(255)) | np.uint64(1)
    chance = mix(hashes, 7)
    inside = np.arange(len(hashes))
    for level in range(LEVELS):
        inside = inside[chance[inside] & np.uint64((1 << level) - 1) == 0]
        if level % LEVELS_PER_HASH == 0:
            slot = mix(hashes, 8 + level // LEVELS_PER_HASH)
        place = text[inside] * SLOTS + ((slot[inside] >> np.uint64(5 * (level % LEVELS_PER_HASH))) & np.uint64(SLOTS - 1)).astype(np.int64)
        total = np.bincount(place, value[inside].astype(float), minlength=len(texts) * SLOTS)
        out["levels"][:, level] = (total.astype(np.int64) % 256).reshape(-1, SLOTS)
    return out


def combined(a: np.ndarray, b: np.ndarray, sign: int = 1) -> np.ndarray:
    """The fingerprints of texts ``a`` with the paragraphs of ``b`` inserted, or deleted if ``sign`` is -1."""
    out = a.copy()
    for field in LAYOUT.names:  # whole numbers wrap around
        out[field] = a[field] + b[field] if sign > 0 else a[field] - b[field]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of their runs that two texts have in common, from fingerprints alone: 1 for equal ones."""
    changed = (a["levels"] != b["levels"]).sum(2)
    same = np.exp(-DIFFERENT[:, None] / SLOTS / 2.0 ** np.arange(LEVELS))
    likely = changed @ np.log(np.maximum(1 - same, 1e-12)).T + (SLOTS - changed) @ np.log(np.maximum(same, 1e-12)).T
    runs = a["runs"].astype(float) + b["runs"]
    out = np.clip(1 - DIFFERENT[likely.argmax(1)] / np.maximum(runs, 1), 0, 1)
    return np.where((a["equal"] == b["equal"]).all(1) & (a["runs"] == b["runs"]), 1.0, out)


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint (binary) for each text column: ``columns`` maps the new name to the text's.

    The text columns are dropped.  A missing text counts as the empty text,
    whose fingerprint is all zeros.  A column that has a new column's name is
    replaced.
    """
    kept = [c for c in df.columns if c not in {*columns, *columns.values()}]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in kept), *(f"`{c}` binary" for c in columns)])

    def run(batches):
        for part in parts(batches, next(iter(columns.values()))):
            new = []
            for text in columns.values():
                found = sums([(t or "").encode() for t in part.column(text).to_pylist()])
                new.append(pa.array([x.tobytes() for x in found], pa.binary()))
            yield pa.record_batch([*(part.column(c) for c in kept), *new], names=[*kept, *columns])

    return df.select(*kept, *dict.fromkeys(columns.values())).mapInArrow(run, schema)


def fingerprint_likeness(a: str, b: str) -> Column:
    """``likeness`` of two fingerprint columns."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(*(np.frombuffer(b"".join(column), dtype=LAYOUT) for column in (a, b))))

    return F.pandas_udf(compare, "double")(a, b)


def with_next_text(docs: DataFrame, slices: int) -> DataFrame:
    """doc_id, text and ``next_text``, that of the document with the next lower doc_id; the last one's is the first.

    Documents are dealt to about ``slices`` ranges of ids, each of which also
    gets the first document of the next range, so no task sees all of them.
    Rows that share a doc_id follow each other by text; those without one come
    last.  A missing text counts as the empty text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = [k / slices for k in range(1, slices + 1)]
    firsts = docs.select(F.percentile_approx("doc_id", F.lit(cuts), F.lit(10_000)).alias("x")).head()["x"]
    firsts = sorted(set(firsts or []), reverse=True)
    if not firsts:
        firsts = [0]
    bounds = F.lit(firsts).cast("array<long>")
    last = len(firsts) - 1
    inside = F.size(F.filter(bounds, lambda b: b >= F.col("doc_id"))) - 1
    own = F.when(F.col("doc_id").isNull(), last).otherwise(F.greatest(inside, F.lit(0)))
    place = lambda slice, extra: F.struct(slice.cast("int").alias("slice"), F.lit(extra).alias("extra"))
    both = F.array(place(own, False), place(F.pmod(own - 1, F.lit(last + 1)), True))
    opens = F.coalesce(F.array_contains(bounds, F.col("doc_id")), F.lit(False))
    placed = docs.select("*", F.inline(F.when(opens, both).otherwise(F.array(place(own, False)))))
    order = Window.partitionBy("slice").orderBy("extra", F.col("doc_id").desc_nulls_last(), "text")
    following = placed.select("doc_id", "text", "extra", F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))
    return following.where("not extra").drop("extra")
