"""Byte-level BPE: texts to token ids by a table of ranked byte strings, and back.

Texts are split by the vocabulary's pattern.  Each distinct word is merged once
per Python worker: all new words of a batch lie in one array of byte tokens, and
each step merges, in every word at once, the adjacent pair of lowest rank.
Decoding concatenates the byte strings of the ids.  Both are narrow operations:
nothing is shuffled.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custlake.llm.batches import id_and_text, map_parts
from custlake.llm.memo import WordMemo, kept

SPACE = r"\t-\r \x85\xa0  -     　"
# The split pattern that belongs to the vocabulary, with its white space written out.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# Runs without white space, each with the blank before it: no word of WORDS crosses their ends.
RUNS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from lines of base64 text and rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


class Merger:
    """Merges words by rank."""

    def __init__(self, tokens: tuple[bytes, ...]):
        import re

        import regex

        ids = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (ids[t[:k]] << 32 | ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids
        )
        self.keys, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.none = len(tokens)
        self.runs, self.words = re.compile(RUNS).findall, regex.compile(WORDS).findall
        self.memo = WordMemo(self._learn)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is also its rank."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], self.none)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit integers."""
        done: list[bytes] = [b""] * len(words)
        token = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(token), self.none)  # of each token with the next
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.rank(token[inner], token[inner + 1])
        while len(token):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(token)])
            raw = token.astype("<i4").tobytes()
            for k in np.flatnonzero(least == self.none).tolist():
                done[word[starts[k]]] = raw[4 * starts[k] : 4 * (starts[k] + sizes[k])]
            active = np.repeat(least < self.none, sizes)
            token, word, rank, least = token[active], word[active], rank[active], np.repeat(least, sizes)[active]
            chosen = np.flatnonzero(rank == least)
            if not len(chosen):
                break
            # Of pairs that overlap, as in "aaa", every other one is merged, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(chosen) != 1])
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))) % 2 == 0]
            token[chosen] = rank[chosen]
            keep = np.ones(len(token), dtype=bool)
            keep[chosen + 1] = False
            fresh = np.zeros(len(token), dtype=bool)
            fresh[chosen] = True
            token, word, rank, fresh = token[keep], word[keep], rank[keep], fresh[keep]
            fresh[:-1] |= fresh[1:]
            at = np.flatnonzero(fresh)
            last = at == len(token) - 1
            after = np.where(last, at, at + 1)
            rank[at] = np.where(last | (word[at] != word[after]), self.none, self.rank(token[at], token[after]))
        return done

    def _learn(self, runs: list[str]) -> list[bytes]:
        words = [self.words(r) for r in runs]
        distinct = list({w for each in words for w in each})
        ids = dict(zip(distinct, self.merge([w.encode() for w in distinct])))
        return [b"".join(map(ids.__getitem__, each)) for each in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.memo.join(self.runs(t) for t in texts)


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every text.

    ``tokens`` holds the byte string of each id, as from ``read_ranks``.  A
    missing or empty text has no ids.  Every row of ``docs`` gives one row,
    also with a repeated or missing doc_id; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = kept(f"byte BPE {hash(shared.value)}", lambda: Merger(shared.value)).encode(part.column("text").to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
        return pa.record_batch([part.column("doc_id"), ids], names=["doc_id", "ids"])

    return map_parts(id_and_text(docs), work, "doc_id long, ids array<int>", keeps=True)


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(tokens))

    def run(batches):
        piece = shared.value.__getitem__
        for batch in batches:
            ids = batch.column("ids")
            decoded = [b"".join(map(piece, x.values.to_numpy().tolist())) if x.is_valid else None for x in ids]
            yield pa.record_batch([batch.column("doc_id"), ids, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
