"""Align the tokens of two tokenizers on the bytes where both end, and count which tokens go together.

All work inside tasks is on Arrow tables.  Lists of tokens are flattened, and
running sums of their lengths give the byte at which each ends.  A hash join on
(document, end) finds the places where both tokenizers end a token.  These cut the
text into groups, and link the two tokens that end there.

One of two linked tokens is always the end of the other.  So there are no more
kinds of links than the tokens of both vocabularies have bytes, however large the
corpus is: their counts fit into memory, and can be sent to every task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.batches import id_and_text, map_parts, parts
from custlake.llm.components import saved
from custlake.llm.memo import forget, kept

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = re.compile(r"\s \s")
# For every token a little-endian unsigned 32-bit integer: twice its id, plus one if a group ends with it.
ALIGNED = "doc_id long, a binary, b binary"
COUNTED = 4 << 20
MOST_WORDS = 300_000
NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def byte_level_tokens(tokenizer_file: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes, with their ids, which are also the ranks of their merges."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)
    special = {token["content"] for token in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


class Tokenizers:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, byte_level: dict[bytes, int], piece_model: bytes):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=byte_level, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = [b""] * (max(byte_level.values()) + 1)
        for token, i in byte_level.items():
            a_bytes[i] = token
        self.a_bytes = pa.array(a_bytes, pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([self._piece(i) for i in range(len(pieces))], pa.binary())
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.known: dict[str, int] = {}
        self.ids: list[pa.ListArray | None] = [None, None]
        self.sound = np.empty(0, dtype=bool)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def words(self, text: str) -> list[str]:
        """A text cut at spaces where no token of either tokenizer reaches across; each part stands for a space and itself."""
        if not text:
            return []
        plain = self.by_word and "  " not in f" {text} " and not SPACES.search(text)
        return text.split(" ") if plain else [text]

    def learn(self, words: set[str]) -> None:
        """Encode words not seen before; when too many are known, all are forgotten."""
        new = list(words - self.known.keys())
        if len(new) + len(self.known) > MOST_WORDS:
            self.known, self.ids, self.sound = {}, [None, None], np.empty(0, dtype=bool)
            new = list(words)
        raw = pa.array([b" " + w.encode() for w in new], pa.binary())
        encoded = [self.a.encode_ordinary(" " + w) for w in new], self.b.encode(new, num_threads=1)
        sound = np.ones(len(new), dtype=bool)
        for side, token_bytes in enumerate((self.a_bytes, self.b_bytes)):
            ids = pa.array(encoded[side], pa.list_(pa.int32()))
            sound &= pc.equal(raw, written(ids, token_bytes)).to_numpy(zero_copy_only=False)
            self.ids[side] = pa.concat_arrays([self.ids[side], ids]) if self.known else ids
        self.sound = np.r_[self.sound, sound]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Ids of each text, with a space put before it; a text that either tokenizer changes has none."""
        split = [self.words(t) for t in texts]
        words = [w for own in split for w in own]
        self.learn(set(words))
        numbers = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        sizes = np.array([*map(len, split)], dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)
        changed = np.bincount(text[~self.sound[numbers]], minlength=len(texts)) > 0
        numbers, sizes = numbers[~changed[text]], np.where(changed, 0, sizes)
        ends = pa.array(np.cumsum(np.r_[0, sizes]))
        by_word = [ids.take(pa.array(numbers)) for ids in self.ids]
        return [pa.ListArray.from_arrays(ids.offsets.take(ends), ids.values) for ids in by_word]


def written(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The joined bytes of each list of tokens."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b"")


def token_ends(ids: pa.ListArray, lengths: pa.Array) -> pa.Table:
    """Of every token its document's row, the byte at which it ends there, and its place among all tokens."""
    row = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.cast(lengths.take(ids.values), pa.int64()))
    before = np.r_[0, total.to_numpy()][ids.offsets.to_numpy()]  # the running sum starts anew with each document
    return pa.table({"row": row, "end": pc.subtract(total, pa.array(before).take(row)), "token": np.arange(len(total))})


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The tokens of every text by both tokenizers, and where both end one: doc_id, a, b.

    ``a`` holds the tokens of a byte-level BPE, ``b`` those of a piece model with byte
    fallback.  Both read the text with a space before it, and special tokens as plain
    text.  Each token is a little-endian unsigned 32-bit integer: twice its id, plus
    one if it is the last of its group.  The groups of both correspond in order.

    A missing or empty text, and one that a tokenizer does not give back byte by
    byte, has no tokens.  Every row gives one row; columns other than doc_id and
    text are ignored.
    """
    byte_level = byte_level_tokens(byte_level_file)
    with open(piece_file, "rb") as f:
        pieces = f.read()

    def align(part: pa.RecordBatch) -> pa.RecordBatch:
        both = kept(f"alignment {hash(pieces)} {len(byte_level)}", lambda: Tokenizers(byte_level, pieces))
        a, b = both.encode(part.column("text").to_pylist())
        ends = [token_ends(ids, pc.binary_length(token_bytes)) for ids, token_bytes in ((a, both.a_bytes), (b, both.b_bytes))]
        common = ends[0].join(ends[1], ["row", "end"], join_type="inner", right_suffix="_b", use_threads=False)
        columns = [part.column("doc_id")]
        for ids, places in ((a, common["token"]), (b, common["token_b"])):
            tokens = 2 * ids.values.to_numpy().astype("<u4")
            tokens[places.to_numpy()] += 1
            bounds = 4 * ids.offsets.to_numpy()
            columns.append(pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(tokens)]))
        return pa.record_batch(columns, names=["doc_id", "a", "b"])

    return map_parts(id_and_text(docs), align, ALIGNED, keeps=True)


class Tokens:
    """One side of aligned documents: ids, whether a group ends with each, and where the documents begin."""

    def __init__(self, column: pa.BinaryArray):
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1]
        values = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]].view("<u4").astype(np.int64)
        self.ids, self.last, self.first = values >> 1, (values & 1).astype(bool), (bounds - bounds[0]) // 4
        self.linked = self.ids[self.last]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: a, b, n.  Tasks count their own links before these are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        forget()
        for part in parts(batches, "a", COUNTED):
            a, b = (Tokens(part.column(c)).linked for c in "ab")
            own = pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32), "n": np.ones(len(a), dtype=np.int64)})
            both = pa.concat_tables([total, own])
            total = both.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["a", "b", "n"])
        yield from total.to_batches()

    links = aligned.select("a", "b").mapInArrow(count, "a int, b int, n long")
    return links.groupBy("a", "b").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=1)
def id_texts(bits: int) -> pa.Array:
    """Every id below 2**bits as text with a comma after it, then all with a bar, then with a semicolon."""
    ids = pc.cast(pa.array(np.arange(1 << bits)), pa.string())
    return pa.concat_arrays([pc.binary_join_element_wise(ids, mark, "") for mark in ",|;"])


def written_groups(a: Tokens, b: Tokens) -> pa.Array:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    # Groups are numbered through all documents; each puts its tokens of a before those of b.
    group = [np.cumsum(side.last) - side.last for side in (a, b)]
    sizes = [np.bincount(g, minlength=len(a.linked)) for g in group]
    place = np.r_[np.arange(len(a.ids)) + np.r_[0, np.cumsum(sizes[1])][group[0]], np.arange(len(b.ids)) + np.cumsum(sizes[0])[group[1]]]
    bits = max(16, int(max(side.ids.max(initial=0) for side in (a, b))).bit_length())
    texts = np.empty(len(place), dtype=np.int64)
    texts[place] = np.r_[a.ids + (a.last.astype(np.int64) << bits), b.ids + (b.last.astype(np.int64) << bits + 1)]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(a.first + b.first), id_texts(bits).take(pa.array(texts))), "")
    return pc.utf8_slice_codeunits(joined, 0, -1)


def describe_alignment(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How well each document's tokens go together, by the corpus-wide ``counts`` of links.

    Returns doc_id, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and
    ``n_links``, ``n_best`` (links as frequent as any of their id of b),
    ``count_sum`` (the counts of all links), and ``groups``: the ids of each group,
    as ``a1,a2|b1;a3|b2,b3``.  Without tokens the numbers are 0 and ``groups`` is empty.
    """
    # At most one row for each byte of a token in either vocabulary.
    table = counts.toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    a, b, n = (table[c].to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    most = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, b, n)
    sent = aligned.sparkSession.sparkContext.broadcast((a << 32 | b, n, most))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        keys, n, most = sent.value
        for part in parts(batches, "a"):
            a, b = (Tokens(part.column(c)) for c in "ab")
            count = n[np.searchsorted(keys, a.linked << 32 | b.linked)]
            first_link = np.r_[0, np.cumsum(a.last)][a.first]
            within = lambda values: np.diff(np.r_[0, np.cumsum(values)][first_link])
            groups = np.diff(first_link)
            numbers = [np.diff(a.first), np.diff(b.first), groups, groups, within(count == most[b.linked]), within(count)]
            columns = [part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in numbers), written_groups(a, b)]
            yield pa.record_batch(columns, names=NAMES)

    schema = ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in NAMES)
    return aligned.mapInArrow(describe, schema)


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``describe_alignment`` of all documents, by the counts of their own links."""
    aligned = saved(align_tokens(docs, byte_level_file, piece_file), compression="zstd")
    return describe_alignment(aligned, count_links(aligned))
