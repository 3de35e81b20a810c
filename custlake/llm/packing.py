"""Pack tokenized documents into training sequences of a fixed length.

Each task reads its documents once and keeps a fixed number of windows open.
The end of a document goes to the open window that it fills best.  When it
fits none, the fullest window is topped up with the document's next tokens and
closed.  At the end of the partition the windows still open are merged, and
what is left of the last one is cut into lengths that are powers of two, which
need no padding.  Nothing is shuffled, and a task holds no more than its open
windows and one batch of texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from custlake.llm.batches import id_and_text, parts
from custlake.llm.memo import WordMemo, kept

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Characters that Python's split() takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space, with the ids of each word kept."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        # The same without the steps that leave a lower-case word of letters as it is.
        self.plain = Tokenizer.from_str(model)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.memo = WordMemo(self._learn)

    def _encode(self, texts: list[str], plain: bool = False) -> list[bytes]:
        found = (self.plain if plain else self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of new words.

        Full stops and commas after letters are tokens of their own and case is
        ignored, so one call covers all the ways in which a word is written.
        """
        letters, rest = {}, []
        for word in words:
            stem = word.rstrip(".,")
            low = stem.lower()
            if low.isalpha() and stem.isalpha() and "Σ" not in stem and is_normalized("NFC", stem):
                letters[word] = low, word[len(stem) :]
            else:
                rest.append(word)
        known = dict(zip(rest, self._encode(rest)))
        stems, ends = ({x[k] for x in letters.values()} for k in (0, 1))
        ids = dict(zip(stems, self._encode(list(stems), plain=True))) | dict(zip(ends, self._encode(list(ends))))
        known.update((word, ids[stem] + ids[end]) for word, (stem, end) in letters.items())
        return [known[word] for word in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        odd = [any(c in t for c in SEPARATORS) for t in texts]
        joined = self.memo.join([] if o else t.split() for t, o in zip(texts, odd))
        return [self._encode([t])[0] if o else ids for t, o, ids in zip(texts, odd, joined)]


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into sequences; closed ones collect in ``rows``."""

    def __init__(self, length: int, open_windows: int, shortest_cut: int, first_id: int):
        self.length, self.most, self.shortest, self.next_id = length, open_windows, shortest_cut, first_id
        self.windows: list[tuple[int, list]] = []  # (tokens held, pieces)
        self.rows: list[tuple] = []

    def close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, total, self.next_id, offset, ids))
            offset += n
        self.next_id += 1

    def add(self, doc_id, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            self.close([(doc_id, start, ids[4 * start : 4 * (start + self.length)], total)])
            start += self.length
        while start < total:
            n = total - start
            fitting = [k for k, (held, _) in enumerate(self.windows) if held + n <= self.length]
            if fitting:
                k = max(fitting, key=lambda i: self.windows[i][0])
            elif len(self.windows) < self.most:
                self.windows.append((0, []))
                continue
            else:
                k = max(range(len(self.windows)), key=lambda i: self.windows[i][0])
                n = self.length - self.windows[k][0]
            held, pieces = self.windows[k]
            if fitting or n >= self.shortest:
                pieces.append((doc_id, start, ids[4 * start : 4 * (start + n)], total))
                start, held = start + n, held + n
            if fitting and held < self.length:
                self.windows[k] = held, pieces
            else:
                self.close(pieces)
                del self.windows[k]

    def finish(self) -> None:
        """Merge the windows still open; the last sequences are powers of two."""
        left = [p for _, pieces in sorted(self.windows, key=lambda w: -w[0]) for p in pieces]
        tokens, self.windows = sum(held for held, _ in self.windows), []
        while tokens:
            size = min(self.length, 1 << (tokens.bit_length() - 1)) if tokens < self.length else self.length
            tokens, room, taken = tokens - size, size, []
            while room:
                doc_id, start, ids, total = left.pop(0)
                n = min(room, len(ids) // 4)
                taken.append((doc_id, start, ids[: 4 * n], total))
                if 4 * n < len(ids):
                    left.insert(0, (doc_id, start + n, ids[4 * n :], total))
                room -= n
            self.close(taken)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, open_windows: int = 64, shortest_cut: int = 16
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row per piece.

    ``docs`` has doc_id and text; other columns are ignored.  ``end_id``
    follows each document's ids.  A piece is ``length`` tokens of a document
    from ``start``, at ``offset`` of sequence ``sequence_id``; ``ids`` holds
    them as little-endian unsigned 32-bit integers.  A document is cut where a
    window ends; a window with fewer than ``shortest_cut`` free tokens is
    closed with that much padding instead.

    A missing or empty text gives one piece with only ``end_id``.  Rows with a
    repeated or missing doc_id are packed as separate documents.  An empty
    table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept(f"packing {hash(model)}", lambda: WordTokenizer(model))
        packer = Packer(length, open_windows, shortest_cut, TaskContext.get().partitionId() << 36)

        def packed() -> pa.RecordBatch:
            columns, packer.rows = list(zip(*packer.rows)) or [[]] * 7, []
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        for part in parts(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                packer.add(doc_id, ids + end)
            yield packed()
        packer.finish()
        yield packed()

    return id_and_text(docs).mapInArrow(run, PIECES)
