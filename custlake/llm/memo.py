"""A bounded memory of what each word turns into, for tasks that see the same words again and again."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable

import pyarrow as pa

MOST_WORDS = 500_000
LONGEST = 64

_kept: dict[str, object] = {}


def kept(key: str, build: Callable[[], object]) -> object:
    """What ``build`` gives, kept for later tasks of the same Python worker; only the last key's is kept."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def forget() -> None:
    """Free what is kept, and return unused memory; tasks of operators that keep nothing call this first, as workers are shared."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


class WordMemo(dict):
    """Joins the bytes that belong to the words of a text.

    ``learn`` gives the bytes of words not seen before.  Words are kept in two
    halves of at most ``MOST_WORDS`` each, or one batch more; a word in use
    moves to the newer half, and the older half is dropped when that is full.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self.learn = learn
        self.older: dict[str, bytes] = {}
        self.new: set[str] = set()

    def __missing__(self, word: str) -> bytes | str:
        """An unknown word stands for itself until it is learnt."""
        value = self.older.get(word)
        if value is None:
            self.new.add(word)
            return word
        self[word] = value
        return value

    def join(self, texts: Iterable[list[str]]) -> list[bytes]:
        if len(self) > MOST_WORDS:
            self.older = dict(self)
            self.clear()
        # Each text's words are looked up while they are still in the processor's cache.
        found = [list(map(self.__getitem__, words)) for words in texts]
        new, self.new = list(self.new), set()
        ids = dict(zip(new, self.learn(new)))
        self.update((word, value) for word, value in ids.items() if len(word) <= LONGEST)
        return [b"".join([v if v.__class__ is bytes else ids[v] for v in values]) for values in found]
