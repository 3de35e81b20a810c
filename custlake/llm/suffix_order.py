"""Two-stage suffix sorting in numpy, to a bounded depth.

Only suffixes that are smaller than their successor are sorted directly.  The
others follow from a scan over the buckets of first characters, from the lowest:
when a suffix's place is known, so is that of the one before it.
"""

from __future__ import annotations

import numpy as np


def direct_order(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the ``depth`` characters from there; ``words`` holds eight characters from each place."""
    group = np.zeros(len(at), dtype=np.int64)
    tied = np.arange(len(at))
    for offset in range(0, depth, 8):
        if not len(tied):
            break
        value = words[np.minimum(at[tied] + offset, len(words) - 1)]
        order = np.lexsort((value, group[tied]))
        value, place = value[order], tied  # the same places, dealt out anew
        at[place] = at[tied[order]]
        opens = np.r_[True, (value[1:] != value[:-1]) | (np.diff(group[place]) != 0)]
        group[place] = place[np.maximum.accumulate(np.where(opens, np.arange(len(place)), 0))]
        alone = opens & np.r_[opens[1:], True]
        tied = place[~alone]
    return at


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes of ``text`` there, compared by ``depth`` characters.

    ``text`` holds bytes of UTF-8 plus one, and a 0 ends each string.  Every start has at
    least ``depth`` characters before its string ends.
    """
    size = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    following = np.where(step != 0, np.arange(size), size - 1)
    ahead = np.minimum.accumulate(following[::-1])[::-1]
    smaller = step[ahead] > 0  # than the successor; in a run of one character, as at the run's end
    wanted = np.zeros(size, dtype=bool)
    wanted[starts] = True
    # A larger suffix is placed from its successor, so successors are needed up to the first smaller one.
    front = starts
    while len(front := front[~smaller[front] & (front + 1 < size)] + 1):
        front = front[~wanted[front]]
        wanted[front] = True
    padded = np.r_[text.astype(np.uint8), np.zeros(8, np.uint8)]
    words = np.zeros(size, dtype=np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k : k + size]
    sorted_first = direct_order(words, np.flatnonzero(wanted & smaller & (text > 0)), depth)
    own = {c: part for c, part in _by_character(text, sorted_first)}
    induced: dict[int, list[np.ndarray]] = {}
    # Ends of strings come before everything and may place what precedes them.
    induced[0] = [np.flatnonzero(wanted & (text == 0))]
    out = []
    for c in range(257):
        waves = induced.pop(c, [])
        k = 0
        while k < len(waves):  # suffixes of one repeated character place each other
            before = waves[k] - 1
            before = before[before >= 0]
            before = before[wanted[before] & ~smaller[before] & (text[before] == c)] if c else before[:0]
            if len(before):
                waves.append(before)
            k += 1
        bucket = np.concatenate([*waves, own.get(c, np.empty(0, np.int64))]).astype(np.int64)
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[wanted[before] & ~smaller[before] & (text[before] > c)]
        for other, part in _by_character(text, before):
            induced.setdefault(other, []).append(part)
    order = np.concatenate(out) if out else np.empty(0, np.int64)
    chosen = np.zeros(size, dtype=bool)
    chosen[starts] = True
    return order[chosen[order]]


def _by_character(text: np.ndarray, places: np.ndarray):
    """Split ``places`` by the character there, keeping their order."""
    first = text[places]
    order = np.argsort(first, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(first[order]) != 0]) if len(places) else []
    for low, high in zip(bounds, [*bounds[1:], len(places)]):
        yield int(first[order[low]]), places[order[low:high]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many characters, ``depth`` at most, each suffix shares with the one before it in ``order``."""
    shared = np.zeros(len(order), dtype=np.int64)
    same = np.arange(1, len(order))
    for k in range(depth):
        same = same[text[order[same] + k] == text[order[same - 1] + k]]
        shared[same] += 1
    return shared
