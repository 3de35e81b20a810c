"""Group words with the words they are probably misspellings of.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  One of the two halves of a word is then untouched in the other.  So words
are shuffled by their halves, and meet all near ones there.

A task indexes its words in both directions by FM-indexes: suffixes of the words,
each word between delimiters, in sorted order, where the suffixes that continue a
match by one more letter are a range that two lookups find.  A search starts from a
delimiter, matches one half exactly, and goes on through the other half allowing one
error.  The index of the words matches back halves, that of the reversed words
front halves.  All searches of a task advance together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.components import saved

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
INDEX_LETTERS = 500_000
SEARCHES = 10_000
CROWDED = 50_000
ROWS = "key long, back boolean, stored boolean, sought boolean, word string, n long"


class FmIndex:
    """Finds words from their last letter to their first."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        self.size, self.words = len(text), len(words)
        delimiter = text == 0
        self.word_at = np.cumsum(delimiter) - 1
        # Delimiters differ from each other, so the order is settled once the longest word is compared.
        rank = np.where(delimiter, self.word_at, text.astype(np.int64) + self.words + 1)
        width, settled = 1, False
        while not settled:
            following = np.r_[rank[width:] + 1, np.zeros(min(width, self.size), np.int64)][: self.size]
            value = rank * (self.size + 300) + following
            self.suffixes = np.argsort(value, kind="stable")
            ordered = value[self.suffixes]
            opens = np.r_[0, ordered[1:] != ordered[:-1]]
            rank[self.suffixes] = np.cumsum(opens)
            width, settled = 2 * width, bool(opens[1:].all())
        self.before = text[self.suffixes - 1].astype(np.int64)
        self.by_letter = np.argsort(self.before, kind="stable")
        self.places = self.before[self.by_letter] * (self.size + 1) + self.by_letter

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with ``letter`` and go on as those of the given ranges."""
        return tuple(np.searchsorted(self.places, letter * (self.size + 1) + end) for end in (low, high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ranges (by number) can be extended by which letters.  Equal ranges are looked through once."""
        ranges, same = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, sizes = ranges // (self.size + 1), ranges % (self.size + 1) - ranges // (self.size + 1)
        number = np.repeat(np.arange(len(ranges)), sizes)
        row = np.arange(len(number)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        found = np.unique(number * 256 + self.before[row])
        found = found[found % 256 > 0]
        counts = np.bincount(found // 256, minlength=len(ranges))
        own = np.repeat(np.arange(len(low)), counts[same])
        within = np.arange(len(own)) - np.repeat(np.cumsum(counts[same]) - counts[same], counts[same])
        return own, found[(np.cumsum(counts) - counts)[same][own] + within] % 256

    def near(self, words: list[bytes], exact: np.ndarray) -> np.ndarray:
        """Pairs (word, indexed word) one error apart, in which the last ``exact`` letters of a word are untouched."""
        text = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        left = np.array([len(w) for w in words])
        start = np.cumsum(left) - left
        letter = lambda states: text[start[states[0]] + states[1] - 1]

        def step(states: np.ndarray) -> np.ndarray:
            """Match one more letter; ``states`` are columns of word, letters left, and range of suffixes."""
            low, high = self.extend(states[2], states[3], letter(states))
            return np.stack([states[0], states[1] - 1, low, high])[:, low < high]

        free = np.stack([np.arange(len(words)), left, np.zeros_like(left), np.full_like(left, self.words + 1)])
        while (matching := left[free[0]] - free[1] < exact[free[0]]).any():
            free = np.concatenate([free[:, ~matching], step(free[:, matching])], axis=1)
        spoilt = free[:, :0]  # states that have had their error
        found = [np.empty((2, 0), dtype=np.int64)]
        while free.size or spoilt.size:
            ended = spoilt[:, spoilt[1] == 0]
            low, high = self.extend(ended[2], ended[3], 0)
            whole = low < high
            found.append(np.stack([ended[0][whole], self.word_at[self.suffixes[self.by_letter[low[whole]]]]]))
            spoilt = step(spoilt[:, spoilt[1] > 0])
            own, other = self.letters_before(free[2], free[3])
            inserted = np.stack([free[0][own], free[1][own], *self.extend(free[2][own], free[3][own], other)])
            going = inserted[1] > 0
            replaced = inserted[:, going][:, letter(inserted[:, going]) != other[going]] - [[0], [1], [0], [0]]
            free = free[:, free[1] > 0]
            deleted = free - [[0], [1], [0], [0]]
            free = step(free)
            spoilt = np.concatenate([spoilt, inserted, replaced, deleted], axis=1)
        return np.unique(np.concatenate(found, axis=1), axis=1)


def _near_pairs(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among the rows of whole groups, as word, near, near_n."""
    for back in (False, True):
        rows = block.filter(pa.compute.equal(block["back"], back))
        turned = lambda word: word.encode("latin-1")[:: 1 if back else -1]
        stored = rows.filter(rows["stored"])
        counts = dict(zip(stored["word"].to_pylist(), stored["n"].to_pylist()))
        sought = list(dict.fromkeys(rows.filter(rows["sought"])["word"].to_pylist()))
        if not counts or not sought:
            continue
        names = list(counts)
        index = FmIndex([turned(word) for word in names])
        for at in range(0, len(sought), SEARCHES):
            words = sought[at : at + SEARCHES]
            exact = np.array([(len(w) + back) // 2 for w in words])
            left, right = index.near([turned(w) for w in words], exact)
            near = [names[k] for k in right]
            yield pa.RecordBatch.from_pydict({"word": [words[k] for k in left], "near": near, "near_n": [counts[w] for w in near]}, NEAR)


NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows, which come sorted by key, into blocks of whole groups, and search each."""
    waiting: list[pa.RecordBatch] = []
    letters = 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        opens = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and len(keys) and waiting[-1]["key"][-1].as_py() != keys[0]:
            opens = np.r_[0, opens]
        length = np.cumsum(pa.compute.binary_length(batch["word"]).to_numpy())
        at, used = 0, 0
        for place in opens:
            if letters + (length[place - 1] if place else 0) - used >= INDEX_LETTERS:
                yield from _near_pairs(pa.Table.from_batches([*waiting, batch.slice(at, place - at)]))
                waiting, letters, at, used = [], 0, place, length[place - 1] if place else 0
        if at < len(keys):
            waiting.append(batch.slice(at))
            letters += length[-1] - used
    if waiting:
        yield from _near_pairs(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one error apart, from ``words`` (word, n): word, near, near_n.  A pair may come twice.

    Words consist of letters up to U+00FF and have two letters at least.
    """
    size = F.char_length("word")

    def halves(back: bool) -> F.Column:
        """The halves under which a word is stored, as near words may be a letter shorter or longer, and sought."""
        own = F.floor((size + int(back)) / 2).cast("int")
        lengths = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.floor((size + d + int(back)) / 2).cast("int")))
        cut = lambda n: F.right("word", n) if back else F.left("word", n)
        return F.transform(lengths, lambda n: F.struct(F.xxhash64(F.lit(back), cut(n)).alias("key"), F.lit(back).alias("back"), (n == own).alias("sought")))

    rows = words.select("word", "n", F.inline(F.concat(halves(False), halves(True))))
    # A half that very many words share is cut into blocks; its words are stored in one and sought in all.
    crowded = rows.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.ceil(F.col("count") / CROWDED).cast("int").alias("blocks"))
    placed = rows.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    home = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    dealt = placed.withColumn("home", home).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("stored", F.col("block") == F.col("home")).where("stored or sought")
    dealt = dealt.withColumn("key", F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", "block")))
    sorted_rows = dealt.select("key", "back", "stored", "sought", "word", "n").repartition("key").sortWithinPartitions("key")
    return sorted_rows.mapInArrow(_search, "word string, near string, near_n long")


def count_words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more: word, n.  Only A to Z lose their case."""
    small = F.translate("text", CAPITALS, CAPITALS.lower())
    found = docs.select(F.explode(F.regexp_extract_all(small, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def group_spellings(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The likely right spelling of every word in the texts of ``docs``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF.  Those shorter than
    ``shortest`` letters (two at least) or rarer than ``least`` are left out.

    A word's ``form`` is its most frequent near word, of several the first by code
    point, if that is at least ``times`` as frequent as the word.  ``root`` is where
    the forms lead to, the word itself if it has none.  ``n`` and ``form_n`` count
    occurrences, ``n_near`` the near words.

    Missing and empty texts have no words; other columns are ignored.
    """
    words = saved(count_words(docs, shortest, least))
    near = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near"))
    best = F.array_min("near")
    near = near.select("word", F.size("near").cast("long").alias("n_near"), best["near"].alias("form"), (-best["less"]).alias("form_n"))
    clear = F.col("form_n") >= times * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n"),
    )
    joined = saved(joined)
    # Each form is ``times`` as frequent as the one before, so the way to the root is short; every round doubles the steps.
    most = joined.agg(F.max("n")).head()[0] or 1
    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    steps = 1
    while times**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        steps *= 2
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
