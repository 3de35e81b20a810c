"""Quality by perplexity under a language model of trusted text.

The model has two levels of interpolated modified Kneser-Ney smoothing.  Whole
words are counted by the trusted documents that hold them; a word's chance is
mixed with the chance of its spelling under a model of character trigrams, which
also serves everything between words.  The vocabulary grows with the corpus, so
it stays a table: the most frequent words are looked up where a text lies, and
all others are joined with their counts.  Characters are mapped to a fixed number
of classes, so the trigrams have a size that no corpus can exceed.

Documents are held against a quantile of the trusted documents of their
language.  A trusted document is scored without its own words, as if the model
had never seen it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.llm.batches import id_and_text, map_parts, parts
from custlake.llm.components import saved
from custlake.llm.hashing import Pieces, mix

CLASSES = 64
ORDER = 3
LEAST_DOCUMENTS = 30
# Words kept with every task; the counts of all others are joined.
FREQUENT_WORDS = 1 << 18
ID_BITS = 1 << 23


def character_classes() -> np.ndarray:
    """The class of each code point up to the last, which stands for all above.

    0 stands before a text.  Small Latin letters, the blank, the line end, full
    stop and comma have classes of their own; capitals share one, as do digits;
    other marks and other letters share a few.
    """
    classes = np.ones(0x3000, dtype=np.uint8)
    for point in range(1, len(classes)):
        c = chr(point)
        if "a" <= c <= "z":
            classes[point] = 2 + point - ord("a")
        elif c.isupper():
            classes[point] = 28
        elif c.isalpha():
            classes[point] = 48 + point % 16
        elif c.isdigit():
            classes[point] = 29
        elif c in " \n.,":
            classes[point] = 30 + " \n.,".index(c)
        elif c.isprintable():
            classes[point] = 34 + point % 14
    return classes


CLASS_OF = character_classes()
SMALL_LETTER = np.array([ord(c) if len(c := chr(p).lower()) == 1 else p for p in range(len(CLASS_OF))], dtype=np.uint32)
# Above the table there are mostly scripts without blanks, whose runs count as words.
IS_LETTER = np.array([chr(p).isalpha() for p in range(len(CLASS_OF) - 1)] + [True])


class Letters:
    """The characters of several texts, each text after ``ORDER - 1`` marks of its beginning."""

    def __init__(self, texts: list[str]):
        start = "\0" * (ORDER - 1)
        joined = start.join(["", *texts])
        self.points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(self.sizes + ORDER - 1)
        self.starts = self.ends - self.sizes
        self.known = np.minimum(self.points, len(CLASS_OF) - 1)

    def trigrams(self) -> np.ndarray:
        """Number of the n-gram that ends at each character; -1 at the marks."""
        classes = CLASS_OF[self.known].astype(np.int32)
        marks = (self.starts[:, None] - np.arange(1, ORDER)).ravel()
        classes[marks] = 0
        number = np.zeros(len(classes), dtype=np.int32)
        for back in range(ORDER):
            number[back:] += classes[: len(classes) - back] * CLASSES**back
        number[marks] = -1
        return number

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text, start and end of every run of letters, whatever their case."""
        letter = np.concatenate([[False], IS_LETTER[self.known], [False]])
        turns = np.flatnonzero(letter[1:] != letter[:-1])
        starts, ends = turns[::2], turns[1::2]
        small = np.where(self.points < len(SMALL_LETTER), SMALL_LETTER[self.known], self.points)
        return Pieces(small, mix).hash(starts, ends).view(np.int64), np.searchsorted(self.ends, starts, side="right"), starts, ends


def count_texts(texts: DataFrame) -> DataFrame:
    """``item`` and ``n``: how often each character trigram occurs, and in how many texts each word (``word`` is true)."""

    def rows(items: np.ndarray, n: np.ndarray, word: bool) -> pa.RecordBatch:
        return pa.record_batch([pa.array(items.astype(np.int64)), pa.array(np.full(len(items), word)), pa.array(n.astype(np.int64))], names=["item", "word", "n"])

    def run(batches):
        total = np.zeros(CLASSES**ORDER, dtype=np.int64)
        for part in parts(batches):
            letters = Letters(part.column("text").to_pylist())
            numbers = letters.trigrams()
            total += np.bincount(numbers[numbers >= 0], minlength=len(total))
            words, text, _, _ = letters.words()
            once = np.unique(mix(words.view(np.uint64)) + text.astype(np.uint64), return_index=True)[1]
            yield rows(*np.unique(words[once], return_counts=True), True)
        seen = np.flatnonzero(total)
        yield rows(seen, total[seen], False)

    return texts.mapInArrow(run, "item long, word boolean, n long").groupBy("word", "item").agg(F.sum("n").alias("n"))


def discounts(having: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many items were counted 1, 2, 3 and 4 times."""
    having = [max(1, n) for n in having]
    y = having[0] / (having[0] + 2 * having[1])
    return np.array([0] + [np.clip(k - (k + 1) * y * having[k] / having[k - 1], 0.1, k - 0.1) for k in (1, 2, 3)])


def chances(counts: np.ndarray) -> np.ndarray:
    """Chance of each n-gram's last character by interpolated modified Kneser-Ney smoothing.

    ``counts`` has one axis for each position.  Lower orders count in how many
    contexts an n-gram was seen; the lowest is mixed with an even chance for
    every class.
    """
    lower = chances((counts > 0).sum(0)) if counts.ndim > 1 else np.full(len(counts), 1 / len(counts))
    taken = discounts([np.count_nonzero(counts == k) for k in (1, 2, 3, 4)])[np.minimum(counts, 3)]
    total = counts.sum(-1, keepdims=True)
    return np.where(total > 0, (counts - taken + taken.sum(-1, keepdims=True) * lower) / np.maximum(total, 1), lower)


def perhaps_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not in ``ids``, so that fewer texts are shuffled.

    The bits of all ids make up one megabyte, whatever their number.
    """
    place = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    bits = ids.groupBy(F.bitmap_bucket_number(place()).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place())).alias("_bits"))
    at = F.bitmap_bit_position(place())
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
    return docs.withColumn("_bucket", F.bitmap_bucket_number(place())).join(F.broadcast(bits), "_bucket").where(there).select(*docs.columns)


def frequent_words(vocabulary: DataFrame) -> DataFrame:
    """The words counted most often, at most ``FREQUENT_WORDS`` of them.

    How many words have about which count is found first, so that no more than
    these leave the tasks.
    """
    level = F.floor(F.log2(F.col("n")) * 16).cast("int")
    left, least = FREQUENT_WORDS, 0
    for row in vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # 1,024 rows at most
        left -= row["count"]
        if left < 0:
            least = row["level"] + 1
            break
    return vocabulary.where(level >= least)


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.1) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` of each document, and ``rejected``, whether it is above its language's limit.

    The model learns from all documents that ``labels`` (doc_id, quality) marks
    with quality 1.  A language's limit is ``margin`` times the ``quantile`` of
    the perplexity of its trusted documents.  The limit over all of them serves
    languages with fewer than 30 trusted documents.  Without any trusted text
    nothing is rejected.

    ``docs`` has doc_id, text and lang; other columns are ignored.  A text that
    is missing or empty has no perplexity and is not rejected.  Rows that share
    a doc_id are judged together and give one row.
    """
    spark = docs.sparkSession
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    # An inner join, as Spark would move a semi join before the filter.
    texts = perhaps_in(id_and_text(docs), trusted).join(trusted.hint("merge"), "doc_id").select("text")
    counts = saved(count_texts(texts))
    vocabulary = counts.where("word").select("item", "n")

    trigrams = counts.where("not word").toPandas()
    table = np.zeros(CLASSES**ORDER, dtype=np.int64)
    table[trigrams["item"].to_numpy(dtype=np.int64)] = trigrams["n"]
    bits = -np.log2(chances(table.reshape((CLASSES,) * ORDER))).ravel().astype(np.float32)
    sizes = vocabulary.agg(F.sum("n"), *(F.count_if(F.least("n", F.lit(top)) == k) for k, top in ((1, 5), (2, 5), (3, 5), (4, 5))), F.count("*")).head()
    total, kinds = sizes[0] or 1, sizes[5]
    taken = discounts(list(sizes[1:5]))
    spelt = (taken[1] * sizes[1] + taken[2] * sizes[2] + taken[3] * (kinds - sizes[1] - sizes[2])) / total if kinds else 1.0
    frequent = frequent_words(vocabulary).toPandas().sort_values("item")
    model = spark.sparkContext.broadcast((bits, frequent["item"].to_numpy(dtype=np.int64), frequent["n"].to_numpy(dtype=np.int64)))

    def gain(n: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Bits that a word in ``n`` texts saves against one that must be spelt."""
        return np.log2(1 + (n - taken[np.minimum(n, 3)]) / total / spelt * 2 ** np.minimum(spelling, 1000))

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        bits, known, n = model.value
        letters = Letters(part.column("text").to_pylist())
        numbers = letters.trigrams()
        sums = np.concatenate([[0], np.cumsum(np.where(numbers >= 0, bits[numbers], 0), dtype=np.float64)])
        words, text, starts, ends = letters.words()
        spelling = sums[ends] - sums[starts]
        at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
        found = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
        texts = len(letters.sizes)
        every = sums[letters.ends] - sums[letters.starts] - np.log2(spelt) * np.bincount(text, minlength=texts)
        saves = lambda less: np.bincount(text[found], gain(n[at[found]] - less, spelling[found]), minlength=texts)
        rare = np.flatnonzero(~found)
        ids = part.column("doc_id")
        return pa.record_batch(
            [
                pa.concat_arrays([ids, ids.take(pa.array(text[rare]))]),
                pa.concat_arrays([part.column("lang"), pa.nulls(len(rare), part.column("lang").type)]),
                pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(words[rare])]),
                pa.array(np.concatenate([letters.sizes, np.zeros(len(rare), dtype=np.int64)])),
                pa.array(np.concatenate([every - saves(0), spelling[rare]])),
                pa.array(np.concatenate([every - saves(1), np.zeros(len(rare))])),
            ],
            names=["doc_id", "lang", "item", "size", "bits", "unseen"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_parts(id_and_text(docs, F.col("lang").cast("string")), score, f"doc_id {kind}, lang string, item long, size long, bits double, unseen double")
    # A document's own row has no word; a random key spreads such rows over the join.
    rows = scored.withColumn("_own", F.col("item").isNull()).withColumn("item", F.coalesce("item", F.xxhash64("doc_id")))
    joined = rows.join(vocabulary.withColumn("_own", F.lit(False)), ["item", "_own"], "left").where("_own or n is not null")

    def saving(n: Column) -> Column:
        off = F.when(n >= 3, float(taken[3])).when(n == 2, float(taken[2])).when(n == 1, float(taken[1])).otherwise(0.0)
        return F.log2(1 + (n - off) / float(total) / float(spelt) * F.pow(F.lit(2.0), F.least("bits", F.lit(1000.0))))

    of = lambda own, n: F.sum(F.when(F.col("_own"), F.col(own)).otherwise(-saving(n)))
    perplexity = lambda own, n: F.pow(F.lit(2.0), F.try_divide(of(own, n), F.sum("size")))
    sums = joined.groupBy("doc_id").agg(
        F.max("lang").alias("lang"), perplexity("bits", F.col("n")).alias("seen"), perplexity("unseen", F.col("n") - 1).alias("unseen")
    )
    known = sums.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    judged = saved(known.select("doc_id", "lang", "trusted", F.when(F.col("trusted"), F.col("unseen")).otherwise(F.col("seen")).alias("perplexity")))

    limit = (F.percentile_approx("perplexity", quantile) * margin).alias("_limit")
    good = judged.where("trusted and perplexity is not null")
    limits = good.where("lang is not null").groupBy("lang").agg(limit, F.count("*").alias("_n")).where(f"_n >= {LEAST_DOCUMENTS}").drop("_n")
    others = good.agg(limit).head()[0]
    above = F.col("perplexity") > F.coalesce("_limit", F.lit(others).cast("double"))
    # There is a row per language.
    return judged.join(F.broadcast(limits), "lang", "left").select("doc_id", "lang", "perplexity", F.coalesce(above, F.lit(False)).alias("rejected"))
