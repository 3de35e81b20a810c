"""Language of a text by cross-parsing: how few phrases of a known language's text it takes to write it.

Each language's labelled text becomes a suffix automaton, which follows any
string that occurs in it.  A text is parsed greedily: each phrase is the longest
match that starts where the last one ended.  The language that needs the fewest
phrases per letter wins.  Texts are cut into segments that are parsed side by
side, so one step of array arithmetic advances all of them by a letter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.batches import id_and_text, map_parts

SEGMENT = 1024
RANGE = 1 << 60
LETTERS = 60  # the most frequent letters get numbers of their own, from 2; 1 is any other, 0 what is no letter


@dataclass
class LanguageModels:
    """``steps[language, state, letter]`` is the next state, 0 where no match goes on."""

    languages: list[str]
    letter_of: np.ndarray
    steps: np.ndarray


def letter_numbers(texts: list[str], letter_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts' letters, with one 0 for what lies between words, and the text that each belongs to."""
    points = np.frombuffer("\n".join([*texts, ""]).lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    numbers = letter_of[points]
    # Lower-casing may lengthen a text, so its letters are found again by its own length.
    sizes = [len(t.lower()) + 1 for t in texts]
    text = np.repeat(np.arange(len(texts)), sizes)
    keep = np.r_[False, (numbers[1:] != 0) | (numbers[:-1] != 0) | (text[1:] != text[:-1])] | (numbers != 0)
    return numbers[keep], text[keep]


def suffix_automaton(letters: list[int], width: int) -> np.ndarray:
    """The steps of the smallest automaton that accepts every substring of ``letters``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in letters:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = steps[p][c]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        copy = len(steps)
        steps.append(dict(steps[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = link[new] = copy
        while p >= 0 and steps[p].get(c) == q:
            steps[p][c] = copy
            p = link[p]
    table = np.zeros((len(steps), width), dtype=np.int32)
    for state, row in enumerate(steps):
        table[state, list(row)] = list(row.values())
    return table


def share_of(wanted: int, count: int) -> int:
    """How much of the range of hashes leaves about ``wanted`` of ``count`` documents."""
    return min(RANGE, wanted * RANGE // max(1, count))


def train(docs: DataFrame, letters: int = 20_000, passages: int = 200) -> LanguageModels:
    """Learn every value of ``lang`` from at most ``letters`` letters each.

    They come from about ``passages`` documents of the language, chosen by a
    hash of their id, so that what reaches the driver is bounded for each
    language.  Documents without a lang or a text are not used.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    each = max(1, letters // passages)
    chance = F.lit(0)
    for lang in languages:
        chance = F.when(F.col("lang") == lang, F.lit(share_of(2 * passages, counts[lang]))).otherwise(chance)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(RANGE)) < chance)
    size = F.char_length("text")
    # A passage from the middle: beginnings and ends are often headings and notices.
    middle = F.substring("text", F.greatest(F.lit(1), (size / 2).cast("int") - 2 * each), F.lit(4 * each))
    texts: dict[str, list[str]] = {lang: [] for lang in languages}
    for row in chosen.select("lang", middle.alias("text"), "doc_id").orderBy(F.xxhash64("doc_id")).collect():
        texts[row["lang"]].append(row["text"])
    points = np.frombuffer("".join(t for each in texts.values() for t in each).lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    seen, count = np.unique(points, return_counts=True)
    letter_of = np.array([chr(p).isalpha() for p in range(0x110000)]).astype(np.uint8)
    common = [p for p in seen[np.argsort(-count, kind="stable")] if letter_of[p]][:LETTERS]
    letter_of[common] = np.arange(2, len(common) + 2)
    tables = [suffix_automaton(letter_numbers(texts[lang], letter_of)[0][:letters].tolist(), LETTERS + 2) for lang in languages]
    steps = np.zeros((len(languages), max([1, *map(len, tables)]), LETTERS + 2), dtype=np.int32)
    for table, own in zip(steps, tables):
        table[: len(own)] = own
    return LanguageModels(languages, letter_of, steps)


def count_phrases(texts: list[str], models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text by language, and each text's number of letters."""
    letters, text = letter_numbers(texts, models.letter_of)
    sizes = np.bincount(text, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), pieces)
    starts = first[owner] + SEGMENT * (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner])
    length = np.minimum(SEGMENT, (first + sizes)[owner] - starts)
    order = np.argsort(-length, kind="stable")
    owner, starts, length = owner[order], starts[order], length[order]
    languages, states, width = models.steps.shape
    steps = models.steps.ravel()
    base = (np.arange(languages) * states * width)[:, None]
    state = np.zeros((languages, len(owner)), dtype=np.int64)
    phrases = np.ones((languages, len(owner)), dtype=np.int64)
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    for k, n in enumerate(active.tolist()):
        code = letters[starts[:n] + k].astype(np.int64) + base
        following = steps[state[:, :n] * width + code]
        ended = following == 0
        phrases[:, :n] += ended
        state[:, :n] = np.where(ended, steps[code], following)
    total = np.stack([np.bincount(owner, row, minlength=len(texts)) for row in phrases]) if languages else np.zeros((0, len(texts)))
    return total, np.bincount(text, letters != 0, minlength=len(texts))


def predict_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    ``score`` is by what share the winner needs fewer phrases than the second
    language.  A text that is missing or has no letter is ``und`` with score 0,
    as is every text if no language was learnt.  Ties go to the first language
    by name.  Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        phrases, letters = count_phrases(part.column("text").to_pylist(), known)
        found, score = ["und"] * part.num_rows, np.zeros(part.num_rows)
        if known.languages:
            best = phrases.argmin(0)
            ranked = np.sort(phrases, axis=0)
            second = ranked[1] if len(ranked) > 1 else ranked[0] * 2
            score = np.where(letters > 0, 1 - ranked[0] / np.maximum(second, 1), 0.0)
            found = [known.languages[b] if n else "und" for b, n in zip(best, letters)]
        return pa.record_batch([part.column("doc_id"), pa.array(found), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return map_parts(id_and_text(docs), work, "doc_id long, lang_pred string, score double")
