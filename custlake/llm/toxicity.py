"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are the distinct words in it, hashed.  One weight per feature
is shared by all severity grades; ordered thresholds turn the weighted sum into
the chance of each grade or worse, and their sum is the expected severity.  The
model is fitted on a bounded sample of graded documents and then scores every
document in one pass without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.batches import id_and_text, map_parts

BITS = 18
RANGE = 1 << 60
WORDS = re.compile(r"[^\W\d_]+")


def word_slots(text: str) -> np.ndarray:
    """Feature numbers of a text: one for each distinct word."""
    words = set(WORDS.findall(text.lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint32, len(words)) >> (32 - BITS)).astype(np.int32)


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(sum of the text's weights - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, a row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 600, rate: float = 0.1, penalty: float = 2e-4, least_texts: int = 5, clear: float = 4.0) -> OrdinalModel:
    """Fit weights and thresholds to the log-likelihood of the grades by accelerated proximal gradient (Adam).

    However many words there are, each one in at least ``least_texts`` texts takes
    part if these are graded above 0 more or less often than all texts, by
    ``clear`` standard deviations or more.  A first half of the steps with
    ``penalty``, the weight of the L1 norm, leaves those that say nothing besides
    the others at zero; the second half fits the rest freely.
    """
    levels = int(grades.max())
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    slot = np.concatenate(rows)
    inside = np.bincount(slot, grades[text] > 0, minlength=1 << BITS)
    seen = np.bincount(slot, minlength=1 << BITS)
    share = np.mean(grades > 0)
    used = np.flatnonzero((seen >= least_texts) & ((inside - seen * share) ** 2 > clear**2 * seen * share * (1 - share)))
    number = np.full(1 << BITS, -1)
    number[used] = np.arange(len(used))
    kept = number[slot] >= 0
    text, slot = text[kept], number[slot[kept]]
    importance = np.full(len(rows), 1 / len(rows))
    parameters = np.r_[np.zeros(len(used)), np.linspace(1, 2, levels)]
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        w, t = parameters[: len(used)], parameters[len(used) :]
        score = np.bincount(text, w[slot], minlength=len(rows))
        edges = np.c_[np.ones(len(rows)), 1 / (1 + np.exp(np.clip(t - score[:, None], -50, 50))), np.zeros(len(rows))]
        slope = edges * (1 - edges)
        at = np.arange(len(rows))
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        lower, upper = slope[at, grades] / chance * importance, slope[at, grades + 1] / chance * importance
        by_threshold = np.zeros((len(rows), levels + 2))
        by_threshold[at, grades] += lower
        by_threshold[at, grades + 1] -= upper
        gradient = np.r_[np.bincount(slot, (upper - lower)[text], minlength=len(used)), by_threshold[:, 1:-1].sum(0)]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        size = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1e-4)
        parameters = parameters - size * mean / (1 - 0.9**step)
        w = parameters[: len(used)]
        if 2 * step <= steps:
            parameters[: len(used)] = np.sign(w) * np.maximum(np.abs(w) - size[: len(used)] * penalty, 0)
            telling = parameters[: len(used)] != 0
        else:
            parameters[: len(used)] = w * telling
        parameters[len(used) :] = np.sort(parameters[len(used) :])
    weights = np.zeros(1 << BITS)
    weights[used] = parameters[: len(used)]
    return OrdinalModel(weights, parameters[len(used) :])


def grade_labels(rows: list[np.ndarray], toxic: np.ndarray, levels: int = 3, telling: float = 20.0) -> np.ndarray:
    """Severity grades from yes/no labels: 0 is clean, and a toxic text's grade grows with its telling words.

    A word is telling if it is at least ``telling`` times as frequent among
    toxic texts as among the others.  One or none makes grade 1, two make
    grade 2, and so on up to ``levels``.
    """
    count = lambda chosen: np.bincount(np.concatenate([np.empty(0, np.int32), *(r for r, c in zip(rows, chosen) if c)]), minlength=1 << BITS)
    inside, outside = count(toxic == 1), count(toxic == 0)
    share_in = inside / max(1, np.sum(toxic == 1))
    share_out = (outside + 0.5) / max(1, np.sum(toxic == 0))
    marks = (share_in > 0.02) & (share_in > telling * share_out)
    return np.array([min(levels, max(1, int(marks[r].sum()))) if t else 0 for r, t in zip(rows, toxic)])


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000, levels: int = 3) -> OrdinalModel:
    """Fit on at most about ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1).  The bound keeps what reaches the
    driver (feature numbers only) independent of the size of the corpus.  With
    no toxic or no clean document among them, the model scores every text 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(RANGE, most * RANGE // max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(RANGE)) < share)
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        slots = [word_slots(t) for t in part.column("text").to_pylist()]
        return pa.record_batch([part.column("toxic"), pa.array([s.tobytes() for s in slots], pa.binary())], names=["toxic", "slots"])

    sample = map_parts(texts.select("text", F.col("toxic").cast("int").alias("toxic")), work, "toxic int, slots binary").toArrow()
    toxic = sample.column("toxic").to_numpy()
    if not len(toxic) or toxic.min() == toxic.max():
        return OrdinalModel(np.zeros(1 << BITS), np.full(levels, 50.0))
    rows = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in sample.column("slots")]
    return fit(rows, grade_labels(rows, toxic, levels))


def score_toxicity(docs: DataFrame, model: OrdinalModel, toxic_from: float = 0.5) -> DataFrame:
    """doc_id, ``severity`` (expected grade), ``grade`` (the likeliest cut) and ``toxic`` of every document.

    ``toxic`` is whether the chance of grade 1 or worse is at least
    ``toxic_from``; ``grade`` counts the thresholds passed with even chance.
    A missing or empty text is scored as a text without words.  Every row
    gives one row, and columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        weights, thresholds = shared.value
        score = np.array([weights[word_slots(t)].sum(dtype=np.float64) for t in part.column("text").to_pylist()])
        above = OrdinalModel(weights, thresholds).above(score)
        return pa.record_batch(
            [part.column("doc_id"), pa.array(above.sum(1)), pa.array((above >= 0.5).sum(1).astype(np.int32)), pa.array(above[:, 0] >= toxic_from)],
            names=["doc_id", "severity", "grade", "toxic"],
        )

    return map_parts(id_and_text(docs), work, "doc_id long, severity double, grade int, toxic boolean")
