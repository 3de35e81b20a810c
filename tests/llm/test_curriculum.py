"""Source mixing: targets, positions and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from custlake.llm import curriculum

DOCS = "doc_id long, text string, source string, position double, size string"
FLAT = [[(0, 5), (1, 5)], [(0, 2), (1, 2)], [(0, 1), (1, 1)]]


def targets(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Shares by weight, with what exceeds a source's limit dealt out again until none does."""
    full: set[int] = set()
    while True:
        rest = sum(sizes) - sum(most * sizes[k] for k in full)
        open_weight = sum(w for k, w in enumerate(weights) if k not in full)
        out = [most * s if k in full else rest * w / open_weight for k, (s, w) in enumerate(zip(sizes, weights))]
        over = {k for k, t in enumerate(out) if k not in full and t > most * sizes[k]}
        if not over:
            return out
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(k, "word\t" * rng.randrange(1, 60), rng.choice(["b", "c", "c", "c", "c", "d", "é"]), 0.5, "x") for k in range(400)]
    rows += [(1000, "only one here", "a", None, None), (1001, None, "b", None, None), (1002, "", None, None, None), (1003, "no source", None, None, None)]
    rows += [(None, "without an id", "d", None, None), (7, "the same id again", "d", None, None), (8, "twice", "b", None, None), (8, "twice", "b", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_each_source_gives_its_target(docs):
    mixed = curriculum.mix_sources(docs, FLAT).collect()
    sizes = {}
    for row in docs.collect():
        sizes[row.source] = sizes.get(row.source, 0) + len((row.text or "").split())
    names = sorted(n for n in sizes if n is not None) + [None]
    wanted = dict(zip(names, targets([sizes[n] for n in names], [(5, 2, 1)[k % 3] for k in range(len(names))], 3)))
    assert len(mixed) == docs.count()
    assert all(row.taken <= 3 * row.size and row.taken == sum(u.words for u in row.uses) for row in mixed)
    taken = {}
    for row in mixed:
        taken.setdefault((row.source_size, round(row.target, 6)), []).append(row.taken)
    assert {key: sum(t) for key, t in taken.items()} == {(sizes[n], round(wanted[n], 6)): round(wanted[n]) for n in names}


def test_positions_follow_the_schedule(spark):
    rows = [(k, "one two", "ab"[k % 2], None, None) for k in range(2000)]
    late = [[(0, 1), (1, 1)], [(0, 0), (0.5, 0), (1, 4)]]
    order = curriculum.training_order(curriculum.mix_sources(spark.createDataFrame(rows, DOCS), late)).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert all(0.5 <= r.position <= 1 for r in order if r.doc_id % 2)
    # Half of the way through the rising part a quarter of its words have come.
    second = [r for r in order if r.doc_id % 2]
    assert abs(sum(r.position < 0.75 for r in second) / len(second) - 0.25) < 0.01
    first = [r for r in order if not r.doc_id % 2]
    assert abs(sum(r.position < 0.3 for r in first) / len(first) - 0.3) < 0.01


def test_reruns_agree_and_nothing_gives_nothing(spark, docs):
    columns = ["doc_id", "size", "taken", F.col("uses").cast("string").alias("uses")]
    once, again = (curriculum.mix_sources(d, FLAT).select(*columns) for d in (docs, docs.repartition(2)))
    assert once.exceptAll(again).count() == 0
    assert curriculum.mix_sources(spark.createDataFrame([], DOCS), FLAT).count() == 0
