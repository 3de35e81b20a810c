"""Spelling groups against a comparison of all pairs of words, on made-up words."""

import random
import re
from collections import Counter

from custlake.llm import spelling

DOCS = "doc_id long, text string, word string, n string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def slow_groups(texts):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(6, 10))) for _ in range(250)]
    common = ["Separate", "straße" * 2, "aaaaaaaa", "aaaaaaa", "aaaaaaaaa"]
    out = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(20)]
    out += [" ".join([word] * 300) for word in common] + ["seperate;" * 30 + "separat " * 12, "Seperatee-" * 3 + "seperaat seperaat"]
    return out + [None, "", "short words only", "a" * 5000, "a" * 5000, "b" + "a" * 4999, "b" + "a" * 4999]


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(k, t, "x", "y") for k, t in enumerate(texts())]
    found = spelling.group_spellings(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert {r.word: tuple(r) for r in found} == slow_groups(texts())
    assert len(found) == len({r.word for r in found})
    assert any(r.form and r.root != r.form for r in found)


def test_crowded_halves_and_small_blocks_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWDED", 10)
    words = [w for w in slow_groups(texts()) if len(w) < 20]
    table = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    found = {(r.word, r.near) for r in spelling.near_words(table).collect()}
    assert found == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_nothing_gives_nothing(spark):
    assert spelling.group_spellings(spark.createDataFrame([], DOCS)).count() == 0
