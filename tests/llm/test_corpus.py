"""Corpus operators against brute-force versions, exact round trips and held-out labels, on small odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custlake.llm import (
    byte_bpe, fingerprint, language_id, near_vectors, packing, personal_data, quality, repeated_passages, similar_sets, toxicity,
)

random.seed(5)
WORDS = ["".join(random.choice("aeioustrnl") for _ in range(random.randrange(2, 8))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(n))


BASE = prose(120)
TEXTS = [
    None, "", " \n ", "one", "one two", BASE, BASE, BASE.upper(), BASE + " more words", BASE.replace(WORDS[0], "changed", 1),
    prose(60) + "\n" + BASE[:300] + "\n" + prose(40), "a" * 700, "ab" * 300, "ü日本 \U0001f600 " * 60, prose(3000), prose(200),
]
DOCS = "doc_id long, text string, lang string, component string, perplexity string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 + 3 * k, t, "en", "x", "y") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), length=256, open_windows=2).collect()
    for k, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == 10 + 3 * k), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), dtype="<u4").tolist()
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for parts in sequences.values():
        parts.sort()
        held = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and held <= 256
        padding += 256 - held if held & (held - 1) else 0
    assert padding < 0.06 * sum(p.length for p in pieces)
    assert packing.pack_documents(nothing, tokenizer("word_bpe_49k.json")).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs, nothing):
    import tiktoken

    tokens = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect():
        text = TEXTS[(row.doc_id - 10) // 3] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_bpe.encode(nothing, tokens).count() == 0


def without_repeats(texts: list[str]) -> list[str]:
    """What is left of ASCII texts without the strings of 100 characters that start earlier."""
    seen, out = set(), []
    for text in texts:
        gone = set()
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(text[p : p + 100])
        out.append("".join(c for p, c in enumerate(text) if p not in gone))
    return out


def test_repeats_are_removed_byte_for_byte(docs, nothing):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs, 100).collect()}
    seen = set()
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        row = got[10 + 3 * k]
        assert bytes(row.kept) == bytes(np.frombuffer(data, np.uint8)[~gone]), k
        assert (row.n_bytes, row.n_removed) == (len(data), gone.sum())
    assert repeated_passages.remove_repeats(nothing, 100).count() == 0


def test_common_lines_in_different_surroundings_are_sorted_in_bounded_arrays(spark, monkeypatch):
    most, sort = 16_000, repeated_passages.repeated_strings

    def bounded(places, texts, length):
        assert sum(map(len, texts)) <= 2 * most
        return sort(places, texts, length)

    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", most)
    monkeypatch.setattr(repeated_passages, "repeated_strings", bounded)
    line = {50: BASE[:50], 110: BASE[200:310]}
    texts = [prose(30)[:90] + line[50 if k % 2 else 110] + prose(30)[:90] for k in range(800)]
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 100).collect()}
    assert got == {k: kept.encode() for k, kept in enumerate(without_repeats(texts))}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, docs, nothing, words, percent):
    near = [BASE.split() for _ in range(40)]
    for k, text in enumerate(near):
        for _ in range(k % 7):
            text[random.randrange(len(text))] = "w%d" % random.randrange(99)
    rows = [(10 + 3 * k, t) for k, t in enumerate(TEXTS)] + [(1000 + k, " ".join(t)) for k, t in enumerate(near)]
    sets = {}
    for doc_id, text in rows:
        own = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.group_similar(frame, words, percent).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert similar_sets.group_similar(nothing).count() == 0


def batches_of(rows, names, size=7):
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, len(names)).T
    return [pa.record_batch([pa.array(c[k : k + size]) for c in columns], names=names) for k in range(0, columns.shape[1], size)]


def rows_of(batches):
    return [tuple(r.values()) for b in batches for r in b.to_pylist()]


def test_shingles_are_counted_over_all_sets(monkeypatch):
    monkeypatch.setattr(similar_sets, "COUNTED", 20)
    held = [1, 2, 5, 6, 7, 8, 13, 14, 19, 20, 21, 28, 60]
    rows = [(shingle, whole) for shingle, n in enumerate(held) for whole in range(n)]
    for size in (1, 7, 50, 1000):
        got = rows_of(similar_sets.shared_shingles(iter(batches_of(rows + rows[::3], ["shingle", "whole"], size))))
        assert sorted(got) == sorted((whole, min(held[shingle], 20), shingle) for shingle, whole in rows if held[shingle] > 1)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_are_tied_and_sets_with_a_common_passage_are_not(percent):
    random_ = np.random.default_rng(percent)
    passage = random_.integers(2**62, size=60)
    sets = [np.unique(np.r_[passage, random_.integers(2**62, size=240)]) for _ in range(30)]
    for size in (1, 2, 3, 9, 40, 200):
        base = np.r_[passage, random_.integers(2**62, size=size)][-size:]
        sets += [np.unique(np.r_[base[random_.random(size) < 0.97], random_.integers(2**62, size=size // 40)]) for _ in range(8)]
    rows = [(int(x), k) for k, s in enumerate(sets) for x in s[: similar_sets.looked_at(len(s), percent)[0]]]
    shared = rows_of(similar_sets.shared_shingles(iter(batches_of(rows, ["shingle", "whole"]))))
    known = batches_of(shared + [(k, 0, len(s)) for k, s in enumerate(sets) if len(s)], ["whole", "sets", "shingle"])
    front = {k: set() for k in range(len(sets))}
    for shingle, k in rows_of(similar_sets.rarest_shingles(iter(known), percent)):
        front[k].add(shingle)
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) > 0
    pairs = [(a, b) for a in front for b in range(a) if similar(sets[a], sets[b])]
    assert len(pairs) > 20 and all(front[a] & front[b] for a, b in pairs)
    assert percent == 50 or not any(front[k] for k in range(30))


def test_near_vectors_equal_exact_products(spark):
    random_ = np.random.default_rng(1)
    centre = random_.normal(size=(6, 16))
    vectors = (np.repeat(centre, 30, 0) + random_.normal(0, 0.12, (180, 16))).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)] + [(200, vectors[0].tolist(), 0)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, vectors[0].tolist(), None), (304, [None] * 16, 0)]
    got = {r.vec_id: r for r in near_vectors.link_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    values = np.array([r[1] for r in rows])
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = (values @ values.T >= 0.93) & (labels[:, None] == labels)
    assert [got[r[0]].n_links for r in rows] == (links.sum(1) - 1).tolist()
    assert all(got[i[0]].n_links == 0 and got[i[0]].component_id == i[0] for i in odd)


def test_near_vectors_of_a_large_label_are_spread_over_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 100)
    random_ = np.random.default_rng(2)
    values = np.repeat(random_.normal(size=(200, 16)), 5, 0) + random_.normal(0, 0.12, (1000, 16))
    frame = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    tasks = near_vectors.deal(frame.select("label", "embedding", F.col("vec_id").alias("first"), F.lit(1).alias("copies")))
    sizes = [r["count"] for r in tasks.groupBy("label", "dimensions", "low", "high").count().collect()]
    assert len(sizes) == 10 * 11 // 2 and max(sizes) < 300
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    links = values @ values.T >= 0.93
    got = {r.vec_id: r for r in near_vectors.link_near_vectors(frame).collect()}
    assert [got[k].n_links for k in range(1000)] == (links.sum(1) - 1).tolist()
    label = near_vectors.spanning_links(*np.nonzero(links), 1000)
    assert [got[k].component_id for k in range(1000)] == label.tolist()


def test_rare_links_are_found_where_a_graph_leads_only_to_the_vector_itself(monkeypatch):
    random_ = np.random.default_rng(4)
    values = random_.normal(size=(600, 32))
    values[300:310] = values[:10] + random_.normal(0, 0.05, (10, 32))
    values /= np.linalg.norm(values, axis=1, keepdims=True)

    def only_itself(graph, queries, width):
        found, product = np.full((len(queries), width), -1), np.full((len(queries), width), -2.0)
        found[:, 0], product[:, 0] = (queries @ graph.vectors.T).argmax(1), 1
        return found, product

    expected = set(zip(*(x.tolist() for x in np.nonzero(values @ values.T >= 0.93))))
    for broken in (False, True):
        if broken:
            monkeypatch.setattr(near_vectors.Graph, "search", only_itself)
        near = np.zeros((600, 600), dtype=bool)
        near_vectors.look_up(values, values, 0.93, 0.98, near)
        assert set(zip(*(x.tolist() for x in np.nonzero(near)))) == expected


def test_fingerprints_ignore_order_and_show_likeness():
    lines = [prose(12) + "\n" for _ in range(80)]
    whole, turned, edited = ("".join(x).encode() for x in (lines, lines[::-1], lines[:60] + [prose(12) + "\n" for _ in range(20)]))
    a, b, c = (fingerprint.sums([t]) for t in (whole, turned, edited))
    assert a.tobytes() == b.tobytes() != c.tobytes()
    assert fingerprint.likeness(a, b)[0] == 1 and 0.6 < fingerprint.likeness(a, c)[0] < 0.9
    assert np.mean([fingerprint.likeness(a, fingerprint.sums([prose(900).encode()]))[0] for _ in range(10)]) < 0.15
    short = [fingerprint.sums([t]).tobytes() for t in (b"one line\nanother one", b"another one\none line", b"another one\none line\n", b"another one one line")]
    assert short[0] == short[1] == short[2] != short[3]  # also without a line end after the last line
    one, two, both = (fingerprint.sums(["".join(x).encode()]) for x in (lines[:3], lines[3:5], lines[:5][::-1]))
    assert fingerprint.combined(one, two).tobytes() == both.tobytes() and fingerprint.combined(both, two, -1).tobytes() == one.tobytes()
    half = fingerprint.sums(["".join(lines[:40]).encode(), "".join(lines[40:]).encode()])
    assert (half["equal"].sum(0) == a["equal"][0]).all()


@pytest.mark.parametrize("words", [120_000, 600_000])
def test_fingerprints_show_likeness_of_very_long_texts(words):
    random_ = np.random.default_rng(3)
    found = []
    for _ in range(8):
        text = random_.choice(WORDS, words).tolist()
        edited = text[: words * 2 // 3] + random_.choice(WORDS, words // 3).tolist()
        found.append(fingerprint.likeness(*(fingerprint.sums([" ".join(t).encode()]) for t in (text, edited)))[0])
    assert min(found) > 0.4 and 0.58 < np.mean(found) < 0.75


def test_next_text_follows_descending_ids(docs, nothing):
    got = {r.doc_id: r.next_text for r in fingerprint.with_next_text(docs, 5).collect()}
    assert got == {10 + 3 * k: TEXTS[k - 1] or "" for k in range(len(TEXTS))}
    assert fingerprint.with_next_text(nothing, 5).count() == 0


def test_language_is_told_from_text(spark, docs):
    kinds = {"aa": "aeioubcd", "bb": "mnoprstae"}
    rows = []
    for k in range(200):
        lang = ("aa", "bb")[k % 2]
        rows.append((k, " ".join("".join(random.choice(kinds[lang]) for _ in range(5)) for _ in range(60)), lang))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(frame.where("doc_id < 150"))
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(frame.where("doc_id >= 150"), models).collect()}
    assert got == {k: lang for k, _, lang in rows if k >= 150}
    unknown = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, models).collect()}
    assert unknown[10] == unknown[13] == unknown[16] == "und"
    beyond = spark.createDataFrame([(1, "\U0001f600 \U0001f680\U0001f389" * 20), (2, "\U00010330\U00010331 " * 20)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_language(beyond, models).collect()}
    assert found[1] == "und" and found[2] != "und"  # emoji are no letters, Gothic ones are


def test_a_language_of_any_size_is_learnt():
    for count in (1, 100, 10**9, 10**13):
        share = language_id.share_of(400, count) / language_id.RANGE
        assert share * count == pytest.approx(min(400, count), rel=0.01)


def test_quality_and_toxicity_on_held_out_rows(spark, nothing):
    rows, labels = [], []
    for k in range(600):
        text, bad, rude = prose(60), k % 10 == 3, k % 10 == 7
        text = "".join(f"{w}$$%#! " for w in text.split()) if bad else text + " vile wretch" if rude else text
        rows.append((k, text, "en"))
        labels.append((k, int(not bad), int(rude)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("doc_id < 400")
    judged = quality.judge_quality(frame, known).collect()
    assert {r.doc_id for r in judged if r.rejected} == {k for k in range(600) if k % 10 == 3}
    scored = toxicity.score_toxicity(frame, toxicity.train(frame, known)).collect()
    assert sum(r.toxic != (r.doc_id % 10 == 7) for r in scored) <= 6
    assert not any(r.rejected for r in quality.judge_quality(frame, known.limit(0)).collect())
    assert not any(r.toxic for r in toxicity.score_toxicity(frame, toxicity.train(frame, known.limit(0))).collect())


def test_any_number_of_words_can_tell_toxic_texts():
    """Each toxic text has one of 500 telling words, and all texts share 200 others."""
    rng = np.random.default_rng(3)
    common = lambda: rng.choice(200, 20, replace=False) + 1000
    rows = [np.sort(np.r_[k % 500, common()]).astype(np.int32) for k in range(5000)] + [np.sort(common()).astype(np.int32) for _ in range(15000)]
    toxic = np.r_[np.ones(5000, int), np.zeros(15000, int)]
    model = toxicity.fit(rows, toxicity.grade_labels(rows, toxic))
    chance = model.above(np.array([model.weights[r].sum() for r in rows]))[:, 0]
    assert np.mean((chance >= 0.5) == toxic) > 0.99 and np.count_nonzero(model.weights[:500] > 0) == 500


def test_perplexity_is_the_same_however_many_words_are_kept_with_tasks(spark, docs, nothing, monkeypatch):
    known = spark.createDataFrame([(10 + 3 * k, 1) for k in range(0, len(TEXTS), 2)] + [(None, 1)], "doc_id long, quality int")
    odd = docs.union(docs.where("doc_id = 25"))
    looked_up = {r.doc_id: r.perplexity for r in quality.judge_quality(odd, known).collect()}
    monkeypatch.setattr(quality, "FREQUENT_WORDS", 2)
    joined = {r.doc_id: r.perplexity for r in quality.judge_quality(odd, known).collect()}
    filled = lambda found: {k: v or 0.0 for k, v in found.items()}
    assert filled(looked_up) == pytest.approx(filled(joined), rel=1e-4) and len(joined) == len(TEXTS)
    assert [k for k, v in joined.items() if v is None] == [10 + 3 * k for k, t in enumerate(TEXTS) if not t]
    assert quality.judge_quality(nothing, known).count() == 0


def test_personal_data_patterns_and_mask(spark, docs):
    text = "x@y, joe.b@mail.example.org. 10.0.0.256 or 10.1.2.3, 4111 1111 1111 1111 or +1 (201) 555-0123; " + "7" * 5000
    spans = personal_data.pattern_spans(text)
    assert [(text[a:b], k) for a, b, k in spans] == [
        ("joe.b@mail.example.org", "email"), ("10.1.2.3", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (201) 555-0123", "phone"),
    ]
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"1.2.3.{zeros}4") == [(0, 5007, "ip")] and not personal_data.pattern_spans(f"1.2.3.{zeros}256")
    tagger = personal_data.train(docs, steps=120)
    rows = spark.createDataFrame([(1, "call (201) 555-0123 now", 5), (2, None, 6)], "doc_id long, text string, spans int")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows, tagger).collect()}
    assert [s.kind for s in found[1]] == ["phone"] and found[2] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows, tagger).collect()}
    assert masked == {1: "call <phone> now", 2: None}


def test_checksums_match_piece_bytes(docs):
    from pyspark.sql import functions as F

    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).withColumn("crc", F.crc32("ids")).collect()
    assert all(p.crc == zlib.crc32(bytes(p.ids)) for p in pieces)
