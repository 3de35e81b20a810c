"""The whole corpus pipeline on odd and empty tables with clashing column names.  All texts are made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, repeats string, kept int, n_removed long, perplexity double, component_id string, `a.b` int"


def written(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 10 != 3), 0) for k in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def documents():
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    notice = prose(40)
    texts = {k: f"{prose(60)}\n{notice}\n{prose(30)}" if k % 20 == 5 else "#$% ^&* " * 60 if k % 10 == 3 else prose(80) for k in range(200)}
    texts |= {300: None, 301: "", 302: " ", 303: texts[4], 304: texts[4] + " end", 305: f"{prose(150)} write to jo.doe@mail.example.org {prose(150)}", 306: prose(20_000)}
    rest = ("en", None, None, "r", 7, 8, 0.5, "c", 9)
    rows = [(k, t, *rest) for k, t in texts.items()]
    return texts, notice, [*rows, (10, texts[10], *rest), (None, prose(30), *rest)]


def test_stages_keep_their_promises(spark, tmp_path):
    texts, notice, rows = documents()
    written(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert result.columns == docs.columns
            result.write.parquet(f"{tmp_path}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{name}")
            after[name] = {r.doc_id: r for r in docs.collect()}
            assert all(r.repeats == "r" and r.kept == 7 and r["a.b"] == 9 for r in after[name].values())
        else:
            pieces = result.collect()
    good = {k for k in texts if k != 302 and (k >= 300 or k % 10 != 3)}
    assert set(after["quality"]) == good | {None}
    assert set(after["near_duplicates"]) == good - {303, 304} | {None}
    assert sum(notice in (r.text or "") for r in after["repeated_passages"].values()) == 1
    assert "<email>" in after["personal_data"][305].text and "jo.doe" not in after["personal_data"][305].text
    assert {p.doc_id for p in pieces} == set(after["personal_data"])
    assert all(r.n_chars == len(r.text) for r in after["personal_data"].values() if r.text is not None)


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    written(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
