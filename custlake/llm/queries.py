"""Corpus jobs of (spark, folder): each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import byte_bpe, curriculum, fingerprint, language_id, near_vectors, packing, personal_data, quality, repeated_passages, similar_sets, token_alignment, toxicity


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    pieces = packing.pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the text decoded from them."""
    tokens = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(_documents(spark, folder), tokens), tokens)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = _documents(spark, folder)
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(docs, model)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they show the texts to be.

    The edited text ends in the beginning of the next document instead of its
    own last third.
    """
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = fingerprint.with_next_text(_documents(spark, folder), slices).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    texts = {"fingerprint": "text", "edited_fingerprint": "edited", "next_fingerprint": "next_text"}
    return fingerprint.add_fingerprints(docs, texts).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprint.fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprint.fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents that name theirs."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = language_id.train(docs.where(~held_out))
    return language_id.predict_language(docs, models).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is rejected for it."""
    return quality.judge_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where the spans lie."""
    docs = _documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in personal_data.KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_sets.group_similar(_documents(spark, folder), words=3, percent=90)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are removed."""
    left = repeated_passages.remove_repeats(_documents(spark, folder).select("doc_id", "text"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vectors_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label linked where their cosine is at least 0.93."""
    return near_vectors.link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.93)


# Sources weigh 5, 2 and 1 on average: the heaviest lead at first, and the lighter ones gain in the course of training.
SOURCE_SCHEDULES = [[(0, 6), (1, 4)], [(0, 1.5), (1, 2.5)], [(0, 0.5), (1, 1.5)]]


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source, each used three times at most, in order of their first use."""
    return curriculum.mix_sources(_documents(spark, folder), SOURCE_SCHEDULES, most_repeats=3)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    aligned = token_alignment.aligned_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return aligned.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
