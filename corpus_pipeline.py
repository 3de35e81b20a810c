"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept.  All but the last return the columns of ``documents``, whatever their names.

A document without a text, or with an empty one, passes through unchanged and is
packed as its end mark alone.  Rows that share a doc_id are judged alike.  An empty
table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import packing, personal_data, quality, repeated_passages, similar_sets
from custlake.llm.components import saved


def _names(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def _wrapped(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that their names clash with none that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*_names(docs.drop("text"))).alias("others"))


def _unwrapped(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from wrapped rows with another text, and ``n_chars`` brought up to date."""
    return changed.select("others.*", "text").withColumn("n_chars", F.char_length("text").cast("long")).select(*_names(docs))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language."""
    judged = quality.judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(judged.where("rejected").select("doc_id"), "doc_id", "left_anti").select(*_names(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep the one with the smallest id."""
    groups = similar_sets.group_similar(docs, words=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*_names(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove strings of 100 bytes that occur earlier in the corpus, and documents of which nothing is left."""
    left = repeated_passages.remove_repeats(_wrapped(docs), length=100)
    # A cut may part the bytes of a character; what is left of it goes too.
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.regexp_replace(F.make_valid_utf8(whole), "\ufffd", ""))
    return _unwrapped(left.withColumn("text", text).where("n_removed = 0 or trim(text) <> ''"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _unwrapped(personal_data.mask_personal_data(_wrapped(docs), personal_data.train(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens; one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what each returns is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
