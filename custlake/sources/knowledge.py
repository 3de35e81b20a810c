"""Knowledge table load with upsert by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.operators.search import knowledge_rows, upsert_by_id
from custlake.sources.files import exists

KNOWLEDGE_SCHEMA = "id bigint, title string, content string, source string"


def load_knowledge(spark: SparkSession, documents: DataFrame, table: str) -> DataFrame:
    """Upsert documents into the knowledge table at ``table`` and return the table after the load.

    The merged rows are checkpointed before the table is replaced, so the
    rewrite never reads the files it is overwriting.
    """
    existing = spark.read.schema(KNOWLEDGE_SCHEMA).parquet(table) if exists(spark, f"{table}/_SUCCESS") else None
    merged = upsert_by_id(existing, knowledge_rows(documents)).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(table)
    return spark.read.schema(KNOWLEDGE_SCHEMA).parquet(table)
