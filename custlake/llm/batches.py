"""Helpers for operators that work on Arrow batches of documents inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlake.llm.memo import forget

PART_BYTES = 1 << 20


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """The columns an operator reads; a missing text counts as the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``most`` bytes of ``column``, or one longer row."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            size, end = 0, at
            values = batch.column(column)
            while end < batch.num_rows and (end == at or size < most):
                size += values[end].as_buffer().size if values[end].is_valid else 0
                end += 1
            yield batch.slice(at, end - at)
            at = end


def map_parts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType, keeps: bool = False) -> DataFrame:
    """Apply ``work`` to every part of every partition; ``keeps`` tells that it uses what earlier tasks have kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keeps:
            forget()
        for part in parts(batches):
            out = work(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
