"""Ranking helpers: top-n per group and row numbers that survive hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    Spark plans ``row_number() <= n`` as a window group limit, so each map
    task keeps only its own best ``n`` rows per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first by ``order``."""
    return top_n(df, keys, order, 1, "_rn").drop("_rn")


def bucketed_row_number(
    df: DataFrame, key: str, ts: str, tiebreak: str, bucket: str = "1 day", out: str = "seq", total: str | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """``row_number()`` per ``key`` ordered by (``ts``, ``tiebreak``), without one task per key.

    A single key may hold a large share of all rows, so numbering with one
    window per key would put that share in one task.  Rows are numbered
    inside (key, time bucket) groups instead, and each bucket is shifted by
    the row count of the key's earlier buckets.  Those counts form a small
    table (one row per key and bucket) that is joined back on (key, bucket),
    so even the join spreads a hot key over its buckets.  With ``total`` the
    key's row count is attached as well.  With ``known``, only rows whose key is in
    that table stay; the small table of counts is filtered for it, not the rows.
    """
    b = df.withColumn("_bucket", F.window(F.col(ts), bucket).start)
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    if known is not None:
        counts = counts.join(known.select(key), key, "left_semi")
    w_prev = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_prev), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy(key)).cast("long"))
    offsets = offsets.drop("_n")
    w_in = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col(tiebreak))
    return (
        b.withColumn("_local", F.row_number().over(w_in))
        .join(offsets, [key, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_offset", "_local")
    )


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without collecting them in one task.

    The sorted rows are range-partitioned and checkpointed (so partition
    contents are fixed), each row takes its position inside its partition,
    and partitions are shifted by the row counts of the partitions before
    them (one small row per partition).
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", "_off")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_pos") + 1).cast("int"))
        .drop("_pid", "_pos", "_off")
    )
