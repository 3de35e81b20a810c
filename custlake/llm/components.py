"""Connected components of links between integer ids, and tables saved between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.session import checkpoint_dir


def saved(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later steps then start from the files, also after executors are lost.  The
    files stay until the checkpoint folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every id with a link to another.

    ``links`` has two integer columns, a and b; rows in which one is missing are
    ignored.  Each round ties an id's larger neighbours to its smallest one and
    then its smaller neighbours likewise, until every component is a star; the
    number of rounds grows with the logarithm of the size of the components.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs = saved(pairs)
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).head()
        if state == before:
            return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                pairs.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least")).withColumn("least", F.least("id", "least"))
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = saved(small.union(lowest).distinct())
