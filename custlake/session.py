"""Session settings and the shared work folder.

Jobs that write (bronze and gold layers, published tables, saved models,
stream progress) put their output below one shared folder.  On a cluster
that folder is the one the cluster names in ``spark.checkpoint.dir``; it is
read from the running session and never invented by the library.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings a session should carry for these jobs; UTC keeps date cut-offs
# and window alignment identical on every executor.  Scans split files into
# 256 MB tasks and adaptive execution sizes shuffle partitions to about 256 MB,
# splitting skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder, shuffle_bytes: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder.

    With ``shuffle_bytes`` (the largest shuffle a job is expected to write)
    the shuffle partition count is one per 256 MB; adaptive execution coalesces
    small partitions and splits skewed join partitions.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(max(1, shuffle_bytes // (256 << 20))))
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster before running jobs that write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder, for lake layers and state."""
    return "/".join([checkpoint_dir(spark), "custlake", *parts])


def source_tag(path: str) -> str:
    """Short stable tag of an input path, so outputs of different inputs never mix."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
