"""File-system listing through the session's Hadoop configuration (works for any cluster store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times, from a listing only."""
    import hashlib

    digest = hashlib.sha256()
    for root in paths:
        fs, path = _fs(spark, root)
        if not fs.exists(path):
            digest.update(f"{root}:missing;".encode())
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            f = files.next()
            entries.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()
