"""Table scans with declared schemas.

A landing folder holds one Parquet file (or folder) per table, named after the
table.  ``Lake`` gives lazy, schema-checked access to them; nothing is read
until an action runs, so Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.sources.schemas import DOCUMENTS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    A landing folder names tables ``<name>.parquet``; a layer written by the
    library (bronze, gold) names them ``<name>``.  Both are accepted.
    """
    from custlake.sources.files import exists

    schema = SCHEMAS[name] if name in SCHEMAS else (DOCUMENTS if name == "documents" else None)
    reader = spark.read if schema is None else spark.read.schema(schema)
    path = table_path(root, name)
    if not exists(spark, path) and exists(spark, f"{root.rstrip('/')}/{name}"):
        path = f"{root.rstrip('/')}/{name}"
    if schema is not None:
        require_columns(spark.read.parquet(path).columns, schema.names, path)
    return reader.parquet(path)


def require_columns(found: list[str], declared: list[str], path: str) -> None:
    """Fail when a declared column is absent, instead of reading it as NULL."""
    missing = [c for c in declared if c not in found]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


class Lake:
    """Lazy access to the tables of one landing folder: ``lake.dim_account`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def read_csv_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame | None:
    """Scan ``<root>/<name>.csv`` (a file or folder with a header row) with the declared schema.

    Returns None when the file is absent, so callers treat a missing file as
    no table; ``columns`` keeps a subset of the columns.
    """
    from custlake.sources.files import exists

    path = f"{root.rstrip('/')}/{name}.csv"
    if not exists(spark, path):
        return None
    schema = SCHEMAS[name]
    flat = [f for f in schema.fields if f.dataType.typeName() not in ("array", "struct", "map")]
    from pyspark.sql.types import StringType, StructField, StructType

    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    # Columns are matched by the names in the header, in whatever order they come.
    header = reader.csv(path).columns
    require_columns(header, [f.name for f in flat], path)
    kinds = {f.name: f for f in flat}
    df = reader.schema(StructType([kinds.get(c, StructField(c, StringType())) for c in header])).csv(path)
    return df.select(*(columns or [f.name for f in flat]))
