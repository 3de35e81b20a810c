"""Landing checks, layer loads, manifests, integrity checks and exports.

Row counts are taken with ``DataFrame.observe`` while a table is written, so
each table is scanned once; reports are one small row per table.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.time import parse_utc_minutes
from custlake.sources.files import list_names
from custlake.sources.schemas import SCHEMAS, TABLES
from custlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Declared relationships: child table, child column, parent table, parent column.
RELATIONSHIPS = [
    ("dim_customer", "geo_id", "dim_geography", "geo_id"),
    ("fact_outage", "geo_id", "dim_geography", "geo_id"),
    ("dim_account", "customer_id", "dim_customer", "customer_id"),
    ("fact_subscription", "account_id", "dim_account", "account_id"),
    ("fact_invoice", "account_id", "dim_account", "account_id"),
    ("fact_account_daily", "account_id", "dim_account", "account_id"),
    ("fact_work_order", "account_id", "dim_account", "account_id"),
    ("fact_offer", "account_id", "dim_account", "account_id"),
    ("fact_subscription", "plan_id", "product_catalog", "code"),
    ("fact_subscription", "device_id", "product_catalog", "code"),
    ("fact_offer", "promotion_id", "product_catalog", "code"),
    ("fact_contact", "customer_id", "dim_customer", "customer_id"),
    ("customer_events", "customer_id", "dim_customer", "customer_id"),
]


def landing_check(spark: SparkSession, landing: str, expected: Sequence[str] = TABLES) -> DataFrame:
    """One row per expected table: whether ``<name>.parquet`` exists in ``landing``.  Warns, never fails."""
    names = [e.lower() for e in expected]
    present_files = set(list_names(spark, landing))
    rows = [(n, f"{n}.parquet" in present_files) for n in names]
    missing = [n for n, ok in rows if not ok]
    if missing:
        msg = f"landing folder {landing} lacks tables: {', '.join(missing)}"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
    return spark.createDataFrame(rows, "table_name string, present boolean")


def _write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> int:
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return int(obs.get["rows"])


def bronze_load(
    spark: SparkSession, landing: str, bronze: str, expected: Sequence[str] = TABLES
) -> DataFrame:
    """Copy every present landing table, read with its declared schema, to ``bronze/<name>``, replacing it."""
    checked = landing_check(spark, landing, expected).collect()
    rows = []
    for r in checked:
        count = _write_counted(read_table(spark, landing, r.table_name), f"{bronze}/{r.table_name}") if r.present else None
        rows.append((r.table_name, r.present, count))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per element of ``fact_invoice.lines`` with its invoice id."""
    return invoices.select("invoice_id", F.inline("lines"))


def appointments(work_orders: DataFrame) -> DataFrame:
    """One row per appointment with its work order id and windows parsed as UTC instants."""
    return work_orders.select("work_order_id", F.inline("appointments")).select(
        "work_order_id", "appointment_id",
        parse_utc_minutes("window_start").alias("window_start"),
        parse_utc_minutes("window_end").alias("window_end"),
        "status", "technician",
    )


def gold_curation(spark: SparkSession, bronze: str, gold: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Gold layer: every bronze table unchanged, plus unnested invoice lines and appointments."""
    rows = []
    present = set(list_names(spark, bronze))
    for name in tables:
        if name not in present:
            continue
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{bronze}/{name}")
        rows.append((name, _write_counted(df, f"{gold}/{name}")))
        if name == "fact_invoice":
            rows.append(("fact_invoice_line", _write_counted(invoice_lines(df), f"{gold}/fact_invoice_line")))
        if name == "fact_work_order":
            rows.append(("fact_appointment", _write_counted(appointments(df), f"{gold}/fact_appointment")))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def table_manifest(spark: SparkSession, tables: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Stored row count per table and a ``total`` row; optionally written as JSON to ``out``."""
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()],
    )
    manifest = counts.unionByName(counts.agg(F.sum("row_count").alias("row_count")).select(F.lit("total").alias("table_name"), "row_count"))
    rows = manifest.collect()
    result = spark.createDataFrame([(r.table_name, int(r.row_count or 0)) for r in rows], "table_name string, row_count bigint")
    if out:
        result.coalesce(1).write.mode("overwrite").json(out)
    return result


def referential_integrity(tables: dict[str, DataFrame], relationships: Iterable[tuple[str, str, str, str]] = RELATIONSHIPS) -> DataFrame:
    """Per declared relationship: stored child rows whose non-NULL key has no parent row.

    Children are counted by key first, so a key that many of them share is one row in the join.
    """
    parts = []
    for child, ccol, parent, pcol in relationships:
        keys = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        children = tables[child].filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        orphans = children.join(keys, "_k", "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans")).select(
                F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("relationship"), "orphans"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text; everything else as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def dataset_export(
    spark: SparkSession, tables: dict[str, DataFrame], out: str, formats: Sequence[str] = ("csv", "parquet")
) -> DataFrame:
    """Write every table to ``out/<format>/<name>`` (gzipped CSV with header, nested as JSON; Parquet as is)."""
    rows = []
    for name, df in tables.items():
        for fmt in formats:
            path = f"{out}/{fmt}/{name}"
            if fmt == "csv":
                n = _write_counted(
                    _csv_ready(df), path, "csv", header="true", nullValue="", emptyValue='""',
                    timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", dateFormat="yyyy-MM-dd", timeZone="UTC",
                    escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", compression="gzip",
                )
            elif fmt == "parquet":
                n = _write_counted(df, path)
            else:
                raise ValueError(f"unknown export format {fmt}")
            rows.append((name, fmt, n))
    return spark.createDataFrame(rows, "table_name string, format string, row_count bigint")


def read_csv_export(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read a CSV export back into the declared schema (nested columns parsed from JSON)."""
    schema = SCHEMAS[name]
    flat = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.StructType)) else f.dataType) for f in schema.fields]
    )
    # Unquoted empty fields are NULL and quoted ones ("") are empty text, so the
    # null marker on read is a value that never occurs in a field.
    raw = (
        spark.read.schema(flat).option("header", "true").option("escape", '"').option("timeZone", "UTC")
        .option("multiLine", "true").option("nullValue", "\u0001").option("emptyValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{out}/csv/{name}")
    )
    return raw.select(
        *[
            F.from_json(F.col(f.name), f.dataType, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.StructType))
            else F.col(f.name)
            for f in schema.fields
        ]
    )


# Reference SQL (DuckDB, tables as views under their names).
REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc} -> {p}.{pc}' AS relationship, count(*) AS orphans FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in RELATIONSHIPS
)

TABLE_MANIFEST_SQL = (
    "WITH t AS ("
    + " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLES)
    + ") SELECT * FROM t UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM t"
)
