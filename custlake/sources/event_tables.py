"""Typed event tables loaded from the customer event feed.

Both targets are replaced on every load, and repeated deliveries are kept
once by event id, so running the load twice leaves the same rows as once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.operators.facts import distinct_events


def outage_event_rows(events: DataFrame) -> DataFrame:
    return distinct_events(events.filter(F.col("event_type") == "outage")).select(
        "event_id", "customer_id", "event_time", "ingest_time", "outage.*"
    )


def page_view_rows(events: DataFrame) -> DataFrame:
    return distinct_events(events.filter(F.col("event_type") == "web")).select(
        "event_id", "customer_id", "event_time", "ingest_time", "web.*"
    )


def load_event_tables(spark: SparkSession, events: DataFrame, outage_path: str, web_path: str) -> DataFrame:
    """Replace the outage event table and the page view table; return the outage table as written."""
    outage_event_rows(events).write.mode("overwrite").parquet(outage_path)
    page_view_rows(events).write.mode("overwrite").parquet(web_path)
    return spark.read.parquet(outage_path)


# Reference SQL (DuckDB, tables as views under their names).
OUTAGE_EVENT_TABLE_SQL = """
SELECT DISTINCT ON (event_id) event_id, customer_id, event_time, ingest_time,
       outage.outage_event_id AS outage_event_id, outage.geo_id AS geo_id, outage.outage_type AS outage_type,
       outage.severity AS severity, outage.status AS status, outage.affected_service AS affected_service,
       outage.duration_minutes AS duration_minutes, outage.restored_time AS restored_time,
       outage.reported_by_customer AS reported_by_customer
FROM customer_events WHERE event_type = 'outage'
"""
