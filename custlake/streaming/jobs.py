"""Streaming jobs over the customer event feed and the contact table.

Each job reads its source as a stream, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` with exactly-once appends, so a
stop and restart on the same checkpoint neither loses nor repeats rows.
``run`` drives a job with an ``availableNow`` trigger (process what has
landed, then stop); a long-running deployment uses a processing-time trigger
with the same query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlake.operators.events import merged_tickets, page_views, sessionize, ticket_parts
from custlake.functions.time import utc_date
from custlake.operators.routing import route
from custlake.sources.files import exists
from custlake.sources.schemas import SCHEMAS
from custlake.streaming.sinks import append_new, key_bucket, write_batch

EVENT_COLUMNS = [f.name for f in SCHEMAS["customer_events"].fields]
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
SESSION_SCHEMA = (
    "customer_id string, session_start timestamp, session_end timestamp, duration_seconds double, "
    "entry_page string, exit_page string, device_type string, page_views bigint, authenticated boolean, "
    "converted boolean"
)


def run(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, fn, checkpoint: str, name: str, trigger_once: bool = True) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------------ event ingest

def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_time"))


def ingest_events(feed: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append each distinct event id of the feed to ``sink`` exactly once; late events are kept."""

    def batch(df: DataFrame, batch_id: int) -> None:
        append_new(_with_date(df), sink, "event_id", "event_date")

    return _start(feed, batch, checkpoint, "ingest_events", trigger_once)


def read_events(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*EVENT_COLUMNS)


# ------------------------------------------------------------------ windowed counts

def hourly_counts(events: DataFrame) -> DataFrame:
    """Per UTC hour and event type: distinct events and distinct known customers."""
    return events.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("customer_id").alias("customers")
    )


def windowed_event_counts(feed: DataFrame, counts: str, checkpoint: str, lateness: str = "4 days", trigger_once: bool = True) -> StreamingQuery:
    """Add each batch's new events to the hourly counts in ``counts``.

    The stream remembers the ids of events for as long as ``lateness``, the time
    within which the feed delivers and repeats an event, and lets each through once.
    A batch writes one row per hour, event type and customer that it has events of,
    and reads nothing that earlier batches have written.
    """
    once = feed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        hour = F.window("event_time", "1 hour").start.alias("window_start")
        write_batch(df.groupBy(hour, "event_type", "customer_id").agg(F.count("*").alias("events")), counts, batch_id)

    return _start(once, batch, checkpoint, "windowed_event_counts", trigger_once)


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Events and distinct customers per hour and event type, from the counts of all batches."""
    rows = spark.read.schema("window_start timestamp, event_type string, customer_id string, events bigint").parquet(counts)
    by_customer = rows.groupBy("window_start", "event_type", "customer_id").agg(F.sum("events").alias("events"))
    return by_customer.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"), F.count("customer_id").alias("customers")
    )


# ------------------------------------------------------------------ ticket state

def outage_ticket_state(feed: DataFrame, tickets: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Add what each batch tells of outage tickets to ``tickets``.

    A batch writes one compact row per ticket that it has updates of.  Such rows are
    merged by ticket when the table is read: by the times of the updates, so a late
    older update never overwrites a newer status, and by their ids, so repeats and
    replayed batches change nothing.  A batch's work does not grow with the table.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        updates = df.filter(F.col("event_type") == "outage").select("event_id", "customer_id", "event_time", "outage.*")
        write_batch(ticket_parts(updates), tickets, batch_id)

    return _start(feed, batch, checkpoint, "outage_ticket_state", trigger_once)


def read_tickets(spark: SparkSession, tickets: str) -> DataFrame:
    """The current state of every outage ticket."""
    return merged_tickets(spark.read.parquet(tickets).drop("batch_id"))


# ------------------------------------------------------------------ web sessions

def session_stream(
    feed: DataFrame, gap_seconds: int = 1800, lateness: str = "4 days"
) -> DataFrame:
    """Closed web sessions of a feed stream (append mode).

    Repeated deliveries are dropped within the watermark; the lateness bound
    must cover the latest arrival of the feed (three days for this feed) so
    no view is dropped.  Spark's session window joins views less than the
    gap apart, so a view exactly one gap after the previous starts a new
    session (the window gap is one microsecond under the inactivity gap).
    """
    views = (
        feed.withWatermark("event_time", lateness)
        .filter((F.col("event_type") == "web") & F.col("customer_id").isNotNull())
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    key = F.struct("event_time", "event_id")
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    sessions = views.groupBy("customer_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.min_by(F.struct(F.col("web.page").alias("page"), F.col("web.device_type").alias("device_type")), key).alias("_first"),
        F.max_by(F.col("web.page"), key).alias("exit_page"),
        F.count(F.lit(1)).alias("page_views"),
        F.bool_or(F.coalesce(F.col("web.authenticated"), F.lit(False))).alias("authenticated"),
        F.bool_or(F.coalesce(F.col("web.action") == "purchase", F.lit(False))).alias("_buy"),
    )
    return sessions.select(
        "customer_id", "session_start", "session_end",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)).alias("duration_seconds"),
        F.col("_first.page").alias("entry_page"), "exit_page", F.col("_first.device_type").alias("device_type"),
        F.col("page_views").cast("long").alias("page_views"), "authenticated",
        (F.col("authenticated") & F.col("_buy")).alias("converted"),
    )


def web_sessions(feed: DataFrame, table: str, checkpoint: str, gap_seconds: int = 1800, lateness: str = "4 days", trigger_once: bool = True) -> StreamingQuery:
    """Append each closed session to ``table`` once; a replayed batch replaces its own output."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    # Views are merged where they lie before they go to their customer's task, which one busy customer could overfill.
    conf, before = feed.sparkSession.conf, feed.sparkSession.conf.get(MERGE_FIRST)
    conf.set(MERGE_FIRST, "true")
    try:
        return _start(session_stream(feed, gap_seconds, lateness), batch, checkpoint, "web_sessions", trigger_once)
    finally:
        conf.set(MERGE_FIRST, before)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All closed sessions; none before the first batch."""
    return spark.read.schema(SESSION_SCHEMA).parquet(table).drop("batch_id") if exists(spark, table) else spark.createDataFrame([], SESSION_SCHEMA)


def open_sessions(feed: DataFrame, closed: DataFrame, since: int = 0, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of the views that come after each customer's last closed session.

    All sessions that began before ``since`` (microseconds) are closed, so older
    views and closed sessions that ended by then are not read.
    """
    start = F.timestamp_micros(F.lit(since))
    last = closed.where(F.col("session_end") >= start).groupBy("customer_id").agg(F.max("session_end").alias("last_end"))
    views = page_views(feed.where(F.col("event_time") >= start)).join(last, "customer_id", "left")
    return sessionize(views.where("last_end is null or event_time > last_end").drop("last_end"), gap_seconds)


def closed_until(spark: SparkSession, table: str) -> int:
    """The latest time noted in ``table`` before which every session has been closed; 0 if there is none."""
    return spark.read.schema("until bigint").parquet(table).agg(F.max("until")).first()[0] or 0 if exists(spark, table) else 0


def note_closed_until(query: StreamingQuery, still_open: DataFrame, table: str) -> None:
    """Note in ``table`` up to when sessions are closed after a run of ``web_sessions``.

    Views older than the watermark come no more, so this is the watermark or, if
    earlier, the start of the first session that is still open.  A run without a
    new batch tells nothing and notes nothing.
    """
    times = [p["eventTime"].get("watermark") for p in query.recentProgress]
    watermark = max((int(dt.datetime.fromisoformat(t).timestamp()) * 1_000_000 for t in times if t), default=0)
    if watermark > 0:
        until = F.least(F.lit(watermark), F.min(F.unix_micros("session_start"))).alias("until")
        still_open.agg(until).write.mode("append").parquet(table)


# ------------------------------------------------------------------ message routing

def routed_messages(contacts: DataFrame, signals: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Route each distinct contact once as it arrives; profiles are a static table joined per batch."""

    def batch(df: DataFrame, batch_id: int) -> None:
        msgs = df.dropDuplicates(["contact_id"]).select("contact_id", "customer_id", "message")
        routed = route(msgs, signals).withColumn("bucket", key_bucket("contact_id", 16))
        append_new(routed, table, "contact_id", "bucket")

    return _start(contacts, batch, checkpoint, "message_routing", trigger_once)


# Reference SQL (DuckDB, tables as views under their names) for the final state of each stream.
EVENT_INGEST_SQL = "SELECT DISTINCT ON (event_id) * FROM customer_events"

HOURLY_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, event_type,
       count(DISTINCT event_id) AS events, count(DISTINCT customer_id) AS customers
FROM customer_events GROUP BY ALL
"""

TICKET_STATE_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) event_id, customer_id, event_time, outage.* FROM customer_events
           WHERE event_type = 'outage'),
r AS (SELECT *, CASE status WHEN 'Detected' THEN 0 WHEN 'Investigating' THEN 1 WHEN 'Restoring' THEN 2
                            WHEN 'Resolved' THEN 3 ELSE -1 END AS rk FROM u)
SELECT outage_event_id, first(customer_id ORDER BY event_id) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       first(geo_id ORDER BY event_id) FILTER (WHERE geo_id IS NOT NULL) AS geo_id,
       arg_max_null(status, (event_time, rk, event_id)) AS status, min(event_time) AS first_seen, max(event_time) AS last_update,
       count(DISTINCT event_id) AS updates, arg_max_null(status, (event_time, rk, event_id)) = 'Resolved' AS resolved,
       arg_max_null(duration_minutes, (event_time, event_id)) FILTER (WHERE status = 'Resolved') AS duration_minutes,
       arg_max_null(restored_time, (event_time, event_id)) FILTER (WHERE status = 'Resolved') AS restored_time
FROM r GROUP BY outage_event_id
"""
