"""Customers' state at many moments: what was known of each customer when something happened.

Training data must not look ahead, so each row gets the state by its own time.  All
rows are answered in one pass: events and questions are lined up by customer and
day, and the state at the beginning of a day comes from one small row for each
earlier day.  So no task holds all events of a busy customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.functions.time import utc_date
from custlake.operators.events import outage_updates, status_rank
from custlake.operators.facts import distinct_events

STATE = ["outage", "view", "opened"]


def _outage_changes(events: DataFrame) -> DataFrame:
    """Each outage update with its details, and by how much it changes the number of open tickets."""
    updates = outage_updates(events.where("customer_id is not null and outage.outage_event_id is not null and outage.status is not null"))
    rank = status_rank(F.col("status"))
    ticket = Window.partitionBy("customer_id", "outage_event_id").orderBy("event_time", rank, "event_id")
    is_open = (F.col("status") != "Resolved").cast("int")
    details = F.struct("event_time", rank.alias("rank"), "event_id", "outage_event_id", "status", "severity", "affected_service")
    return updates.select(
        "customer_id", "event_time", details.alias("outage"), F.lit(None).alias("view"),
        (is_open - F.coalesce(F.lag(is_open).over(ticket), F.lit(0))).alias("opened"),
    )


def _view_changes(events: DataFrame) -> DataFrame:
    views = distinct_events(events.where("event_type = 'web' and customer_id is not null and web.page is not null"))
    details = F.struct("event_time", "event_id", F.col("web.page").alias("page"), F.col("web.device_type").alias("device_type"))
    return views.select("customer_id", "event_time", F.lit(None).alias("outage"), details.alias("view"), F.lit(0).alias("opened"))


def _latest(window: Window | None = None) -> list[Column]:
    """The state after all rows of a window or group: the latest outage update, the latest view and the open tickets."""
    columns = [F.max("outage"), F.max("view"), F.sum("opened")]
    return [(c.over(window) if window is not None else c) for c in columns]


def customer_state_history(moments: DataFrame, events: DataFrame) -> DataFrame:
    """The outage and web state of a customer at each of ``moments`` (contact_id, customer_id, contact_ts).

    Events up to and including the moment count, whenever they arrived.  Of the
    latest outage update there are its ticket, status, severity, service and time; of
    the latest page view page, device and time; they are NULL where there was none.
    ``open_tickets`` counts the tickets whose latest update by then isn't 'Resolved'.
    Updates on the same time follow the order of their statuses, then of their ids.
    """
    changes = _outage_changes(events).unionByName(_view_changes(events)).withColumn("contact_id", F.lit(None).cast("string"))
    asked = moments.select("contact_id", "customer_id", F.col("contact_ts").alias("event_time"))
    rows = changes.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_date("event_time"))

    outage, view, opened = _latest()
    days = rows.groupBy("customer_id", "day").agg(outage.alias("outage"), view.alias("view"), opened.alias("opened"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("customer_id", "day", *(c.alias(f"earlier_{n}") for n, c in zip(STATE, _latest(earlier))))

    # Rows of the same time are one step of a range, so events count for questions at their own time.
    so_far = Window.partitionBy("customer_id", "day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.select("contact_id", "customer_id", "day", F.col("event_time").alias("contact_ts"), *(c.alias(n) for n, c in zip(STATE, _latest(so_far))))
    known = own.where("contact_id is not null").join(before, ["customer_id", "day"])
    latest = known.withColumns({n: F.coalesce(n, f"earlier_{n}") for n in ("outage", "view")})
    open_tickets = F.coalesce("opened", F.lit(0)) + F.coalesce("earlier_opened", F.lit(0))
    return latest.select(
        "contact_id", "customer_id", "contact_ts", open_tickets.cast("long").alias("open_tickets"),
        F.col("outage.outage_event_id").alias("outage_event_id"), F.col("outage.status").alias("outage_status"),
        F.col("outage.severity").alias("severity"), F.col("outage.affected_service").alias("affected_service"),
        F.col("outage.event_time").alias("outage_time"), F.col("view.page").alias("page"),
        F.col("view.device_type").alias("device_type"), F.col("view.event_time").alias("view_time"),
    )


# Reference SQL (DuckDB, tables as views under their names).
CUSTOMER_STATE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT contact_id, customer_id, contact_ts FROM fact_contact WHERE customer_id IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) * FROM customer_events WHERE customer_id IS NOT NULL),
o AS (SELECT event_id, customer_id, event_time, outage.outage_event_id AS ticket, outage.status AS status, outage.severity AS severity,
             outage.affected_service AS affected_service,
             CASE outage.status WHEN 'Detected' THEN 0 WHEN 'Investigating' THEN 1 WHEN 'Restoring' THEN 2 WHEN 'Resolved' THEN 3 ELSE -1 END AS rk
      FROM e WHERE event_type = 'outage' AND outage.outage_event_id IS NOT NULL AND outage.status IS NOT NULL),
t AS (SELECT contact_id, ticket, arg_max(o, (event_time, rk, event_id)) AS o
      FROM c JOIN o ON o.customer_id = c.customer_id AND event_time <= contact_ts GROUP BY ALL),
s AS (SELECT contact_id, count(*) FILTER (WHERE o.status <> 'Resolved') AS open_tickets, arg_max(o, (o.event_time, o.rk, o.event_id)) AS o
      FROM t GROUP BY contact_id),
v AS (SELECT contact_id, arg_max({'page': web.page, 'device_type': web.device_type, 'event_time': event_time}, (event_time, event_id)) AS v
      FROM c JOIN e ON e.customer_id = c.customer_id AND event_time <= contact_ts WHERE event_type = 'web' AND web.page IS NOT NULL GROUP BY contact_id)
SELECT contact_id, customer_id, contact_ts, coalesce(open_tickets, 0) AS open_tickets, o.ticket AS outage_event_id, o.status AS outage_status,
       o.severity AS severity, o.affected_service AS affected_service, o.event_time AS outage_time,
       v.page AS page, v.device_type AS device_type, v.event_time AS view_time
FROM c LEFT JOIN s USING (contact_id) LEFT JOIN v USING (contact_id)
"""
