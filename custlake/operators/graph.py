"""Entity graph: typed vertices and edges projected from the tables, traversals and segments.

Each edge type is bound to the one table that holds both of its keys, so a
projection is a select (or an explode of a nested list) and a traversal is
one equi-join per hop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.time import AS_OF, as_date, parse_utc_minutes
from custlake.operators.facts import distinct_contacts

# Edge types: name, source type, destination type.
EDGE_TYPES = [
    ("located_in", "customer", "geography"),
    ("owns", "customer", "account"),
    ("has_subscription", "account", "subscription"),
    ("of_product", "subscription", "product"),
    ("on_plan", "subscription", "plan"),
    ("billed", "account", "invoice"),
    ("has_work_order", "account", "work_order"),
    ("has_appointment", "work_order", "appointment"),
    ("made_contact", "customer", "contact"),
    ("has_coverage", "geography", "coverage"),
    ("had_outage", "geography", "outage"),
    ("received_offer", "account", "offer"),
    ("of_promotion", "offer", "promotion"),
    ("reported", "customer", "outage_event"),
]


def _edge(df: DataFrame, name: str, src: str, dst: str) -> DataFrame:
    _, st, dt_ = next(e for e in EDGE_TYPES if e[0] == name)
    return df.select(
        F.lit(name).alias("edge_type"), F.lit(st).alias("src_type"), F.col(src).cast("string").alias("src_id"),
        F.lit(dt_).alias("dst_type"), F.col(dst).cast("string").alias("dst_id"),
    )


def edges(t: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct typed edge with both ends present; ends are not checked for existence."""
    wo_appts = t["fact_work_order"].select("work_order_id", F.explode("appointments.appointment_id").alias("appointment_id"))
    geo_cov = t["dim_geography"].select("geo_id", F.explode("coverage.coverage_id").alias("coverage_id"))
    reports = t["customer_events"].select("customer_id", F.col("outage.outage_event_id").alias("outage_event_id"))
    parts = [
        _edge(t["dim_customer"], "located_in", "customer_id", "geo_id"),
        _edge(t["dim_account"], "owns", "customer_id", "account_id"),
        _edge(t["fact_subscription"], "has_subscription", "account_id", "subscription_id"),
        _edge(t["fact_subscription"], "of_product", "subscription_id", "product_id"),
        _edge(t["fact_subscription"], "on_plan", "subscription_id", "plan_id"),
        _edge(t["fact_invoice"], "billed", "account_id", "invoice_id"),
        _edge(t["fact_work_order"], "has_work_order", "account_id", "work_order_id"),
        _edge(wo_appts, "has_appointment", "work_order_id", "appointment_id"),
        _edge(t["fact_contact"], "made_contact", "customer_id", "contact_id"),
        _edge(geo_cov, "has_coverage", "geo_id", "coverage_id"),
        _edge(t["fact_outage"], "had_outage", "geo_id", "outage_id"),
        _edge(t["fact_offer"], "received_offer", "account_id", "offer_id"),
        _edge(t["fact_offer"], "of_promotion", "offer_id", "promotion_id"),
        _edge(reports, "reported", "customer_id", "outage_event_id"),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .filter(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
        .dropDuplicates(["edge_type", "src_id", "dst_id"])
    )


def vertices(t: dict[str, DataFrame], edge_rows: DataFrame) -> DataFrame:
    """One row per distinct (type, id): every entity table's keys plus every edge end."""
    catalog = t["product_catalog"]
    own = [
        t["dim_customer"].select(F.lit("customer").alias("type"), F.col("customer_id").alias("id")),
        t["dim_account"].select(F.lit("account").alias("type"), F.col("account_id").alias("id")),
        t["dim_geography"].select(F.lit("geography").alias("type"), F.col("geo_id").alias("id")),
        t["fact_subscription"].select(F.lit("subscription").alias("type"), F.col("subscription_id").alias("id")),
        t["fact_invoice"].select(F.lit("invoice").alias("type"), F.col("invoice_id").alias("id")),
        t["fact_work_order"].select(F.lit("work_order").alias("type"), F.col("work_order_id").alias("id")),
        t["fact_contact"].select(F.lit("contact").alias("type"), F.col("contact_id").alias("id")),
        t["fact_outage"].select(F.lit("outage").alias("type"), F.col("outage_id").alias("id")),
        t["fact_offer"].select(F.lit("offer").alias("type"), F.col("offer_id").alias("id")),
        catalog.filter(F.col("kind").isin("product", "plan", "promotion")).select(
            F.col("kind").alias("type"), F.col("code").alias("id")
        ),
    ]
    ends = [
        edge_rows.select(F.col("src_type").alias("type"), F.col("src_id").alias("id")),
        edge_rows.select(F.col("dst_type").alias("type"), F.col("dst_id").alias("id")),
    ]
    return reduce(DataFrame.unionByName, own + ends).filter(F.col("id").isNotNull()).distinct()


def work_order_appointments(work_orders: DataFrame) -> DataFrame:
    """Account -> work order -> appointment, with window texts parsed as UTC (unparseable to NULL)."""
    return work_orders.select("account_id", "work_order_id", "type", F.inline("appointments")).select(
        "account_id", "work_order_id", "type", "appointment_id", "status", "technician",
        parse_utc_minutes("window_start").alias("window_start_ts"),
        parse_utc_minutes("window_end").alias("window_end_ts"),
    )


def customer_coverage(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Customer -> service area -> coverage element: technologies and speeds per customer.

    Geography is a bounded reference table (one row per service area) and is broadcast.
    """
    areas = geography.select("geo_id", "zip", F.inline("coverage"))
    return customers.filter(F.col("geo_id").isNotNull()).select("customer_id", "geo_id").join(
        areas, "geo_id"
    ).select("customer_id", "geo_id", "zip", "coverage_id", "technology", "max_down_mbps", "max_up_mbps")


def count_related(
    customers: DataFrame, accounts: DataFrame, contacts: DataFrame, outages: DataFrame, events: DataFrame
) -> DataFrame:
    """Per customer: related outage tickets, area outages, contacts and accounts, zero when none."""
    tickets = (
        events.filter(F.col("customer_id").isNotNull() & F.col("outage.outage_event_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("outage.outage_event_id").alias("outage_tickets"))
    )
    per_area = outages.groupBy("geo_id").agg(F.count(F.lit(1)).alias("area_outages"))
    contact_ct = (
        distinct_contacts(contacts).filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("contacts"))
    )
    account_ct = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    j = (
        customers.select("customer_id", "geo_id")
        .join(per_area, "geo_id", "left")
        .join(tickets, "customer_id", "left")
        .join(contact_ct, "customer_id", "left")
        .join(account_ct, "customer_id", "left")
    )
    return j.select(
        "customer_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("outage_tickets", "area_outages", "contacts", "accounts")],
    )


def named_segments(
    accounts: DataFrame,
    customers: DataFrame,
    geography: DataFrame,
    invoices: DataFrame,
    contacts: DataFrame,
    as_of: dt.date | str = AS_OF,
    new_days: int = 45,
) -> DataFrame:
    """Membership of accounts in the named segments: first_bill, new_customer, past_due, fiber_coverage, handoff."""
    asof = F.lit(as_date(as_of))
    acc = accounts.select("account_id", "customer_id", "open_date")
    first_bill = acc.join(invoices.filter(F.col("is_first_bill")).select("account_id"), "account_id", "left_semi")
    since = F.datediff(asof, F.col("open_date"))
    new = acc.filter(since.between(0, new_days))
    past_due = acc.join(
        invoices.filter(~F.col("paid") & (F.col("due_date") < asof)).select("account_id"), "account_id", "left_semi"
    )
    fiber_geos = geography.filter(F.exists("coverage", lambda x: x["technology"] == "Fiber")).select("geo_id")
    fiber_customers = customers.join(fiber_geos, "geo_id", "left_semi").select("customer_id")
    fiber = acc.join(fiber_customers, "customer_id", "left_semi")
    handoff = acc.join(
        contacts.filter(F.col("handoff_to_agent") & F.col("customer_id").isNotNull()).select("customer_id"),
        "customer_id",
        "left_semi",
    )
    parts = [("first_bill", first_bill), ("new_customer", new), ("past_due", past_due), ("fiber_coverage", fiber), ("handoff", handoff)]
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("segment"), "account_id", "customer_id") for name, df in parts],
    )


# Reference SQL (DuckDB, tables as views under their names).
CUSTOMER_COVERAGE_SQL = """
SELECT customer_id, geo_id, zip, cov.coverage_id AS coverage_id, cov.technology AS technology,
       cov.max_down_mbps AS max_down_mbps, cov.max_up_mbps AS max_up_mbps
FROM (SELECT c.customer_id, c.geo_id, g.zip, unnest(g.coverage) AS cov
      FROM dim_customer c JOIN dim_geography g USING (geo_id))
"""

WORK_ORDER_APPOINTMENTS_SQL = """
SELECT account_id, work_order_id, type, ap.appointment_id AS appointment_id, ap.status AS status,
       ap.technician AS technician,
       CAST(try_strptime(ap.window_start || ' +0000', '%Y-%m-%d %H:%M %z') AS TIMESTAMPTZ) AS window_start_ts,
       CAST(try_strptime(ap.window_end || ' +0000', '%Y-%m-%d %H:%M %z') AS TIMESTAMPTZ) AS window_end_ts
FROM (SELECT account_id, work_order_id, type, unnest(appointments) AS ap FROM fact_work_order)
"""

RELATED_COUNTS_SQL = """
SELECT c.customer_id,
  coalesce((SELECT count(DISTINCT e.outage.outage_event_id) FROM customer_events e WHERE e.customer_id = c.customer_id), 0) AS outage_tickets,
  coalesce((SELECT count(*) FROM fact_outage o WHERE o.geo_id = c.geo_id), 0) AS area_outages,
  coalesce((SELECT count(DISTINCT k.contact_id) FROM fact_contact k WHERE k.customer_id = c.customer_id), 0) AS contacts,
  coalesce((SELECT count(*) FROM dim_account a WHERE a.customer_id = c.customer_id), 0) AS accounts
FROM dim_customer c
"""

NAMED_SEGMENTS_SQL = """
SELECT 'first_bill' AS segment, account_id, customer_id FROM dim_account
WHERE account_id IN (SELECT account_id FROM fact_invoice WHERE is_first_bill)
UNION ALL
SELECT 'new_customer', account_id, customer_id FROM dim_account WHERE DATE '2026-06-30' - open_date BETWEEN 0 AND 45
UNION ALL
SELECT 'past_due', account_id, customer_id FROM dim_account
WHERE account_id IN (SELECT account_id FROM fact_invoice WHERE NOT paid AND due_date < DATE '2026-06-30')
UNION ALL
SELECT 'fiber_coverage', account_id, customer_id FROM dim_account
WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE geo_id IN (
  SELECT geo_id FROM dim_geography WHERE list_contains(list_transform(coverage, lambda x: x.technology), 'Fiber')))
UNION ALL
SELECT 'handoff', account_id, customer_id FROM dim_account
WHERE customer_id IN (SELECT customer_id FROM fact_contact WHERE handoff_to_agent)
"""


def traverse(edge_rows: DataFrame, path: list[str], start: DataFrame | None = None) -> DataFrame:
    """Follow a list of named edge types, one equi-join per hop.

    Each hop joins the previous hop's destination to the next edge type's
    source.  The result has one column per entity on the path, named after
    the entity types (``account``, ``work_order``, ...; repeated types get a
    position suffix).  ``start`` optionally restricts the first entities (a
    one-column DataFrame of ids).
    """
    if not path:
        raise ValueError("empty path")
    types = {name: (src, dst) for name, src, dst in EDGE_TYPES}
    names: list[str] = []

    def col_name(entity: str) -> str:
        name = entity if entity not in names else f"{entity}_{len(names)}"
        names.append(name)
        return name

    src, dst = types[path[0]]
    first = edge_rows.filter(F.col("edge_type") == path[0])
    a, b = col_name(src), col_name(dst)
    result = first.select(F.col("src_id").alias(a), F.col("dst_id").alias(b))
    if start is not None:
        result = result.join(start.select(F.col(start.columns[0]).alias(a)), a, "left_semi")
    last, at = b, dst
    for hop in path[1:]:
        src, dst = types[hop]
        if src != at:
            raise ValueError(f"edge {hop} starts at {src}, not at {at}")
        nxt = col_name(dst)
        step = edge_rows.filter(F.col("edge_type") == hop).select(F.col("src_id").alias(last), F.col("dst_id").alias(nxt))
        result = result.join(step, last)
        last, at = nxt, dst
    return result.select(*names)

ENTITY_GRAPH_SQL = """
SELECT DISTINCT edge_type, src_type, src_id, dst_type, dst_id FROM (
  SELECT 'located_in' AS edge_type, 'customer' AS src_type, customer_id AS src_id, 'geography' AS dst_type, geo_id AS dst_id FROM dim_customer
  UNION ALL SELECT 'owns', 'customer', customer_id, 'account', account_id FROM dim_account
  UNION ALL SELECT 'has_subscription', 'account', account_id, 'subscription', subscription_id FROM fact_subscription
  UNION ALL SELECT 'of_product', 'subscription', subscription_id, 'product', product_id FROM fact_subscription
  UNION ALL SELECT 'on_plan', 'subscription', subscription_id, 'plan', plan_id FROM fact_subscription
  UNION ALL SELECT 'billed', 'account', account_id, 'invoice', invoice_id FROM fact_invoice
  UNION ALL SELECT 'has_work_order', 'account', account_id, 'work_order', work_order_id FROM fact_work_order
  UNION ALL SELECT 'has_appointment', 'work_order', work_order_id, 'appointment', unnest(appointments).appointment_id FROM fact_work_order
  UNION ALL SELECT 'made_contact', 'customer', customer_id, 'contact', contact_id FROM fact_contact
  UNION ALL SELECT 'has_coverage', 'geography', geo_id, 'coverage', unnest(coverage).coverage_id FROM dim_geography
  UNION ALL SELECT 'had_outage', 'geography', geo_id, 'outage', outage_id FROM fact_outage
  UNION ALL SELECT 'received_offer', 'account', account_id, 'offer', offer_id FROM fact_offer
  UNION ALL SELECT 'of_promotion', 'offer', offer_id, 'promotion', promotion_id FROM fact_offer
  UNION ALL SELECT 'reported', 'customer', customer_id, 'outage_event', outage.outage_event_id FROM customer_events)
WHERE src_id IS NOT NULL AND dst_id IS NOT NULL
"""


# The relationship questions asked most: each follows edge types from a start entity to an end entity.
NAMED_PATHS = {
    "customer_coverage": ["located_in", "has_coverage"],
    "account_product": ["has_subscription", "of_product"],
    "account_plan": ["has_subscription", "on_plan"],
    "account_appointment": ["has_work_order", "has_appointment"],
    "account_invoice": ["billed"],
    "customer_contact": ["made_contact"],
    "customer_outage_event": ["reported"],
}


def connect_by_paths(edge_rows: DataFrame, paths: dict[str, list[str]] = NAMED_PATHS) -> DataFrame:
    """Which entities each path connects, and by how many different chains of edges (``routes``).

    Chains that meet at an entity are counted together before the next hop, so
    a hop never carries more rows than there are connected pairs.
    """
    hop = lambda kind: edge_rows.where(F.col("edge_type") == kind)

    def follow(name: str, kinds: list[str]) -> DataFrame:
        reached = hop(kinds[0]).select(F.col("src_id").alias("start_id"), F.col("dst_id").alias("end_id"), F.lit(1).cast("long").alias("routes"))
        for kind in kinds[1:]:
            step = hop(kind).select(F.col("src_id").alias("end_id"), F.col("dst_id").alias("_next"))
            reached = reached.join(step, "end_id").groupBy("start_id", F.col("_next").alias("end_id")).agg(F.sum("routes").alias("routes"))
        return reached.select(F.lit(name).alias("path"), "start_id", "end_id", "routes")

    return reduce(DataFrame.unionByName, [follow(name, kinds) for name, kinds in paths.items()])
