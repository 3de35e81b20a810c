"""Declared schemas of the twelve landing tables.

Tables are always read with these types, never inferred, so a landing file
with a drifted column fails loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COVERAGE = _struct(("coverage_id", S), ("technology", S), ("max_down_mbps", L), ("max_up_mbps", L))
INVOICE_LINE = _struct(("invoice_line_id", S), ("description", S), ("category", S), ("amount", D))
APPOINTMENT = _struct(
    ("appointment_id", S), ("window_start", S), ("window_end", S), ("status", S), ("technician", S)
)
SURVEY = _struct(("csat", L), ("nps", L), ("comment", S), ("feedback_date", DATE))
WEB = _struct(
    ("device_type", S), ("browser", S), ("os", S), ("page", S), ("referrer", S),
    ("authenticated", B), ("action", S),
)
OUTAGE = _struct(
    ("outage_event_id", S), ("geo_id", S), ("outage_type", S), ("severity", S), ("status", S),
    ("affected_service", S), ("duration_minutes", D), ("restored_time", TS),
    ("reported_by_customer", B),
)

SCHEMAS: dict[str, T.StructType] = {
    "dim_geography": _struct(
        ("geo_id", S), ("zip", S), ("city", S), ("state", S), ("region", S),
        ("latitude", D), ("longitude", D), ("urban_flag", B), ("coverage", T.ArrayType(COVERAGE)),
    ),
    "product_catalog": _struct(
        ("code", S), ("kind", S), ("product_id", S), ("name", S), ("category", S), ("price", D),
        ("speed_mbps", D), ("data_gb", D), ("promo_type", S), ("discount_pct", D),
        ("discount_amount", D), ("terms", S),
    ),
    "fact_outage": _struct(
        ("outage_id", S), ("geo_id", S), ("start_time", TS), ("severity", S),
        ("duration_hours", D), ("root_cause", S),
    ),
    "dim_customer": _struct(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("date_of_birth", DATE), ("segment", S), ("geo_id", S), ("tenure_months", L),
        ("contact_pref", S), ("marketing_opt_in", B),
    ),
    "dim_account": _struct(
        ("account_id", S), ("customer_id", S), ("status", S), ("open_date", DATE), ("autopay", B),
        ("paperless_billing", B), ("credit_class", S), ("close_date", DATE), ("churn_label", L),
    ),
    "fact_subscription": _struct(
        ("subscription_id", S), ("account_id", S), ("product_id", S), ("plan_id", S),
        ("device_id", S), ("start_date", DATE), ("end_date", DATE),
    ),
    "fact_invoice": _struct(
        ("invoice_id", S), ("account_id", S), ("period_start", DATE), ("period_end", DATE),
        ("due_date", DATE), ("amount", D), ("paid", B), ("paid_date", DATE),
        ("is_first_bill", B), ("lines", T.ArrayType(INVOICE_LINE)),
    ),
    "fact_account_daily": _struct(
        ("account_id", S), ("usage_date", DATE), ("gb_used", D), ("minutes_used", L),
        ("latency_ms", D), ("packet_loss_pct", D), ("uptime_pct", D),
    ),
    "fact_work_order": _struct(
        ("work_order_id", S), ("account_id", S), ("type", S), ("opened_date", DATE),
        ("closed_date", DATE), ("status", S), ("priority", S), ("resolution", S),
        ("appointments", T.ArrayType(APPOINTMENT)),
    ),
    "fact_contact": _struct(
        ("contact_id", S), ("customer_id", S), ("channel", S), ("reason", S), ("contact_ts", TS),
        ("handoff_to_agent", B), ("duration_min", L), ("message", S), ("survey", SURVEY),
    ),
    "fact_offer": _struct(
        ("offer_id", S), ("account_id", S), ("promotion_id", S), ("presented_date", DATE),
        ("status", S), ("channel", S),
    ),
    "customer_events": _struct(
        ("event_id", L), ("event_type", S), ("customer_id", S), ("event_time", TS),
        ("ingest_time", TS), ("web", WEB), ("outage", OUTAGE),
    ),
}

# The landing tables in load order: reference data first, then facts.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
