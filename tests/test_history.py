"""Customer state by the time of each contact, on small made-up events."""

import datetime as dt

from custlake.operators.history import customer_state_history
from custlake.sources.schemas import SCHEMAS

UTC = dt.timezone.utc
at = lambda day, hour: dt.datetime(2026, 6, day, hour, tzinfo=UTC)


def outage(event_id, customer, time, ticket, status, arrived=None):
    payload = {"outage_event_id": ticket, "status": status, "severity": "Major", "affected_service": "TV"}
    return {"event_id": event_id, "event_type": "outage", "customer_id": customer, "event_time": time, "ingest_time": arrived or time, "web": None, "outage": payload}


def view(event_id, customer, time, page):
    return {"event_id": event_id, "event_type": "web", "customer_id": customer, "event_time": time, "ingest_time": time, "web": {"page": page, "device_type": "phone"}, "outage": None}


def test_state_never_looks_ahead(spark):
    events = [
        outage(1, "a", at(1, 8), "t1", "Detected"), outage(2, "a", at(1, 9), "t2", "Detected"), outage(3, "a", at(3, 9), "t1", "Resolved", at(9, 9)),
        outage(3, "a", at(3, 9), "t1", "Resolved", at(9, 9)), outage(4, "a", at(3, 9), "t2", "Investigating"), outage(5, "a", at(5, 9), "t2", "Resolved"),
        outage(6, "a", at(1, 7), None, "Detected"), view(7, "a", at(2, 8), "/help"), view(8, "a", at(2, 8), "/bill"), view(9, "a", at(4, 8), None), view(10, "b", at(1, 1), "/b"),
    ]
    asked = [("early", "a", at(1, 7)), ("same", "a", at(1, 8)), ("day2", "a", at(2, 8)), ("day3", "a", at(3, 9)), ("late", "a", at(20, 0)), ("none", "c", at(3, 0))]
    frame = spark.createDataFrame(events, SCHEMAS["customer_events"])
    moments = spark.createDataFrame(asked, "contact_id string, customer_id string, contact_ts timestamp")
    found = {r.contact_id: (r.open_tickets, r.outage_event_id, r.outage_status, r.page) for r in customer_state_history(moments, frame).collect()}
    assert found == {
        "early": (0, None, None, None), "same": (1, "t1", "Detected", None), "day2": (2, "t2", "Detected", "/bill"),
        "day3": (1, "t1", "Resolved", "/bill"), "late": (0, "t2", "Resolved", "/bill"), "none": (0, None, None, None),
    }
