"""Dropping repeated events."""

import datetime as dt

from custlake.operators.facts import distinct_events
from custlake.sources.schemas import SCHEMAS

NOW = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_events_are_dealt_out_before_they_are_sorted(spark):
    rows = [(k % 3, "web", "C1", NOW, NOW, None, None) for k in range(7)] + [(None, "web", "C1", NOW, NOW, None, None)] * 2
    once = distinct_events(spark.createDataFrame(rows, SCHEMAS["customer_events"]))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")  # steps that run earlier stand further down
    ids = [r.event_id for r in once.collect()]
    assert len(ids) == 4 and set(ids) == {None, 0, 1, 2}
