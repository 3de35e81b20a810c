"""Results do not depend on the session time zone: instants, cut-offs and UTC days stay the same."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.plans import jobs

QUERIES = ["signal_trend", "session_funnel", "outage_status", "work_order_appointments", "recent_outage_geos",
           "customer_state_at", "web_sessions", "outage_impacts", "invoice_aging"]


def snapshot(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot(getattr(jobs, name)(spark, sf001)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
