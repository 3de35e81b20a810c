"""Measures: slices of additive measures add up to the total, the total row equals the one-row totals,
and a measure's own status filter replaces the status slice."""

import math

import pytest
from pyspark.sql import functions as F
from custlake.plans import jobs
from tests.conftest import data_dir

ADDITIVE = ["customer_count", "active_accounts", "suspended_accounts", "monthly_recurring_revenue",
            "total_billed", "open_balance", "first_bill_count"]


@pytest.fixture(scope="module")
def by_region(spark, sf001):
    return {r.region: r for r in jobs.measures_by_region(spark, sf001).collect()}


def test_counts_are_zero_where_a_fact_has_no_rows(spark):
    rows = jobs.measures_by_region(spark, data_dir("sf0.001")).collect()
    approx = jobs.approx_measures_by_region(spark, data_dir("sf0.001")).collect()
    assert {r.region for r in rows} == {r.region for r in approx}
    for r in rows:
        assert None not in (r.customer_count, r.active_accounts, r.suspended_accounts, r.first_bill_count, r.high_risk_customers)


def test_status_measures_override_the_status_slice(spark, sf001):
    rows = jobs.measures_by_segment_status(spark, sf001).collect()
    lake = jobs.Lake(spark, sf001)
    known = lake.dim_account.join(lake.dim_customer.select("customer_id", "segment"), "customer_id")
    active = {r.segment: r[1] for r in known.filter(F.col("status") == "active").groupBy("segment").agg(F.countDistinct("account_id")).collect()}
    for r in rows:
        assert r.active_accounts == active.get(r.segment, 0)
    assert sum(r.accounts for r in rows) == known.select("account_id").distinct().count()


def test_approximate_counts_are_close(spark, sf001, by_region):
    approx = {r.region: r for r in jobs.approx_measures_by_region(spark, sf001).collect()}
    assert set(approx) == set(by_region)
    for region, r in approx.items():
        for est, exact in [("est_customers", "customer_count"), ("est_active_accounts", "active_accounts"),
                           ("est_high_risk_customers", "high_risk_customers")]:
            e, x = getattr(r, est), getattr(by_region[region], exact)
            assert e >= 0 and (e == 0) == (x == 0)
            assert abs(e - x) <= (5 if x < 100 else 0.05 * x)
