"""Physical plans carry no Python evaluation and no Cartesian product; theta joins only against broadcast data."""

import pytest

from custlake.plans import jobs

PURE_JOBS = [
    "subscription_pricing", "subscription_summary", "latest_invoice", "open_balance", "recent_outage_geos",
    "profile_product_names", "account_signals", "churn_features", "rule_churn_score", "churn_propensity",
    "churn_top_reason", "stratified_split", "offer_eligibility", "score_distribution", "billing_periods",
    "past_due_balances", "first_bill_breakdown", "invoice_reconciliation", "degraded_accounts",
    "service_health", "outage_status", "customer_services", "offer_pool", "retention_offers",
    "promotion_value", "serviceable_plans", "customer_search", "profile_lookup", "invoice_history",
    "usage_series", "usage_summary", "cross_sell_targets", "owned_products", "at_risk_with_outage",
    "top_at_risk", "handoff_cross_sell", "area_outages", "account_detail", "measures_by_region",
    "measures_by_segment_status", "work_order_appointments", "customer_coverage", "related_counts",
    "named_segments", "customer_timeline", "signal_trend", "customer_state_at", "outage_impacts",
    "web_sessions", "message_routing", "account_brief", "referential_integrity",
]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan
    if name != "serviceable_plans":
        assert "BroadcastNestedLoopJoin" not in plan
