"""Physical plans stay JVM-side and avoid all-pairs joins."""

import re

import pytest

from support import data_dir
from vaultforge.plans import jobs

JOBS = [
    "hash_key", "link_hash_key", "hash_diff", "deletion_events", "date_spine", "key_date_grid", "asof_lookup",
    "latest_snapshot", "deletion_status", "dim_customer", "dim_product", "fact_orders", "fact_order_status_timeline",
    "rpt_revenue_by_tier_and_category", "rpt_order_status_durations", "rpt_customer_tier_history",
    "rpt_revenue_active_only", "check_unique", "check_references", "check_not_null", "check_domains",
    "dim_customer_history", "customer_as_of", "revenue_by_tier_at_order_time", "daily_order_status_counts",
    "status_transition_counts", "customer_lifetime_value", "product_price_history", "top_products_by_category",
    "order_reassignments", "stale_open_orders", "approx_buyers_by_category_month",
    "approx_status_duration_percentiles", "tier_movement_by_month", "daily_revenue_rolling",
    "sat_customer_details_latest", "event_type_history_latest", "snapshot_diff", "dim_product_history",
    "order_lifecycle_summary",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), "window without a partition key"
