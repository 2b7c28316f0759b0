"""Physical plans of the batch jobs: no cartesian products or nested-loop
joins, no row-at-a-time Python, and a single-partition window only over
tables bounded by construction (months, value ranges, hash buckets)."""

from __future__ import annotations

import os

import pytest

from basketlake import jobs
from basketlake.operators.rules import FAILED
from basketlake.plans import silver as S
from support import data_dir

# Jobs whose result is computed by the plan returned (not read back from a
# published table) and that run without a model fit or a stream.
PLAN_JOBS = [
    "quarantine_orders", "enrich_website_events", "revenue_by_day", "revenue_by_country_month",
    "revenue_by_loyalty_tier", "average_order_value_by_month", "average_order_value_by_country",
    "repeat_purchase_rate_by_month", "repeat_purchase_rate_by_tier", "customer_lifetime_value",
    "revenue_cube_country_category", "revenue_pivot_country_category", "top_products_by_category_month",
    "top_customers_by_country", "revenue_moving_average_7d", "revenue_yoy_by_category", "customer_rfm_scores",
    "cohort_retention_monthly", "time_between_orders", "days_to_first_order", "customer_churn_flags",
    "product_pairs_same_day", "new_customers_by_month", "marketing_roi_by_campaign", "marketing_roi_by_channel",
    "daily_active_visitors", "page_views_hourly", "top_pages_daily", "utm_campaign_visits", "conversion_rate_daily",
    "conversion_rate_monthly_orders", "conversion_funnel_daily", "cart_abandonment", "session_metrics_daily",
    "last_visit_before_order", "product_views_vs_orders", "table_row_counts", "quality_report_orders",
    "quality_report_customers", "orphan_references", "profile_columns", "product_price_history",
    "order_price_mismatch", "approx_daily_visitors", "approx_order_value_quantiles", "approx_top_pages",
    "sample_customers_stratified", "sql_analytics",
]

# Single-partition windows allowed: over calendar months, over the value
# ranges of count_below, over hash buckets of a dense index.
BOUNDED_GLOBAL_WINDOWS = {"new_customers_by_month", "customer_rfm_scores"}


@pytest.fixture(scope="module")
def root():
    path = data_dir("sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_cartesian_product_or_row_python(spark, root, name):
    plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    for banned in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
        assert banned not in plan, f"{name} plans {banned}"
    if name not in BOUNDED_GLOBAL_WINDOWS:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                above = " ".join(lines[max(0, i - 3):i])
                assert "Window [" not in above, f"{name} sorts a window in one partition"


def test_events_are_read_once_to_be_checked(spark, scratch):
    rows = [("E000001", "C000001", "/cart", "2025-03-01 10:00:00"), ("E000002", None, "/cart", "2025-03-01 10:00:00"),
            ("E000003", "C000009", "/", "2025-03-01 11:00:00"), ("E000004", "C000001", "/", "2024-12-31 11:00:00")]
    events = spark.createDataFrame(rows, "event_id string, customer_id string, page string, event_time string").selectExpr(
        "event_id", "customer_id", "page", "cast(event_time as timestamp) event_time", "1 batch_id", "timestamp'2025-03-02' loaded_at")
    events.write.parquet(f"{scratch}/events")
    customers = spark.createDataFrame([("C000001", "Belgium", "Gold")], "customer_id string, country string, loyalty_tier string").selectExpr(
        "*", "date'2025-01-01' registration_date")
    checked = S.checked_events(spark.read.parquet(f"{scratch}/events"), customers)
    assert {r.event_id: (r.country, r[FAILED]) for r in checked.collect()} == {
        "E000001": ("Belgium", []), "E000002": (None, []), "E000003": (None, ["before_registration", "unknown_customer"]),
        "E000004": ("Belgium", ["before_registration"])}
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
