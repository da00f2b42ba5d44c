"""The physical plans stay on the JVM, push filters into scans and prune unused joins."""

import pytest

from tests.comparing import data_dir
from tradewind import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

BATCH_JOBS = [
    "mart_orders", "mart_rfm", "mart_customer_segments", "mart_delivery_analysis", "segment_summary",
    "delay_by_state", "delay_by_seller", "seller_scorecard", "category_sales", "rfm_exploratory",
    "rfm_describe", "rfm_histogram", "rfm_standardize", "quality_report", "column_profile",
    "duplicate_raw_rows", "top_sellers_by_revenue", "payment_item_reconciliation",
    "seller_shipping_sla", "fulfilment_stage_hours", "delivery_time_distribution",
    "delivery_routes", "review_score_by_delay", "customer_state_revenue", "distinct_sum_loss",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_rfm_plan_pushes_filters_and_drops_item_rollup(spark):
    plan = _plan(jobs.mart_rfm(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    assert "raw_order_items" not in plan
    assert "Expand" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.order_status_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_status:string>" in plan
