"""Order jobs against their reference SQL on the sf0.01 tables (session time zone
deliberately not UTC, ANSI mode on)."""

import pytest

from streamtally.plans import orders, orders_sql
from conftest import assert_matches_sql

CASES = [
    "typed_orders", "revenue_by_source_state", "revenue_by_clean_state", "daily_revenue_by_source",
    "hourly_revenue_windows", "monthly_revenue_pivot", "revenue_rollup", "top_customers_by_revenue",
    "orders_without_customer", "revenue_by_category", "top_products_by_units", "first_order_preview",
    "order_message_dedup", "customer_order_gaps", "customer_order_sessions", "monthly_customer_cohorts",
    "order_event_lag", "topic_partition_coverage", "late_order_side_output",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, duck, base, name):
    df = getattr(orders, name)(spark, base)
    assert_matches_sql(df, duck, getattr(orders_sql, name.upper() + "_SQL"), rel=1e-9)
