"""Test deterministic queries and map each one to its reference SQL definition."""

import pytest

from martwright.analytics import activity, baskets, customers, products, revenue
from martwright.audits import consistency
from martwright.audits import feeds as feed_audits
from martwright.jobs import changes
from martwright.streaming.engagement import stream_engagement_status
from martwright.streaming.hourly_activity import stream_hourly_activity
from martwright.streaming.order_lines import stream_order_line_match
from martwright.streaming.sessions import stream_activity_sessions
from martwright.streaming.star import stream_curate
from martwright.streaming.validation import stream_validate

REPORTS = {
    changes.classify_changes: "change_mix",
    changes.pending_changes: "pending_rows",
    changes.table_changes: "order_change_stream",
    changes.raw_orders_snapshot: "raw_order_contents",
    changes.task_run_log: "task_inputs",
    feed_audits.rejection_summary: "status_shares",
    feed_audits.feed_column_profile: "field_profiles",
    feed_audits.duplicate_key_audit: "repeated_inserts",
    feed_audits.quarantine_resolution: "rejection_outcomes",
    consistency.orphan_reference_audit: "missing_ids",
    consistency.order_total_reconciliation: "order_total_checks",
    consistency.purchase_order_matching: "purchase_days",
    revenue.revenue_overcount: "revenue_overcount",
    revenue.revenue_restatements: "revenue_restatements",
    revenue.daily_revenue_calendar: "daily_revenue",
    revenue.sales_cube: "sales_cube",
    products.top_products_by_month: "monthly_best_sellers",
    products.product_abc_classes: "abc_classes",
    products.product_price_history: "price_periods",
    baskets.product_pair_affinity: "pair_affinity",
    baskets.frequent_product_sets: "frequent_sets",
    baskets.product_families: "product_families",
    customers.orders_customer_as_of: "orders_with_customer_version",
    customers.customer_tier_migration: "tier_moves",
    customers.customer_rfm_scores: "rfm_scores",
    customers.signup_cohort_retention: "cohort_retention",
    customers.duplicate_customer_clusters: "customer_clusters",
    activity.activity_funnel: "daily_funnel",
    activity.activity_before_order: "activity_before_orders",
}


def test_column_profile_includes_empty_feeds(spark, empty_dir):
    profiles_df = feed_audits.feed_column_profile(spark, empty_dir).drop(
        "feed", "column_name"
    )
    assert [tuple(row) for row in profiles_df.collect()] == [
        (0, 0, 0, 0, None, 0, None, 0)
    ] * 20
