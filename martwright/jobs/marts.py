"""Jobs that build a single mart from its source feeds, or refresh all marts for a new date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.star import build_temporary_star
from martwright.plans.layers import (
    CUSTOMER_ENGAGEMENT,
    CUSTOMER_VALUE,
    PRODUCT_PERFORMANCE,
    REVENUE_TRENDS,
    SALES_SUMMARY,
)
from martwright.plans.marts import read_mart, refresh_marts
from martwright.settings import AS_OF, LATER_AS_OF
from martwright.sources.feeds import ACTIVITY_FEEDS, FEEDS, SALES_FEEDS, Feed
from martwright.storage.warehouse import TableSpec, Warehouse


def sales_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales mart: orders, buyers, units, revenue and averages."""
    return _build_and_read_mart(spark, data_dir, SALES_SUMMARY, SALES_FEEDS)


def monthly_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend mart: monthly revenue, growth, three-month average and year-to-date total."""
    return _build_and_read_mart(spark, data_dir, REVENUE_TRENDS, SALES_FEEDS)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the value mart: spend, tenure and tier per current customer, highest spend first."""
    return _build_and_read_mart(spark, data_dir, CUSTOMER_VALUE, SALES_FEEDS, as_of)


def product_performance_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart: sales, overall and category rank, and revenue share per product."""
    return _build_and_read_mart(spark, data_dir, PRODUCT_PERFORMANCE, SALES_FEEDS)


def customer_activity_insights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the engagement mart: activity mix, recency, conversion, status; most active first."""
    return _build_and_read_mart(
        spark, data_dir, CUSTOMER_ENGAGEMENT, ACTIVITY_FEEDS, as_of
    )


def refresh_for_day(spark: SparkSession, location: str, day: date) -> Warehouse:
    """Refresh only the five marts as of `day`, using the stored star schema."""
    warehouse = Warehouse(spark, location)
    refresh_marts(warehouse, day, for_new_day=True)
    return warehouse


def refresh_marts_for_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, day: date = LATER_AS_OF
) -> DataFrame:
    """Return customer tenure, tier and engagement after refreshing marts from `as_of` to `day`."""
    warehouse = build_temporary_star(spark, data_dir, FEEDS)
    refresh_marts(warehouse, as_of)
    previous_df = warehouse[CUSTOMER_ENGAGEMENT].read()

    refreshed_warehouse = refresh_for_day(spark, warehouse.location, day)
    statuses_df = (
        refreshed_warehouse[CUSTOMER_ENGAGEMENT]
        .read()
        .join(
            previous_df.selectExpr(
                "customer_id", "engagement_status AS previous_status"
            ),
            "customer_id",
        )
    )
    return (
        refreshed_warehouse[CUSTOMER_VALUE]
        .read()
        .join(statuses_df, "customer_id", "left")
        .select(
            *["customer_id", "days_since_signup", "total_spend", "customer_tier"],
            *["days_since_last_activity", "previous_status", "engagement_status"],
        )
    )


def _build_and_read_mart(
    spark: SparkSession,
    data_dir: str,
    mart: TableSpec,
    feeds: Iterable[Feed],
    as_of: date = AS_OF,
) -> DataFrame:
    warehouse = build_temporary_star(spark, data_dir, feeds)
    refresh_marts(warehouse, as_of, [mart])
    return read_mart(warehouse, mart)
