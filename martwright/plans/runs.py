"""Orchestrate the loads in dependency order.

Every table tracks its own progress, so any of these functions can be interrupted and rerun safely.
The final tables are the same regardless of how batches are split across calls.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martwright.plans.dimensions import (
    load_activity,
    load_customers,
    load_dates,
    load_products,
)
from martwright.plans.intake import consume_pending
from martwright.plans.layers import ALL_TABLES, DERIVED_TABLES
from martwright.plans.marts import refresh_marts
from martwright.plans.sales_fact import load_sales
from martwright.plans.validation import validate_feed
from martwright.session import run_concurrently
from martwright.sources.change_logs import Delivery
from martwright.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from martwright.storage.progress import INITIAL_WATERMARK
from martwright.storage.scratch import scratch_scope
from martwright.storage.warehouse import TableSpec, Warehouse

# Dimensions that depend on a single feed and can be loaded as soon as it is validated.
DIMENSION_LOADERS = {
    CUSTOMERS: load_customers,
    PRODUCTS: load_products,
    ORDERS: load_dates,
}


def process_pending(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Process all pending rows through every layer. Writes nothing if no rows are pending."""
    load_pending(warehouse)
    refresh_marts(warehouse, as_of)
    create_tables(warehouse)


def load_pending(warehouse: Warehouse) -> None:
    """Load pending raw rows and unconsumed valid-table changes into the star schema."""
    consume_pending(warehouse, partial(load_dimensions, warehouse))
    load_star(warehouse, Delivery(INITIAL_WATERMARK, {}))


def load_star(warehouse: Warehouse, delivery: Delivery) -> None:
    """Validate a delivery and update all star schema tables."""
    with scratch_scope():
        load_dimensions(warehouse, delivery)
        loaders = (load_sales, load_activity)
        run_concurrently(
            warehouse.spark, [partial(loader, warehouse) for loader in loaders]
        )


def load_dimensions(warehouse: Warehouse, delivery: Delivery) -> None:
    """Validate a delivery and update the customer, product and date dimensions."""

    def load_feed(feed: Feed) -> None:
        if feed in delivery.feeds:
            validate_feed(warehouse, delivery, feed)
        if feed in DIMENSION_LOADERS:
            DIMENSION_LOADERS[feed](warehouse)

    run_concurrently(warehouse.spark, [partial(load_feed, feed) for feed in FEEDS])


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing tables as empty tables with their declared schemas."""
    run_concurrently(warehouse.spark, [warehouse[table].create for table in ALL_TABLES])


def register_views(warehouse: Warehouse) -> None:
    """Register the current version of each of the 25 tables as a temp view with the same name."""
    for table in ALL_TABLES:
        warehouse[table].read().createOrReplaceTempView(table.name)


def count_table_rows(
    warehouse: Warehouse, tables: Collection[TableSpec] = DERIVED_TABLES
) -> DataFrame:
    """Return the `layer`, `table_name` and `row_count` of each table."""
    zero_counts = ", ".join(f"('{table.layer}', '{table.name}', 0)" for table in tables)
    counts = warehouse.spark.sql(
        f"VALUES {zero_counts} AS tally(layer, table_name, rows)"
    )
    for table in tables:
        row_markers = (
            warehouse[table].read().select(lit(table.layer), lit(table.name), lit(1))
        )
        counts = counts.union(row_markers)
    return counts.groupBy("layer", "table_name").agg(F.sum("rows").alias("row_count"))
