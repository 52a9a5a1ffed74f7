"""Incremental updates to the star schema from streaming feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.joins import lookup_join
from martwright.plans.layers import DIM_CUSTOMERS, DIM_DATE, DIM_PRODUCTS, FACT_SALES
from martwright.plans.runs import load_star
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import (
    EVERY_MINUTE,
    drain_to_temp_warehouse,
    start_feed_stream,
)


def start_curation(
    warehouse: Warehouse, data_dir: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Validate new rows and apply their changes to the four dimensions and the fact table."""
    return start_feed_stream(warehouse, data_dir, partial(load_star, warehouse), every)


def sales_through_keys(warehouse: Warehouse) -> DataFrame:
    """Join each sales fact row to its weekday, customer version and product."""
    sales = warehouse[FACT_SALES].read().drop("customer_id", "product_id")
    dates = warehouse[DIM_DATE].read().withColumnRenamed("full_date", "order_date")
    products = (
        warehouse[DIM_PRODUCTS].read().withColumnRenamed("price", "current_price")
    )

    sales_with_dates = lookup_join(sales, dates, "order_date")
    sales_with_customers = lookup_join(
        sales_with_dates, warehouse[DIM_CUSTOMERS].read(), "customer_key"
    )
    return lookup_join(sales_with_customers, products, "product_key").select(
        *["order_item_id", "order_id", "order_date", "day_of_week"],
        *[
            "customer_id",
            "city",
            "is_current",
            "product_id",
            "category",
            "current_price",
        ],
        *["quantity", "gross_amount"],
    )


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sales facts joined to their dimensions, showing referential integrity."""
    return sales_through_keys(drain_to_temp_warehouse(spark, start_curation, data_dir))
