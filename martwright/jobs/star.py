"""Jobs that load the star schema: four dimensions and the sales fact table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from martwright.operators.changes import is_removal
from martwright.plans.layers import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_USER_ACTIVITY,
    FACT_SALES,
)
from martwright.plans.runs import load_dimensions, load_star
from martwright.plans.sales_fact import RESERVED_COLUMNS, rebuild_sales, repair_sales
from martwright.sources.change_logs import read_single_delivery
from martwright.sources.feeds import (
    ACTIVITY_FEEDS,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SALES_FEEDS,
    Feed,
)
from martwright.storage.warehouse import Warehouse


def build_temporary_star(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed]
) -> Warehouse:
    """Create a temporary warehouse and load its star schema from all batches of the given feeds."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, read_single_delivery(spark, data_dir, feeds))
    return warehouse


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all SCD Type 2 customer versions, each with its surrogate key and effective period.

    `effective_to` is a string truncated to seconds, because pandas cannot represent the year 9999.
    """
    customers_df = build_temporary_star(spark, data_dir, [CUSTOMERS])[
        DIM_CUSTOMERS
    ].read()
    effective_to_str = substring_index(col("effective_to").cast("string"), ".", 1)
    return customers_df.withColumn("effective_to", effective_to_str)


def dim_products_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current products (SCD Type 1), each with the surrogate key assigned on insert."""
    return build_temporary_star(spark, data_dir, [PRODUCTS])[DIM_PRODUCTS].read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date ever seen on a valid order, with its calendar attributes."""
    return build_temporary_star(spark, data_dir, [ORDERS])[DIM_DATE].read()


def dim_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid activities, each referencing the customer version current at its last change."""
    return build_temporary_star(spark, data_dir, ACTIVITY_FEEDS)[
        DIM_USER_ACTIVITY
    ].read()


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product surrogate key with its issue time and retirement time, if any."""
    changes_df = build_temporary_star(spark, data_dir, [PRODUCTS])[
        DIM_PRODUCTS
    ].changes()
    inserts_and_deletes_df = changes_df.where("NOT is_update").withColumnRenamed(
        "created_at", "issued_at"
    )
    keys_df = inserts_and_deletes_df.groupBy(
        "product_key", "product_id", "issued_at"
    ).agg(F.max(when(is_removal(), col("loaded_at"))).alias("retired_at"))
    return keys_df.select("product_id", "issued_at", "retired_at", "product_key")


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally loaded fact table, each row as of the last batch that changed it."""
    return (
        build_temporary_star(spark, data_dir, SALES_FEEDS)[FACT_SALES]
        .read()
        .drop(*RESERVED_COLUMNS)
    )


def rebuild_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from valid tables, restoring dropped rows and updating stale ones."""
    warehouse = Warehouse.temporary(spark)
    load_dimensions(warehouse, read_single_delivery(spark, data_dir, SALES_FEEDS))
    rebuild_sales(warehouse)
    key_columns = [
        "fact_order_key",
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
    ]
    value_columns = ["order_date", "quantity", "total_amount", "gross_amount"]
    return warehouse[FACT_SALES].read().select(*key_columns, *value_columns)


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving customer and product keys; return the fact rows that lacked either."""
    warehouse = build_temporary_star(spark, data_dir, SALES_FEEDS)
    repaired_df = repair_sales(warehouse)
    key_columns = ["order_item_id", "order_id", "customer_id", "product_id"]
    return repaired_df.select(
        *key_columns, "gross_amount", "customer_repaired", "product_repaired"
    )
