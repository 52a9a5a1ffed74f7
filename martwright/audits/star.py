"""Audit the star schema's key integrity and reconcile it against the valid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, struct, when

from martwright.jobs.star import build_temporary_star
from martwright.operators.joins import union_all
from martwright.plans.layers import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_USER_ACTIVITY,
    FACT_SALES,
)
from martwright.plans.sales_fact import recompute_sales_fact
from martwright.sources.feeds import FEEDS, SALES_FEEDS
from martwright.storage.warehouse import TableSpec, Warehouse

# Fact columns that a rebuild can change, in reporting order.
DRIFT_COLUMNS = (
    "customer_id",
    "gross_amount",
    "order_date",
    "product_id",
    "quantity",
    "total_amount",
)

PRIMARY_KEYS = {
    DIM_CUSTOMERS: "customer_key",
    DIM_PRODUCTS: "product_key",
    DIM_DATE: "date_key",
    DIM_USER_ACTIVITY: "activity_key",
    FACT_SALES: "fact_order_key",
}

# (table, column, referenced table, referenced column)
FOREIGN_KEYS = (
    (FACT_SALES, "customer_key", DIM_CUSTOMERS, "customer_key"),
    (FACT_SALES, "product_key", DIM_PRODUCTS, "product_key"),
    (FACT_SALES, "order_date", DIM_DATE, "full_date"),
    (DIM_USER_ACTIVITY, "customer_key", DIM_CUSTOMERS, "customer_key"),
)


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that differ between the incremental fact table and a full rebuild."""
    warehouse = build_temporary_star(spark, data_dir, SALES_FEEDS)
    return find_fact_drift(
        warehouse[FACT_SALES].read(), recompute_sales_fact(warehouse)
    )


def find_fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return MISSING, ORPHANED and STALE fact rows, listing the changed columns of stale ones."""
    actual_df = stored_df.select(
        "order_item_id", struct(*DRIFT_COLUMNS).alias("stored")
    )
    expected_df = rebuilt_df.select(
        "order_item_id", struct(*DRIFT_COLUMNS).alias("rebuilt")
    )
    diff_df = actual_df.join(expected_df, "order_item_id", "full").filter(
        "stored IS DISTINCT FROM rebuilt"
    )
    issue = (
        when(isnull("stored"), "MISSING")
        .when(isnull("rebuilt"), "ORPHANED")
        .otherwise("STALE")
    )
    changed_columns = [
        expr(f"IF(stored.{c} <=> rebuilt.{c}, NULL, '{c}')") for c in DRIFT_COLUMNS
    ]
    return diff_df.select(
        "order_item_id",
        issue.alias("issue"),
        when(issue == "STALE", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        col("stored.gross_amount").alias("stored_gross"),
        col("rebuilt.gross_amount").alias("rebuilt_gross"),
    )


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's unenforced primary and foreign keys after a full load."""
    return find_key_violations(build_temporary_star(spark, data_dir, FEEDS))


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Count total, null and violating rows per key (duplicate primary or orphaned foreign keys).

    Two violations are possible by design: sales of a deleted product keep its retired key, and
    IDs that contain a hyphen can collide on `fact_order_key`.
    """

    def count_by_value(table: TableSpec, column: str) -> DataFrame:
        df = warehouse[table].read()
        return df.groupBy(col(column).alias("value")).agg(count("*").alias("rows"))

    def summarize_key(
        counts_df: DataFrame,
        table: TableSpec,
        column: str,
        kind: str,
        violation_sql: str,
    ) -> DataFrame:
        return counts_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"'{kind}' AS key_kind",
            "zeroifnull(sum(rows)) AS row_count",
            "zeroifnull(sum(rows) FILTER (WHERE value IS NULL)) AS null_rows",
            f"zeroifnull(sum(rows) FILTER (WHERE value IS NOT NULL AND {violation_sql})) AS violating_rows",
        )

    checks = [
        summarize_key(
            count_by_value(table, column), table, column, "PRIMARY", "rows > 1"
        )
        for table, column in PRIMARY_KEYS.items()
    ]
    for table, column, parent_table, parent_column in FOREIGN_KEYS:
        parent_keys_df = count_by_value(parent_table, parent_column).withColumnRenamed(
            "rows", "targets"
        )
        joined_df = count_by_value(table, column).join(parent_keys_df, "value", "left")
        checks.append(
            summarize_key(joined_df, table, column, "FOREIGN", "targets IS NULL")
        )
    return union_all(*checks)
