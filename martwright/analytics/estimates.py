"""Approximate aggregations using compact, mergeable sketches built in a single pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    to_date,
    when,
)

from martwright.functions.dates import format_month
from martwright.functions.text import trim_to_null
from martwright.operators.joins import union_all
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, USER_ACTIVITY
from martwright.sources.records import read_sales, read_valid
from martwright.storage.warehouse import TableSpec, Warehouse

ALL = "ALL"

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

MONTHLY_SKETCHES = TableSpec(
    "analytics",
    "monthly_sketches",
    "month string, category string, line_count bigint, orders binary, buyers binary",
)

ACTIVE_WINDOWS = (1, 7, 30)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Columns checked for hot keys. With this many counters, the count error is within 0.05% of total
# rows, so a 0.375% threshold finds every value above 0.5% and none below 0.25%.
HOT_KEY_COLUMNS = {
    ORDERS: "customer_id",
    ORDER_ITEMS: "product_id",
    USER_ACTIVITY: "customer_id",
}
HOT_KEY_COUNTERS = 10_000
HOT_KEY_MIN_SHARE = 0.00375
MAX_HOT_KEYS = 400

# Pre-merge per-partition sketches into this many shards to avoid a single-task bottleneck.
SKETCH_SHARDS = 512


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers by month, year and all time, per category and overall.

    Sales are scanned once to store sketches per month and category, which are merged for rollups.
    """
    sketch_table = Warehouse.temporary(spark)[MONTHLY_SKETCHES]
    sketch_table.replace(monthly_sketches(read_sales(spark, data_dir)))
    return combine_sketches(sketch_table.read())


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Compute line counts and HLL sketches of orders and buyers per month and category."""
    return sales.groupBy(format_month("order_date").alias("month"), "category").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers"),
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `monthly_sketches`, adding yearly, all-time and all-category estimates."""
    periods = array("month", substring("month", 1, 4), lit(ALL))
    by_period = sketches.withColumn("period", explode(periods))
    exploded = by_period.withColumn("category", explode(array("category", lit(ALL))))
    return exploded.groupBy("period", "category").agg(
        F.sum("line_count").alias("line_count"),
        _estimate_distinct_count("orders").alias("approx_orders"),
        _estimate_distinct_count("buyers").alias("approx_buyers"),
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active customers for each day with activity.

    Each day's sketch is replicated across its 30 rolling windows to avoid exploding the raw rows.
    """
    activities = read_valid(spark, data_dir, USER_ACTIVITY)
    daily_sketches = activities.groupBy(to_date("activity_time").alias("day")).agg(
        count("*").alias("activities"),
        hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
    )
    day_offset = col("age")
    exploded = daily_sketches.withColumn(
        "age", expr(f"explode(sequence(0, {max(ACTIVE_WINDOWS) - 1}))")
    )
    rolling_counts = exploded.groupBy(
        (col("day") + day_offset).alias("activity_date")
    ).agg(
        F.sum(when(day_offset == 0, col("activities"))).alias("activities"),
        *[
            _estimate_distinct_count(when(day_offset < days, col("customers"))).alias(
                f"active_{days}d"
            )
            for days in ACTIVE_WINDOWS
        ],
    )
    return rolling_counts.filter("activities IS NOT NULL")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per month and overall."""
    period = explode(array(format_month("order_date"), lit(ALL)))
    orders = read_valid(spark, data_dir, ORDERS).withColumn("period", period)
    percentiles = percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("period").agg(
        count("*").alias("total_orders"),
        *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product ids in raw feeds, e.g. shared accounts and default products."""
    sources = [
        read_feed(spark, data_dir, feed).select(
            lit(f"{feed.name}.{column}").alias("source"),
            trim_to_null(column).alias("value"),
        )
        for feed, column in HOT_KEY_COLUMNS.items()
    ]
    return find_heavy_hitters(union_all(*sources).dropna())


def find_heavy_hitters(df: DataFrame) -> DataFrame:
    """Find frequent `value` entries per `source` in a single pass, shuffling only sketches."""
    sharded = df.withColumn("shard", spark_partition_id() % SKETCH_SHARDS)
    sketches = sharded.groupBy("source", "shard").agg(
        expr(f"approx_top_k_accumulate(value, {HOT_KEY_COUNTERS}) AS sketch"),
        count("*").alias("rows"),
    )
    combined = sketches.groupBy("source").agg(
        expr(f"approx_top_k_combine(sketch, {HOT_KEY_COUNTERS}) AS sketch"),
        F.sum("rows").alias("source_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {MAX_HOT_KEYS})) AS (hot_id, approx_rows)"
    counts = combined.selectExpr("source", top_k_expr, "source_rows")
    return counts.filter(col("approx_rows") >= col("source_rows") * HOT_KEY_MIN_SHARE)


def _estimate_distinct_count(sketch_col: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))
