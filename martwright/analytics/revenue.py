"""Revenue time series and breakdowns by year, category and city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    isnotnull,
    lag,
    lead,
    sequence,
    to_date,
    when,
    year,
    zeroifnull,
)

from martwright.functions.dates import is_weekend, month_start
from martwright.functions.money import MONEY_TOTAL_TYPE, safe_divide, total, sum_or_zero
from martwright.operators.changes import change_sign
from martwright.operators.joins import lookup_join
from martwright.operators.validation import compute_valid_changes
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, SALES_FEEDS
from martwright.sources.records import read_valid, with_products

DAYS_IN_WEEK = 7

# 52 weeks, so year-over-year comparisons use the same weekday.
YOY_OFFSET_DAYS = 364

# Bit value added to `grouping_level` when a cube dimension is rolled up.
LEVEL_WEIGHTS = {"year": 4, "category": 2, "city": 1}


def revenue_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue counted once per order with the marts' once-per-line total."""
    has_lines = isnotnull("lines")
    amount = col("total_amount")
    orders = orders_with_line_counts(spark, data_dir)
    monthly_totals = orders.groupBy(month_start("order_date").alias("month_start")).agg(
        count_if(has_lines).alias("orders_with_lines"),
        sum_or_zero(when(has_lines, amount)).alias("order_revenue"),
        count_if(~has_lines).alias("orders_without_lines"),
        sum_or_zero(when(~has_lines, amount)).alias("lineless_revenue"),
        sum_or_zero(amount * col("lines")).alias("line_summed_revenue"),
    )
    return monthly_totals.withColumn(
        "overcount_factor", safe_divide("line_summed_revenue", "order_revenue")
    )


def orders_with_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders with their valid line count in `lines`, or null if they have none."""
    orders, lines = (
        read_valid(spark, data_dir, feed) for feed in (ORDERS, ORDER_ITEMS)
    )
    line_counts = lines.groupBy("order_id").agg(count("*").alias("lines"))
    return orders.join(line_counts, "order_id", "left")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's changes to monthly orders and revenue, flagging closed months.

    A month is closed once a batch has been loaded in a later month.
    """
    raw_orders = read_feed(spark, data_dir, ORDERS)
    changes = compute_valid_changes(raw_orders, ORDERS)
    deltas = changes.groupBy(
        "loaded_at", month_start("order_date").alias("month_start")
    ).agg(
        F.sum(change_sign()).alias("orders"),
        F.sum(change_sign() * col("total_amount")).alias("revenue"),
    )
    previous_batch = lag("loaded_at").over(Window.orderBy("loaded_at"))
    batches = raw_orders.select("loaded_at").distinct()
    open_months = batches.withColumn("open_from", month_start(to_date(previous_batch)))

    month_window = Window.partitionBy("month_start").orderBy("loaded_at")
    orders_after = F.sum("orders").over(month_window)
    revenue_after = F.sum("revenue").over(month_window)
    restated = deltas.filter("orders != 0 OR revenue != 0").join(
        open_months, "loaded_at"
    )
    return restated.select(
        "loaded_at",
        "month_start",
        (orders_after - col("orders")).alias("orders_before"),
        orders_after.alias("orders_after"),
        (revenue_after - col("revenue")).cast(MONEY_TOTAL_TYPE).alias("revenue_before"),
        revenue_after.cast(MONEY_TOTAL_TYPE).alias("revenue_after"),
        expr("(month_start < open_from) IS TRUE").alias("was_closed"),
    )


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with trailing 7-day, year-to-date and prior-year values.

    The window functions process one row per calendar day, regardless of order volume.
    """
    orders = read_valid(spark, data_dir, ORDERS)
    daily_sales = orders.groupBy("order_date").agg(
        count("*").alias("orders"), total("total_amount").alias("amount")
    )
    end_date = coalesce(
        lead("order_date").over(Window.orderBy("order_date")) - 1, "order_date"
    )
    date_ranges = daily_sales.withColumn("covered", sequence("order_date", end_date))
    calendar = date_ranges.withColumn("full_date", explode("covered")).selectExpr(
        "full_date",
        "IF(full_date = order_date, orders, 0) AS total_orders",
        f"CAST(IF(full_date = order_date, amount, 0) AS {MONEY_TOTAL_TYPE}) AS revenue",
    )

    date_window = Window.orderBy("full_date")
    trailing_window = date_window.rowsBetween(1 - DAYS_IN_WEEK, Window.currentRow)
    ytd_window = Window.partitionBy(year("full_date")).orderBy("full_date")
    return calendar.select(
        "full_date",
        is_weekend("full_date").alias("is_weekend"),
        "total_orders",
        "revenue",
        F.sum("revenue")
        .over(trailing_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_7d"),
        F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("ytd_revenue"),
        lag("revenue", YOY_OFFSET_DAYS).over(date_window).alias("revenue_year_before"),
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, category and city with exact order and buyer counts.

    A standard cube with two distinct counts would expand each line 24 times. Since each order has
    one year and one customer, and each customer has one city, lines are instead aggregated to
    orders, then customers, then cities. This reduces each distinct count to a sum.
    """
    customers, products, orders, lines = (
        read_valid(spark, data_dir, feed) for feed in SALES_FEEDS
    )
    priced_lines = with_products(lines, products)
    sales = priced_lines.selectExpr("*", "quantity AS units", "0 AS grouping_level")
    measures = ["units", "gross"]
    by_order = _with_subtotals(sales, ["order_id"], "category", measures)

    orders_with_year = orders.selectExpr(
        "*", "year(order_date) AS year", "1 AS total_orders"
    )
    measures = ["total_orders", *measures]
    by_customer = _with_subtotals(
        lookup_join(by_order, orders_with_year, "order_id", "inner"),
        ["customer_id", "category"],
        "year",
        measures,
    )

    with_city = lookup_join(
        by_customer, customers.selectExpr("*", "1 AS known"), "customer_id"
    )
    cube = _with_subtotals(
        with_city, ["year", "category"], "city", ["known", *measures]
    )
    return cube.select(
        "grouping_level",
        *LEVEL_WEIGHTS,
        "total_orders",
        zeroifnull("known").alias("unique_customers"),
        "units",
        col("gross").cast(MONEY_TOTAL_TYPE).alias("gross_revenue"),
    )


def _with_subtotals(
    df: DataFrame, keys: Sequence[str], dimension: str, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` by `keys`, using grouping sets with and without `dimension`."""
    subtotal_keys = [*keys, "grouping_level"]
    detail_keys = [*subtotal_keys, dimension]
    aggregated = df.groupingSets([detail_keys, subtotal_keys], *detail_keys).agg(
        grouping(dimension).alias("left_out"),
        *[F.sum(name).alias(name) for name in measures],
    )
    level = col("grouping_level") + col("left_out") * LEVEL_WEIGHTS[dimension]
    return aggregated.withColumn("grouping_level", level).drop("left_out")
