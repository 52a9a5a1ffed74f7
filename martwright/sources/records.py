"""Read valid records directly from the feeds, for reports that need no persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.operators.joins import lookup_join
from martwright.operators.validation import valid_rows
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, PRODUCTS, Feed


def read_valid(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's valid, cleaned records as of its latest batch."""
    return valid_rows(read_feed(spark, data_dir, feed), feed)


def read_ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines inner-joined to their valid orders."""
    lines, orders = (
        read_valid(spark, data_dir, feed) for feed in (ORDER_ITEMS, ORDERS)
    )
    return lookup_join(lines, orders, "order_id", "inner")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines inner-joined to valid orders and products, with `gross` added."""
    products = read_valid(spark, data_dir, PRODUCTS)
    return with_products(read_ordered_lines(spark, data_dir), products, "inner")


def with_products(
    lines: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Join order lines to products and add `gross` as quantity times price."""
    priced_lines = lookup_join(lines, products, "product_id", how)
    return priced_lines.withColumn("gross", expr("quantity * price"))
