"""Product sales rankings, ABC classification and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    row_number,
    when,
    zeroifnull,
)

from martwright.functions.dates import month_start
from martwright.functions.money import MONEY_TOTAL_TYPE, safe_divide, total
from martwright.operators.changes import as_upserts, merge_changes
from martwright.operators.ranking import with_running_totals
from martwright.operators.validation import build_upserts_from_raw
from martwright.operators.versions import build_validity_periods
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import PRODUCTS
from martwright.sources.records import read_ordered_lines, read_valid, with_products
from martwright.storage.scratch import materialize

TOP_PRODUCTS = 5

# Assign the first class whose limit exceeds the revenue share (%) of all higher-ranked products.
ABC_LIMITS = (("A", 80), ("B", 95))
DEFAULT_ABC_CLASS = "C"


def top_products_by_month(
    spark: SparkSession, data_dir: str, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top N products by revenue per month and category, with their revenue share."""
    lines = read_ordered_lines(spark, data_dir).withColumn(
        "month_start", month_start("order_date")
    )
    units_sold = lines.groupBy("month_start", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    product_sales = with_products(
        units_sold, read_valid(spark, data_dir, PRODUCTS), "inner"
    )

    # Use the window only for ranking so Spark can apply the top-N limit before the shuffle.
    group_keys = ["month_start", "category"]
    rank_window = Window.partitionBy(group_keys).orderBy(desc("gross"), "product_id")
    ranked = product_sales.withColumn("position", row_number().over(rank_window))
    totals = product_sales.groupBy(group_keys).agg(
        F.sum("gross").alias("shelf_revenue")
    )
    top_products = ranked.filter(col("position") <= top_n).join(totals, group_keys)
    return top_products.select(
        *group_keys,
        "position",
        "product_id",
        "product_name",
        col("quantity").alias("units"),
        col("gross").cast(MONEY_TOTAL_TYPE).alias("gross_revenue"),
        safe_divide("gross", "shelf_revenue").alias("category_share"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by descending revenue and assign ABC classes by cumulative share."""
    lines = read_ordered_lines(spark, data_dir)
    units_sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = read_valid(spark, data_dir, PRODUCTS).join(
        units_sold, "product_id", "left"
    )
    gross_revenue = (col("price") * zeroifnull("units")).cast(MONEY_TOTAL_TYPE)
    revenues = materialize(
        products.select("product_id", gross_revenue.alias("gross_revenue"))
    )

    revenue = col("gross_revenue")
    cumulative = col("cumulative_revenue").cast(MONEY_TOTAL_TYPE)
    measures = {"position": lit(1), "cumulative_revenue": revenue}
    ranked = with_running_totals(revenues, [revenue.desc(), "product_id"], measures)
    total_revenue = revenues.agg(total(revenue)).scalar()
    class_exprs = [
        when((cumulative - revenue) * 100 < total_revenue * percent, name)
        for name, percent in ABC_LIMITS
    ]
    return ranked.withColumns(
        {
            "cumulative_revenue": cumulative,
            "abc_class": coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)),
        }
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price history that the product dimension overwrites, with units sold per period.

    Orders dated before a product was first loaded are attributed to its first price.
    """
    upserts = build_upserts_from_raw(read_feed(spark, data_dir, PRODUCTS), PRODUCTS)
    changes = merge_changes(
        upserts.select("product_id", "price").limit(0), upserts, ["product_id"]
    )
    previous_price = lag("price").over(
        Window.partitionBy("product_id").orderBy("loaded_at")
    )
    price_changes = as_upserts(changes).withColumn(
        "previous_price", when(col("is_update"), previous_price)
    )
    prices = build_validity_periods(price_changes, "product_id")

    lines = read_ordered_lines(spark, data_dir)
    daily_units = lines.groupBy("product_id", "order_date").agg(F.sum("quantity"))
    sales = daily_units.toDF("sold_id", "sold_on", "units")
    join_condition = expr(
        """product_id = sold_id AND (is_first OR valid_from <= sold_on)
           AND (valid_to IS NULL OR sold_on < valid_to)"""
    )
    period_cols = ["product_id", "valid_from", "valid_to", "price", "previous_price"]
    units = zeroifnull(F.sum("units"))
    return (
        prices.join(sales, join_condition, "left")
        .groupBy(period_cols)
        .agg(units.alias("units"))
    )
