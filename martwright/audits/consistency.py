"""Referential integrity and reconciliation checks across feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from martwright.audits.verdicts import row_verdicts, is_final_state_valid
from martwright.functions.money import MONEY_TOTAL_TYPE, total, sum_or_zero
from martwright.operators.joins import union_all
from martwright.operators.validation import valid_rows
from martwright.sources.change_logs import read_feeds
from martwright.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
)
from martwright.sources.records import read_valid, with_products

# Foreign key relationships: name -> (referencing feed, referenced feed).
RELATIONS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "line_order": (ORDER_ITEMS, ORDERS),
    "line_product": (ORDER_ITEMS, PRODUCTS),
    "activity_customer": (USER_ACTIVITY, CUSTOMERS),
}


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in valid rows and label them DELETED, REJECTED or NEVER_SENT."""
    feeds = read_feeds(spark, data_dir)
    cause = (
        when(isnotnull("is_valid"), "DELETED")
        .when(col("was_sent"), "REJECTED")
        .otherwise("NEVER_SENT")
    )

    def find_orphans(relation: str) -> DataFrame:
        source, target = RELATIONS[relation]
        references_by_id = valid_rows(feeds[source], source).groupBy(
            col(target.key).alias("missing_id")
        )
        reference_counts = references_by_id.agg(count("*").alias("referring_rows"))
        targets_by_id = row_verdicts(feeds[target], target).groupBy(
            col("record_id").alias("missing_id")
        )
        target_states = targets_by_id.agg(
            is_final_state_valid().alias("is_valid"), lit(True).alias("was_sent")
        )
        orphans = reference_counts.join(target_states, "missing_id", "left").filter(
            "is_valid IS NOT TRUE"
        )
        return orphans.select(
            lit(relation).alias("relation"),
            "missing_id",
            "referring_rows",
            cause.alias("cause"),
        )

    return union_all(*map(find_orphans, RELATIONS))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with the sum of its lines at current prices."""
    orders, lines, products = (
        read_valid(spark, data_dir, feed) for feed in (ORDERS, ORDER_ITEMS, PRODUCTS)
    )
    priced_lines = with_products(lines, products)
    line_totals = priced_lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_if(isnull("price")).alias("unpriced_lines"),
        total("gross").alias("lines_gross"),
    )
    difference = (col("total_amount") - col("lines_gross")).cast(MONEY_TOTAL_TYPE)
    status = (
        when(col("line_count") == 0, "NO_LINES")
        .when(col("unpriced_lines") > 0, "UNPRICED")
        .when(difference == 0, "MATCH")
        .when(difference > 0, "OVER")
        .otherwise("UNDER")
    )
    joined = orders.select("order_id", "total_amount").join(
        line_totals, "order_id", "left"
    )
    filled = joined.fillna(0, ["line_count", "unpriced_lines"])
    return filled.withColumns({"difference": difference, "status": status})


def purchase_order_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with purchase events per customer and day to detect tracking errors."""
    orders, activities = (
        read_valid(spark, data_dir, feed) for feed in (ORDERS, USER_ACTIVITY)
    )
    purchases = activities.filter("activity_type = 'purchase'")
    orders_and_events = union_all(
        orders.selectExpr("customer_id", "order_date AS full_date", "total_amount"),
        purchases.selectExpr(
            "customer_id", "date(activity_time) AS full_date", "true AS is_event"
        ),
    )
    daily_totals = orders_and_events.groupBy("customer_id", "full_date").agg(
        count("total_amount").alias("total_orders"),
        sum_or_zero("total_amount").alias("order_amount"),
        count("is_event").alias("purchase_events"),
    )
    status = (
        when(col("total_orders") == 0, "NO_ORDER")
        .when(col("purchase_events") == 0, "NO_EVENT")
        .when(col("total_orders") == col("purchase_events"), "MATCHED")
        .otherwise("COUNT_DIFFERS")
    )
    return daily_totals.withColumn("status", status)
