"""Conversion funnel and pre-order customer activity reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from martwright.operators.joins import lookup_join, union_all
from martwright.sources.feeds import ORDERS, USER_ACTIVITY
from martwright.sources.records import read_valid

LOOKBACK_DAYS = 7


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day at each step of the ordered funnel: active, login, view, purchase."""
    visit_keys = ["customer_id", "activity_date"]
    activities = read_valid(spark, data_dir, USER_ACTIVITY)
    events = activities.withColumn("activity_date", to_date("activity_time"))
    visits = events.groupBy(visit_keys).agg(
        F.min(_activity_time_for("login")).alias("first_login"),
        F.max(_activity_time_for("purchase")).alias("last_purchase"),
    )

    views = events.filter("activity_type = 'view'")
    views_after_login = lookup_join(
        views, visits, visit_keys, "inner", expr("activity_time >= first_login")
    )
    first_views = views_after_login.groupBy(visit_keys).agg(
        F.min("activity_time").alias("first_view")
    )

    funnel_steps = visits.join(first_views, visit_keys, "left")
    daily_counts = funnel_steps.groupBy("activity_date").agg(
        count("*").alias("active_customers"),
        count("first_login").alias("logged_in"),
        count("first_view").alias("viewed"),
        count_if(expr("last_purchase >= first_view")).alias("purchased"),
    )
    return daily_counts.withColumn("conversion", try_divide("purchased", "logged_in"))


def activity_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's prior-week activity counts and latest prior activity for each order.

    Orders and activities are aggregated to one row per customer and day instead of being joined
    directly. This limits a hot key, such as a shared account, to one row per calendar day.
    """
    orders, activities = (
        read_valid(spark, data_dir, feed) for feed in (ORDERS, USER_ACTIVITY)
    )
    customer_day_keys = ["customer_id", "order_date"]
    events = activities.withColumn("order_date", to_date("activity_time"))
    timeline = union_all(events, orders.select(customer_day_keys))
    daily_activity = timeline.groupBy(customer_day_keys).agg(
        count("activity_id").alias("activities"),
        count(_activity_time_for("view")).alias("views"),
        F.max(struct("activity_time", "activity_id", "activity_type")).alias("latest"),
        bool_or(isnull("activity_id")).alias("has_orders"),
    )

    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("order_date"))
    lookback_window = customer_window.rangeBetween(-LOOKBACK_DAYS, -1)
    last_activity = F.max("latest").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_activity = daily_activity.select(
        *customer_day_keys,
        "has_orders",
        zeroifnull(F.sum("activities").over(lookback_window)).alias("activities_7d"),
        zeroifnull(F.sum("views").over(lookback_window)).alias("views_7d"),
        last_activity["activity_time"].alias("last_activity_time"),
        last_activity["activity_type"].alias("last_activity_type"),
    )
    enriched_orders = lookup_join(
        orders, prior_activity.filter("has_orders"), customer_day_keys
    )
    return enriched_orders.drop("order_date", "total_amount", "has_orders")


def _activity_time_for(activity_type: str) -> Column:
    return when(col("activity_type") == activity_type, col("activity_time"))
