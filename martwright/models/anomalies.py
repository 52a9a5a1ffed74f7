"""Detect bots and shared accounts, whose volume skews the data marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    nullifzero,
    percentile_approx,
    struct,
    zeroifnull,
)

from martwright.operators.joins import union_all
from martwright.sources.feeds import CUSTOMERS, ORDERS, USER_ACTIVITY
from martwright.sources.records import read_valid
from martwright.storage.scratch import materialize

# Per-account metrics, aggregated from daily totals. The first three detect shared accounts; the
# daily peaks detect automated scripts, even those that ran only once.
SIGNALS = {
    "activities": "sum(events)",
    "orders": "sum(orders)",
    "active_days": "count(*)",
    "peak_daily_activities": "max(events)",
    "peak_daily_orders": "max(orders)",
    "peak_daily_hours": "max(hours)",
}

# A signal's spread is estimated from the gap between its median and 90th percentile, which is this
# many standard deviations in a normal distribution. The minimum handles near-constant signals.
P90_Z_SCORE = 1.2816
MIN_SPREAD = 0.35

ANOMALY_THRESHOLD = 4.0


def unusual_activity_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with orders or activity by how far it exceeds the median account.

    `anomaly_score` is the largest robust z-score among its log-transformed signals, and
    `main_signal` names that signal. IDs with no valid customer record are also scored, and flagged.
    """
    customers, orders, activities = (
        read_valid(spark, data_dir, feed) for feed in (CUSTOMERS, ORDERS, USER_ACTIVITY)
    )
    accounts = _aggregate_signals(orders, activities).join(
        customers, "customer_id", "left"
    )
    is_valid = isnotnull("name").alias("is_valid_customer")
    signals = materialize(accounts.select("customer_id", is_valid, *SIGNALS))

    quantiles = [percentile_approx(nullifzero(s), [0.5, 0.9]).alias(s) for s in SIGNALS]
    with_baseline = signals.withColumn(
        "typical", signals.agg(struct(quantiles)).scalar()
    )
    top_signal = greatest(
        *[struct(_robust_z_score(name), lit(name).alias("signal")) for name in SIGNALS]
    )
    return with_baseline.withColumn("worst", top_signal).select(
        *signals.columns,
        col("worst.excess").alias("anomaly_score"),
        col("worst.signal").alias("main_signal"),
        (col("worst.excess") >= ANOMALY_THRESHOLD).alias("is_unusual"),
    )


def _aggregate_signals(orders: DataFrame, activities: DataFrame) -> DataFrame:
    events = union_all(
        orders.selectExpr("customer_id", "order_date AS day", "order_id"),
        activities.selectExpr(
            "customer_id", "date(activity_time) AS day", "activity_time"
        ),
    )
    daily_totals = events.groupBy("customer_id", "day").agg(
        count("activity_time").alias("events"),
        count("order_id").alias("orders"),
        expr("bigint(bit_count(bit_or(shiftleft(1, hour(activity_time))))) AS hours"),
    )
    signals = [
        zeroifnull(expr(agg_expr)).alias(name) for name, agg_expr in SIGNALS.items()
    ]
    return daily_totals.groupBy("customer_id").agg(*signals)


def _robust_z_score(signal: str) -> Column:
    """Return the median-centred robust z-score of the log-transformed signal."""
    median, p90 = (log1p(col(f"typical.{signal}")[i]) for i in (0, 1))
    spread = greatest((p90 - median) / P90_Z_SCORE, lit(MIN_SPREAD))
    return ((log1p(signal) - median) / spread).alias("excess")
