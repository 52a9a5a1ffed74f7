"""Customer value, segmentation, retention and duplicate account reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    when,
)

from martwright.analytics.revenue import orders_with_line_counts
from martwright.functions.dates import days_until, month_start, months_apart
from martwright.functions.grades import DEFAULT_VALUE_TIER, customer_tier
from martwright.functions.money import MONEY_TOTAL_TYPE, total, sum_or_zero
from martwright.jobs.star import build_temporary_star
from martwright.operators.changes import as_upserts
from martwright.operators.components import with_components
from martwright.operators.joins import lookup_join, as_of_join
from martwright.operators.near_text import find_one_edit_edges
from martwright.operators.ranking import compute_rank_offsets
from martwright.operators.validation import compute_valid_changes
from martwright.operators.versions import build_validity_periods
from martwright.plans.kpis import customer_engagement, customer_value
from martwright.plans.layers import DIM_CUSTOMERS, DIM_USER_ACTIVITY, FACT_SALES
from martwright.settings import AS_OF
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import CUSTOMERS, FEEDS, ORDERS, SALES_FEEDS
from martwright.sources.records import read_valid
from martwright.storage.scratch import materialize

NO_ACTIVITY = "NO ACTIVITY"

# Maps each score to its metric, signed so that higher is better.
RFM_SCORE_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
RFM_BUCKETS = 5


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's name and city as of the start of the order date.

    Orders that predate the customer's first version use that version.
    """
    changes = compute_valid_changes(read_feed(spark, data_dir, CUSTOMERS), CUSTOMERS)
    versions = build_validity_periods(as_upserts(changes), "customer_id").selectExpr(
        "customer_id",
        "valid_from AS customer_from",
        "name",
        "city",
        "IF(is_first, NULL, valid_from) AS valid_from",
        "valid_to",
    )
    ordered_at = col("order_date").cast("timestamp_ntz")
    return as_of_join(
        read_valid(spark, data_dir, ORDERS), versions, "customer_id", ordered_at
    )


def customer_value_engagement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate customers by city, value tier and engagement to show high-value churn risk."""
    warehouse = build_temporary_star(spark, data_dir, FEEDS)
    customers = warehouse[DIM_CUSTOMERS].read()
    value_metrics = customer_value(customers, warehouse[FACT_SALES].read(), as_of)
    engagement = customer_engagement(
        customers, warehouse[DIM_USER_ACTIVITY].read(), as_of
    )
    statuses = engagement.select(
        "customer_key", "engagement_status", "total_activities"
    )
    no_activity_defaults = {"engagement_status": NO_ACTIVITY, "total_activities": 0}
    joined = value_metrics.join(statuses, "customer_key", "left").fillna(
        no_activity_defaults
    )
    return joined.groupBy("city", "customer_tier", "engagement_status").agg(
        count("*").alias("customers"),
        F.sum("total_orders").alias("total_orders"),
        sum_or_zero("total_spend").alias("total_spend"),
        F.sum("total_activities").alias("total_activities"),
    )


def customer_value_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mart and lifetime tiers for current customers whose sales the value mart understates.

    The mart only counts sales linked to a customer's current version, so an address change resets
    their spend. This report aggregates sales by customer id across all versions.
    """
    warehouse = build_temporary_star(spark, data_dir, SALES_FEEDS)
    current_customers = warehouse[DIM_CUSTOMERS].read().filter("is_current")
    current_keys = current_customers.selectExpr(
        "customer_id", "customer_key AS current_key"
    )
    sales = lookup_join(
        warehouse[FACT_SALES].read(), current_keys, "customer_id", "inner"
    )
    in_mart = col("customer_key") == col("current_key")
    totals = sales.groupBy("customer_id").agg(
        count_if(~in_mart).alias("hidden_lines"),
        count_distinct(when(in_mart, col("order_id"))).alias("mart_orders"),
        sum_or_zero(when(in_mart, col("total_amount"))).alias("mart_spend"),
        count_distinct("order_id").alias("lifetime_orders"),
        total("total_amount").alias("lifetime_spend"),
    )
    tier_cols = {
        f"{scope}_tier": customer_tier(col(f"{scope}_spend"), col(f"{scope}_orders"))
        for scope in ("mart", "lifetime")
    }
    return totals.filter("hidden_lines > 0").withColumns(tier_cols)


def customer_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's tier upgrade dates, calculating spend as the value mart does."""
    orders = orders_with_line_counts(spark, data_dir).filter("lines IS NOT NULL")
    daily_totals = orders.groupBy(
        "customer_id", col("order_date").alias("reached_on")
    ).agg(
        count("*").alias("orders"), F.sum(expr("total_amount * lines")).alias("spend")
    )
    customers = read_valid(spark, data_dir, CUSTOMERS).select("customer_id")

    customer_window = Window.partitionBy("customer_id").orderBy("reached_on")
    running_totals = daily_totals.join(customers, "customer_id").withColumns(
        {
            "total_orders": F.sum("orders").over(customer_window),
            "total_spend": F.sum("spend").over(customer_window).cast(MONEY_TOTAL_TYPE),
        }
    )
    tier = customer_tier(col("total_spend"), col("total_orders"))
    tier_cols = {
        "from_tier": lag(tier, default=DEFAULT_VALUE_TIER).over(customer_window),
        "to_tier": tier,
    }
    transitions = running_totals.withColumns(tier_cols).filter("from_tier != to_tier")
    return transitions.select(
        "customer_id", "reached_on", *tier_cols, "total_orders", "total_spend"
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each buyer's RFM metrics from 1 to 5 by the fraction of buyers who rank lower."""
    buyers = materialize(compute_rfm_metrics(spark, data_dir, as_of))
    metric_cols = [
        expr(metric).cast(MONEY_TOTAL_TYPE).alias(score)
        for score, metric in RFM_SCORE_METRICS.items()
    ]
    unpivoted = buyers.unpivot(buyers.columns, metric_cols, "score", "merit")
    rank_offsets = compute_rank_offsets(unpivoted, "score", "merit", asc("merit"))

    ranked = lookup_join(unpivoted, rank_offsets, ["score", "merit"], "inner")
    with_buyer_count = ranked.withColumn("all_buyers", buyers.agg(count("*")).scalar())
    bucket = expr(f"int(1 + {RFM_BUCKETS} * ahead div all_buyers)")
    scores = [
        F.max(when(col("score") == name, bucket)).alias(name)
        for name in RFM_SCORE_METRICS
    ]
    return with_buyer_count.groupBy(buyers.columns).agg(*scores)


def compute_rfm_metrics(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Compute recency, frequency and spend for valid customers from orders before `as_of`."""
    customers, orders = (
        read_valid(spark, data_dir, feed) for feed in (CUSTOMERS, ORDERS)
    )
    past_orders = orders.filter(col("order_date") < as_of)
    metrics = past_orders.groupBy("customer_id").agg(
        days_until(as_of, F.max("order_date")).alias("recency_days"),
        count("*").alias("frequency"),
        total("total_amount").alias("monetary"),
    )
    return metrics.join(customers.select("customer_id"), "customer_id")


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by monthly signup cohort and months since signup."""
    customers, orders = (
        read_valid(spark, data_dir, feed) for feed in (CUSTOMERS, ORDERS)
    )
    cohort_members = customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )

    monthly_spend = orders.groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    ).agg(F.sum("total_amount").alias("spend"))
    offset = months_apart("cohort_month", "order_month")
    spend_since_signup = monthly_spend.join(cohort_members, "customer_id").filter(
        offset >= 0
    )
    cohort_metrics = spend_since_signup.groupBy(
        "cohort_month", offset.alias("month_offset")
    ).agg(count("*").alias("buyers"), total("spend").alias("revenue"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cohort_metrics.join(cohort_sizes, "cohort_month").select(
        *["cohort_month", "month_offset", "cohort_size", "buyers", "revenue"],
        expr("buyers / cohort_size AS retention"),
        F.sum("revenue")
        .over(cohort_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("cumulative_revenue"),
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate accounts, using the oldest account's id as the cluster id.

    Accounts are linked if they share a city and their names are within edit distance 1. Clusters
    are the connected components. Exact name and city matches are first collapsed into one node.
    """
    # Give each account without a city a unique blocking key (`scope`) so it matches no others.
    accounts = read_valid(spark, data_dir, CUSTOMERS).selectExpr(
        "customer_id",
        "IF(city != '', 'city ' || city, 'account ' || customer_id) AS scope",
        "name AS text",
        "struct(signup_date, customer_id) AS seniority",
    )
    name_groups = accounts.groupBy("scope", "text").agg(
        F.min("seniority").alias("seniority"), count("*").alias("accounts")
    )
    nodes = materialize(name_groups.withColumn("node", col("seniority.customer_id")))
    members = materialize(with_components(nodes, find_one_edit_edges(nodes), "node"))
    clusters = members.groupBy("component").agg(
        F.min("seniority")["customer_id"].alias("cluster_id"),
        F.sum("accounts").alias("cluster_size"),
    )
    labeled_nodes = lookup_join(members, clusters, "component", "inner").drop(
        "seniority"
    )
    clustered_accounts = lookup_join(
        accounts, labeled_nodes, ["scope", "text"], "inner"
    )
    return clustered_accounts.select("customer_id", "cluster_id", "cluster_size")
