"""Predict each buyer's churn and spend over the next 90 days.

Both models train on a feature snapshot taken one horizon (90 days) before the cutoff, labelled with
the outcomes between that snapshot and the cutoff. They then score a second snapshot taken at the
cutoff. No data dated on or after the cutoff leaks into a prediction.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    least,
    lit,
    log1p,
    to_date,
    var_pop,
    when,
    zeroifnull,
)

from martwright.functions.money import sum_or_zero
from martwright.settings import CUTOFF_DATE
from martwright.sources.feeds import CUSTOMERS, ORDERS, USER_ACTIVITY
from martwright.sources.records import read_valid
from martwright.storage.scratch import materialize

HORIZON_DAYS = 90

# Half-lives, in days, for the exponentially decayed counts of orders and active days.
HALF_LIVES = (30, 120, 480)

# Features are log-transformed so that a shared account cannot dominate the fit.
FEATURES = (
    "days_since_order",
    "days_since_first_order",
    "days_since_seen",
    *[f"orders_{half_life}" for half_life in HALF_LIVES],
    *[f"visits_{half_life}" for half_life in HALF_LIVES],
)

# Keeps the coefficients finite even if the training set is small or perfectly separable.
L2_PENALTY = 0.005

# Order count at which a buyer's average order value is weighted equally with the global average.
PRIOR_ORDERS = 5


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each buyer's probability of not ordering within the horizon (logistic regression)."""
    features_df = _build_customer_features(spark, data_dir, cutoff).withColumn(
        "churned", col("next_orders") == 0
    )
    probability = _fit_glm(
        features_df.filter("is_example"), "churned", family="binomial"
    )
    return features_df.filter("NOT is_example").select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def customer_spend_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each buyer's spend as order count (Poisson regression) times smoothed order value."""
    features_df = _build_customer_features(spark, data_dir, cutoff)
    expected_orders = _fit_glm(
        features_df.filter("is_example"), "next_orders", family="poisson"
    )
    inference_df = features_df.filter("NOT is_example")
    global_avg = inference_df.agg(F.sum("spend") / F.sum("orders")).scalar()
    order_value = (col("spend") + global_avg * PRIOR_ORDERS) / (
        col("orders") + PRIOR_ORDERS
    )
    return inference_df.select(
        "customer_id",
        col("next_spend").alias("actual_spend"),
        (expected_orders * order_value).alias("predicted_spend"),
    )


def _build_customer_features(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    """Build features and outcomes for each valid buyer at two snapshot dates.

    The snapshot at `cutoff` is for inference; the one a horizon earlier is for training.
    """
    customers, orders, activities = (
        read_valid(spark, data_dir, feed) for feed in (CUSTOMERS, ORDERS, USER_ACTIVITY)
    )
    snapshot_dates = lit([cutoff - timedelta(HORIZON_DAYS), cutoff])
    keys = ["customer_id", "vantage"]
    age = col("age")
    is_past = age > 0
    in_horizon = age.between(1 - HORIZON_DAYS, 0)

    def with_snapshot_age(events: DataFrame, date_col: str) -> DataFrame:
        exploded = events.withColumn("vantage", explode(snapshot_dates))
        return exploded.withColumn("age", datediff("vantage", date_col))

    def build_decayed_counts(prefix: str) -> list[Column]:
        weights = {days: when(is_past, F.pow(0.5, age / days)) for days in HALF_LIVES}
        return [
            F.sum(weight).alias(f"{prefix}_{days}") for days, weight in weights.items()
        ]

    amount = col("total_amount")
    snapshot_orders = with_snapshot_age(orders, "order_date")
    order_stats = snapshot_orders.groupBy(keys).agg(
        count_if(is_past).alias("orders"),
        F.sum(when(is_past, amount)).cast("double").alias("spend"),
        F.min(when(is_past, age)).alias("days_since_order"),
        F.max(age).alias("days_since_first_order"),
        *build_decayed_counts("orders"),
        count_if(in_horizon).alias("next_orders"),
        sum_or_zero(when(in_horizon, amount)).alias("next_spend"),
    )
    active_days = activities.select(
        "customer_id", to_date("activity_time").alias("day")
    )
    visits = with_snapshot_age(active_days.distinct(), "day").filter(is_past)
    visit_stats = visits.groupBy(keys).agg(
        F.min(age).alias("idle_days"), *build_decayed_counts("visits")
    )

    buyers = order_stats.filter("orders > 0").join(visit_stats, keys, "left")
    features_df = buyers.join(
        customers.select("customer_id"), "customer_id"
    ).withColumns(
        {
            "days_since_seen": least("idle_days", "days_since_order"),
            "is_example": col("vantage") < cutoff,
        }
    )
    return materialize(features_df)


def _fit_glm(train_df: DataFrame, label_col: str, family: str) -> Column:
    """Fit a generalised linear model and return its prediction as a column expression.

    If the label has no variance, there is nothing to fit and the prediction is a constant.
    """
    inputs = [log1p(zeroifnull(feature)) for feature in FEATURES]
    labelled = train_df.select(
        array_to_vector(array(inputs)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    count, mean, variance = labelled.agg(
        F.count("*"), avg("label"), var_pop("label")
    ).first()
    if not variance:
        return lit(((mean or 0.0) * count + 0.5) / (count + 1))

    model = GeneralizedLinearRegression(
        family=family, regParam=L2_PENALTY, tol=1e-4
    ).fit(labelled)
    # Round off floating-point noise from task summation order to keep scores reproducible.
    intercept, *weights = (
        round(float(w), 8) for w in (model.intercept, *model.coefficients)
    )
    linear = sum(
        (value * weight for value, weight in zip(inputs, weights)), lit(intercept)
    )
    return exp(linear) if family == "poisson" else 1 / (1 + exp(-linear))
