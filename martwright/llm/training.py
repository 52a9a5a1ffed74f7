"""Shared classifier training utilities: bounded stratified sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

# Each bucket (level) of the sampling histogram has about 4% more rows than the previous one.
LEVELS_PER_DOUBLING = 16

NEWTON_STEPS = 100


def sample_per_label(df: DataFrame, budget: int, cost: Column) -> DataFrame:
    """Sample rows per `label` up to a total `cost` of `budget`, keeping all rows if they fit.

    Rows are sampled by the hash of their `doc_id`, so the result does not depend on partitioning.
    A label's first hash bucket is included even if it exceeds the budget. `weight` is the inverse
    of the label's sampling fraction. Rows with a null label are dropped.
    """
    doc_hash = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
    bucketed = df.filter(isnotnull("label")).withColumn(
        "level", floor(log2(doc_hash + 1) * LEVELS_PER_DOUBLING)
    )
    histogram = bucketed.groupBy("label", "level").agg(
        F.sum(cost).alias("cost"), count("*").alias("n")
    )
    label_window = Window.partitionBy("label")
    running_window = label_window.orderBy("level")
    fits = (F.sum("cost").over(running_window) <= budget) | (
        row_number().over(running_window) == 1
    )
    limits = (
        histogram.withColumns({"fits": fits, "total": F.sum("n").over(label_window)})
        .filter("fits")
        .groupBy("label")
        .agg(
            F.max("level").alias("last_level"),
            (F.max("total") / F.sum("n")).alias("weight"),
        )
    )
    sample = lookup_join(
        bucketed, materialize(limits), "label", "inner", expr("level <= last_level")
    )
    return sample.drop("level", "last_level")


def sample_labels(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to `max_per_label` documents per label, returning `doc_id`, `label` and `weight`.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return sample_per_label(deduplicated, max_per_label, lit(1))


def fit_logistic(
    features: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression using Newton's method.

    Return the `w` minimising `sum(sample_weights * log1p(exp(-features @ w))) + penalty * w @ w / 2`.
    Each row of `features` must be signed by its label, so a positive margin is a correct prediction.
    """

    def loss(w: np.ndarray) -> float:
        return sample_weights @ np.logaddexp(0, -(features @ w)) + penalty * w @ w / 2

    w = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, features @ w))
        gradient = penalty * w - features.T @ (sample_weights * error_prob)
        hessian = (
            features.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(w)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(w - step) > loss(w):
            step /= 2
        w -= step
    return w


def sigmoid(value: Column) -> Column:
    """Apply the logistic function, mapping `value` to the range 0 to 1."""
    return 1 / (1 + exp(-value))
