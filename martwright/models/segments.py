"""Cluster customers by recency, frequency and monetary value (RFM) instead of using fixed tiers."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from martwright.analytics.customers import compute_rfm_metrics
from martwright.settings import AS_OF
from martwright.storage.scratch import materialize

NUM_SEGMENTS = 5

# Direction of each RFM metric: 1 if a higher value means a more valuable customer, otherwise -1.
RFM_SIGNS = {"recency_days": -1, "frequency": 1, "monetary": 1}


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each buyer a k-means segment, numbered from 0 in ascending order of customer value.

    The features are log(1 + metric) for each RFM metric, standardised to mean 0 and variance 1.
    """
    rfm_df = materialize(compute_rfm_metrics(spark, data_dir, as_of))
    features = _standardise_log_features(rfm_df)
    if not features:
        return rfm_df.withColumn("segment", lit(0))

    train_df = rfm_df.withColumn("features", array_to_vector(array(*features.values())))
    # One initialisation step per segment finds every cluster, even if most feature vectors are equal.
    model = KMeans(
        k=NUM_SEGMENTS, initSteps=NUM_SEGMENTS, maxIter=100, tol=5e-3, seed=0
    ).fit(train_df)
    scores = [
        center @ [RFM_SIGNS[metric] for metric in features]
        for center in model.clusterCenters()
    ]
    ranked_clusters = lit(sorted(range(len(scores)), key=scores.__getitem__))
    segment = array_position(ranked_clusters, col("prediction")) - 1
    return model.transform(train_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )


def _standardise_log_features(rfm_df: DataFrame) -> dict[str, Column]:
    """Return the z-score of each log-transformed RFM metric, omitting constant metrics."""
    log_metrics = {metric: log1p(metric) for metric in RFM_SIGNS}
    stats = [
        struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_metrics.values()
    ]
    return {
        metric: (log_metrics[metric] - mean) / stddev
        for metric, (mean, stddev, has_variance) in zip(
            log_metrics, rfm_df.agg(*stats).first()
        )
        if has_variance
    }
