"""High-cardinality aggregation with bounded task sizes.

A plain aggregate holds every key of an input split in memory, and then a fixed fraction of all
keys. These operators first repartition by key, scaling the partition count with the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.storage.scratch import materialize

ROWS_PER_TASK = 1_000_000

# A key is hot if it appears at least HOT_KEY_THRESHOLD times in the sample.
SAMPLE_FRACTION = 0.001
HOT_KEY_THRESHOLD = 20


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition about `row_count` rows so that grouping by `key` needs no further shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *key)


def aggregate_high_cardinality(
    df: DataFrame, key: Sequence[str], measures: Sequence[Column], row_count: int
) -> DataFrame:
    """Compute the exact result of `df.groupBy(key).agg(*measures)` for about `row_count` rows.

    Hot keys would skew the repartitioning, so they are partially aggregated before the shuffle
    instead. Sampling only determines which path a key takes and does not affect the result.
    """
    sample_counts = (
        df.select(*key).sample(SAMPLE_FRACTION, seed=0).groupBy(*key).count()
    )
    key_aliases = [f"common_{name}" for name in key]
    hot_keys = materialize(
        sample_counts.filter(col("count") >= HOT_KEY_THRESHOLD)
        .select(*key)
        .toDF(*key_aliases)
    )
    key_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in zip(key, key_aliases)
    ]
    hot_df, cold_df = (
        df.join(hot_keys, key_conditions, how) for how in ("left_semi", "left_anti")
    )
    repartitioned = repartition_by_key(cold_df, key, row_count)
    return (
        repartitioned.groupBy(*key)
        .agg(*measures)
        .union(hot_df.groupBy(*key).agg(*measures))
    )
