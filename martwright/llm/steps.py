"""Helpers for cleaning up and broadcasting an operator's intermediate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from martwright.storage.scratch import create_scratch_folder, scratch_scope

# Broadcast row limit for tables of one or two numeric columns: about 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `build` to shared scratch storage and delete its intermediate tables."""
    path = f"{create_scratch_folder(spark, 'result')}/rows"
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if `ids` is small. Runs a count, so `ids` should be materialized."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
