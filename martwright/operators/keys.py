"""Surrogate key generation without a global sort.

Each batch reserves a block of keys above all earlier blocks. Its new rows are hashed by business
key into a fixed number of buckets (the `lane` column) and numbered within each bucket; the buckets
interleave in the block. Keys therefore depend only on the data, not on partitioning, retries or
how batches are grouped into runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, xxhash64

from martwright.operators.joins import lookup_join

NUM_KEY_BUCKETS = 65_536


def reserve_key_blocks(new_rows: DataFrame, max_reserved_key: int) -> DataFrame:
    """Return one key block per batch, from `first_key` to `last_key`, above `max_reserved_key`.

    A block is large enough even if all rows hash to one bucket, which leaves room for 10^14 rows.
    """
    block_sizes = new_rows.groupBy("loaded_at").agg(
        (count("*") * NUM_KEY_BUCKETS).alias("size")
    )
    last_key = F.sum("size").over(Window.orderBy("loaded_at")) + max_reserved_key
    first_key = last_key - col("size") + 1
    return block_sizes.select(
        "loaded_at", first_key.alias("first_key"), last_key.alias("last_key")
    )


def with_key_bucket(df: DataFrame, record_id: str) -> DataFrame:
    """Add `lane`, the hash bucket of each row's business key."""
    return df.withColumn("lane", pmod(xxhash64(record_id), lit(NUM_KEY_BUCKETS)))


def assign_surrogate_keys(
    df: DataFrame, blocks: DataFrame, record_id: str, key: str, needs_key: str = "true"
) -> DataFrame:
    """Add the surrogate key column `key` from each batch's block; null unless `needs_key` holds.

    The result is partitioned by `lane`, so a window over `lane` and the business key needs no
    further shuffle.
    """
    bucketed = (
        with_key_bucket(df, record_id)
        .repartition("lane")
        .withColumn("is_new", expr(needs_key))
    )
    bucket_window = Window.partitionBy("lane", "loaded_at").orderBy(
        desc("is_new"), record_id
    )
    row_number = F.row_number().over(bucket_window)
    numbered = bucketed.withColumn(
        "offset", (row_number.cast("bigint") - 1) * NUM_KEY_BUCKETS + col("lane")
    )
    with_blocks = lookup_join(numbered, blocks, "loaded_at").filter(
        "NOT is_new OR first_key IS NOT NULL"
    )
    key_expr = f"IF(is_new, first_key + offset, NULL) AS {key}"
    return with_blocks.selectExpr(*df.columns, "lane", key_expr)
