"""Running totals and ranks over groups too large for one task.

A window function sorts each group in a single task. These operators range-partition the rows,
compute within each partition, and add the total of the preceding partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, zeroifnull

from martwright.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in `totals`.

    `order_by` must have no ties within a group, and the `partition_by` columns must be non-null.
    """
    # Range bounds are sampled, so materialize to give both consumers the same partitioning.
    repartitioned = df.repartitionByRange(*partition_by, *order_by)
    with_range_ids = materialize(
        repartitioned.withColumn("range_no", spark_partition_id())
    )
    range_key = [*partition_by, "range_no"]

    preceding_window = Window.partitionBy(*partition_by).orderBy("range_no")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = with_range_ids.groupBy(range_key).agg(
        *[
            zeroifnull(F.sum(F.sum(value)).over(preceding_window)).alias(
                f"{name}_carried"
            )
            for name, value in totals.items()
        ]
    )

    running_window = Window.partitionBy(range_key).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        (F.sum(value).over(running_window) + col(f"{name}_carried")).alias(name)
        for name, value in totals.items()
    ]
    return with_range_ids.join(offsets, range_key).select(*df.columns, *running_totals)


def compute_rank_offsets(
    df: DataFrame, partition_by: str, value_column: str, order_by: Column
) -> DataFrame:
    """Return `ahead`, the number of rows sorting strictly before each distinct value in a group.

    Ties are aggregated first, so even a heavily repeated value is reduced to one row.
    """
    value_counts = df.groupBy(partition_by, value_column).agg(count("*").alias("tied"))
    running_counts = with_running_totals(
        value_counts, [order_by], {"reached": col("tied")}, [partition_by]
    )
    return running_counts.selectExpr(
        partition_by, value_column, "reached - tied AS ahead"
    )
