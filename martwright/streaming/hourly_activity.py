"""Incremental hourly activity counts that reflect updates and deletes.

A distinct count alone cannot handle retractions, so an intermediate table counts activities per
customer, hour and type. Deleting a row from that table decrements the hour's customer count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import hour_start
from martwright.operators.changes import change_sign, merge_changes
from martwright.operators.joins import union_all
from martwright.plans.layers import valid_table
from martwright.plans.validation import validate
from martwright.sources.change_logs import Delivery
from martwright.sources.feeds import USER_ACTIVITY
from martwright.storage.keyed_tables import KeyedTable
from martwright.storage.warehouse import TableSpec, Warehouse
from martwright.streaming.runner import (
    EVERY_MINUTE,
    drain_to_temp_warehouse,
    start_feed_stream,
)

CUSTOMER_HOURS = TableSpec(
    "live",
    "customer_hours",
    "hour_start timestamp_ntz, activity_type string, customer_id string, activities bigint",
    key=("hour_start", "activity_type", "customer_id"),
)

HOURLY_ACTIVITY = TableSpec(
    "live",
    "hourly_activity",
    "hour_start timestamp_ntz, activity_type string, activities bigint, customers bigint",
    key=("hour_start", "activity_type"),
)


def start_hourly_activity(
    warehouse: Warehouse, data_dir: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Validate new activity and store the updated counts for each batch."""
    job_warehouse = warehouse.annex("hourly_activity")
    by_hour = warehouse[HOURLY_ACTIVITY]
    valid_activity = job_warehouse[valid_table(USER_ACTIVITY)]
    by_customer = job_warehouse[CUSTOMER_HOURS]

    def process_delivery(delivery: Delivery) -> None:
        validate(job_warehouse, delivery)

        changes = valid_activity.changes(by_customer.mark)
        hourly_changes = changes.withColumn("hour_start", hour_start("activity_time"))
        _apply_count_deltas(
            by_customer, hourly_changes, {"activities": lit(1)}, valid_activity.version
        )

        measures = {"activities": col("activities"), "customers": lit(1)}
        _apply_count_deltas(
            by_hour, by_customer.changes(by_hour.mark), measures, by_customer.version
        )

    return start_feed_stream(
        job_warehouse, data_dir, process_delivery, every, [USER_ACTIVITY]
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid activity counts and exact distinct customer counts per clock hour and type."""
    return drain_to_temp_warehouse(spark, start_hourly_activity, data_dir)[
        HOURLY_ACTIVITY
    ].read()


def _apply_count_deltas(
    table: KeyedTable,
    changes: DataFrame,
    measures: Mapping[str, Column],
    watermark: int,
) -> None:
    """Add each batch's signed deltas to the counts and delete groups with no activities left."""

    def compute_changes(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(table.key).orderBy(
            asc_nulls_first("loaded_at")
        )
        counts = union_all(existing, deltas).withColumns(
            {c: F.sum(c).over(running_window) for c in measures}
        )
        upserts = counts.dropna(subset="loaded_at").selectExpr(
            "*", "activities = 0 AS is_delete"
        )
        return merge_changes(existing, upserts, table.key)

    delta_aggs = [
        F.sum(change_sign() * measure).alias(name) for name, measure in measures.items()
    ]
    table.update(
        changes.groupBy(*table.key, "loaded_at").agg(*delta_aggs),
        compute_changes,
        watermark,
    )
