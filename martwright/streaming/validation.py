"""Streaming validation of all five feeds, with a log of per-batch metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.changes import change_type
from martwright.operators.joins import union_all
from martwright.plans.layers import checked_table, valid_table
from martwright.plans.validation import validate
from martwright.sources.change_logs import Delivery
from martwright.sources.feeds import Feed
from martwright.storage.progress import encode_watermark
from martwright.storage.warehouse import TableSpec, Warehouse
from martwright.streaming.runner import (
    EVERY_MINUTE,
    drain_to_temp_warehouse,
    start_feed_stream,
)

# Maps each log metric to the event types it counts.
EVENTS_BY_METRIC = {
    "rows_read": ["accepted", "rejected"],
    "rows_rejected": ["rejected"],
    "inserted": ["INSERT"],
    "updated": ["UPDATE"],
    "deleted": ["DELETE"],
}

VALIDATION_LOG = TableSpec(
    "control",
    "validation_log",
    "feed string, loaded_at timestamp_ntz, "
    + ", ".join(f"{metric} bigint" for metric in EVENTS_BY_METRIC),
)


def start_validation(
    warehouse: Warehouse, data_dir: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Keep the valid and quarantine tables up to date, skipping feeds with no new rows."""

    def apply_delivery(delivery: Delivery) -> None:
        validate(warehouse, delivery)
        events = union_all(
            *[
                _build_validation_events(warehouse, delivery, feed)
                for feed in delivery.feeds
            ]
        )
        counts = [
            count_if(col("event").isin(types)).alias(metric)
            for metric, types in EVENTS_BY_METRIC.items()
        ]
        log_entries = events.groupBy("feed", "loaded_at").agg(*counts)
        warehouse[VALIDATION_LOG].append(log_entries, delivery.number)

    return start_feed_stream(warehouse, data_dir, apply_delivery, every)


def validation_log(warehouse: Warehouse) -> DataFrame:
    """Aggregate log entries by feed and batch, adding a running total of `valid_rows`."""
    grouped = warehouse[VALIDATION_LOG].read().groupBy("feed", "loaded_at")
    batch_metrics = grouped.agg(
        *[F.sum(metric).alias(metric) for metric in EVENTS_BY_METRIC]
    )
    net_change = col("inserted") - col("deleted")
    cumulative_window = Window.partitionBy("feed").orderBy("loaded_at")
    return batch_metrics.withColumn(
        "valid_rows", F.sum(net_change).over(cumulative_window)
    )


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read, rejected, inserted, updated and deleted counts per feed and batch."""
    return validation_log(drain_to_temp_warehouse(spark, start_validation, data_dir))


def _build_validation_events(
    warehouse: Warehouse, delivery: Delivery, feed: Feed
) -> DataFrame:
    """Return one event per validation result in the delivery and per change to the valid table."""
    checked = warehouse[checked_table(feed)]
    valid = warehouse[valid_table(feed)]
    previous_version = checked.version_at(
        encode_watermark(datetime.max, delivery.number - 1)
    )
    changes = valid.changes(valid.change_rows.version_at(previous_version))
    events = union_all(
        checked.appended(previous_version).selectExpr("loaded_at", "verdict AS event"),
        changes.select("loaded_at", change_type().alias("event")),
    )
    return events.withColumn("feed", lit(feed.name))
