"""Emit an event whenever a customer's engagement status changes, including through inactivity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.grades import ENGAGEMENT_THRESHOLDS, engagement_status
from martwright.operators.changes import is_removal, merge_changes
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.validation import accepted
from martwright.sources.change_logs import Delivery, get_latest_batch_time
from martwright.sources.feeds import USER_ACTIVITY
from martwright.storage.keyed_tables import KeyedTable
from martwright.storage.progress import (
    decode_delivery_number,
    encode_watermark,
    decode_batch_time,
)
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import TableSpec, Warehouse
from martwright.streaming.runner import (
    EVERY_MINUTE,
    drain_to_temp_warehouse,
    start_feed_stream,
)

ENGAGEMENT = TableSpec(
    "live",
    "engagement",
    "customer_id string, engagement_status string, last_activity_time timestamp_ntz",
    key=("customer_id",),
)

STATUS_EVENTS = TableSpec(
    "live",
    "status_events",
    """customer_id string, loaded_at timestamp_ntz, previous_status string,
       engagement_status string, last_activity_time timestamp_ntz""",
)


def start_engagement_status(
    warehouse: Warehouse, data_dir: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Keep each customer's status up to date, and append an event whenever it changes.

    Events are never retracted, so late-arriving activity takes effect at the last processed batch.
    """
    customers = warehouse[ENGAGEMENT]
    events = warehouse[STATUS_EVENTS]

    def process_delivery(delivery: Delivery) -> None:
        if decode_delivery_number(customers.mark) < delivery.number:
            effective_time = greatest(
                "loaded_at",
                timestamp_ntz_literal(
                    decode_batch_time(customers.mark) or datetime.min
                ),
            )
            activity = delivery.feeds[USER_ACTIVITY].withColumn(
                "loaded_at", effective_time
            )
            _update_statuses(customers, activity, delivery.number)
        events.append(
            _extract_status_events(customers.changes(events.mark)), customers.version
        )

    return start_feed_stream(
        warehouse.annex("engagement"),
        data_dir,
        process_delivery,
        every,
        [USER_ACTIVITY],
    )


def stream_engagement_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and batch in which their engagement status changed."""
    return drain_to_temp_warehouse(spark, start_engagement_status, data_dir)[
        STATUS_EVENTS
    ].read()


def _update_statuses(
    customers: KeyedTable, activity: DataFrame, delivery_number: int
) -> None:
    """Recompute the status of customers with new activity or an expired status."""
    next_batches = materialize(_find_next_batches(activity))
    first_batch_time = next_batches.agg(F.min("due_at")).first()[0]
    last_batch_time = get_latest_batch_time(activity)

    def carry_forward(existing: DataFrame) -> DataFrame:
        return existing.drop("engagement_status").withColumn(
            "loaded_at", timestamp_ntz_literal(first_batch_time)
        )

    def compute_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        checks = _build_status_checks(
            union_all(incoming, carry_forward(existing)), next_batches
        )
        upserts = checks.withColumns(
            {
                "engagement_status": _engagement_status_at(col("loaded_at")),
                "is_delete": lit(False),
            }
        )
        return merge_changes(existing, upserts, customers.key)

    valid_activity = accepted(activity.filter(~is_removal()), USER_ACTIVITY)
    latest_activity = valid_activity.groupBy("customer_id", "loaded_at").agg(
        F.max("activity_time").alias("last_activity_time")
    )
    expired = customers.read().filter(
        _engagement_status_at(timestamp_ntz_literal(last_batch_time))
        != col("engagement_status")
    )
    customers.update(
        union_all(latest_activity, carry_forward(expired)),
        compute_changes,
        encode_watermark(last_batch_time, delivery_number),
    )


def _engagement_status_at(as_of: Column) -> Column:
    return engagement_status(datediff(to_date(as_of), to_date("last_activity_time")))


def _find_next_batches(df: DataFrame) -> DataFrame:
    """Map each `due_day` in the batches' date range to the first batch on or after that day."""
    days = df.groupBy(to_date("loaded_at").alias("day")).agg(
        F.min("loaded_at").alias("due_at")
    )
    range_start = coalesce(lag("day").over(Window.orderBy("day")) + 1, "day")
    date_ranges = days.withColumn("due_days", sequence(range_start, "day"))
    return date_ranges.select(explode("due_days").alias("due_day"), "due_at")


def _build_status_checks(activity: DataFrame, next_batches: DataFrame) -> DataFrame:
    """Return the batches where a customer's status can change, with their last activity as of each.

    These are the batches with activity for the customer and, after each one, the first batch past
    every inactivity threshold. This avoids a cross join of customers and batches.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("loaded_at")
    intervals = activity.groupBy("customer_id", "loaded_at").agg(
        F.max(F.max("last_activity_time"))
        .over(customer_window)
        .alias("last_activity_time"),
        lead("loaded_at").over(customer_window).alias("seen_again_at"),
    )
    last_activity_date = to_date("last_activity_time")
    due_days = array(
        [last_activity_date + (limit + 1) for _, limit in ENGAGEMENT_THRESHOLDS]
    )
    in_activity_gap = expr(
        "due_at > loaded_at AND (seen_again_at IS NULL OR due_at < seen_again_at)"
    )
    deadlines = intervals.withColumn("due_day", explode(due_days))
    expirations = lookup_join(
        deadlines, next_batches, "due_day", "inner", provided=in_activity_gap
    )
    return union_all(
        intervals.select("customer_id", "last_activity_time", "loaded_at"),
        expirations.selectExpr(
            "customer_id", "last_activity_time", "due_at AS loaded_at"
        ).distinct(),
    )


def _extract_status_events(changes: DataFrame) -> DataFrame:
    """Return one row per status transition in the customer change log."""
    status = col("engagement_status")
    status_pairs = changes.groupBy("customer_id", "loaded_at").agg(
        F.max(when(is_removal(), status)).alias("previous_status"),
        F.max(when(~is_removal(), status)).alias("engagement_status"),
        F.max("last_activity_time").alias("last_activity_time"),
    )
    return status_pairs.filter("previous_status IS DISTINCT FROM engagement_status")
