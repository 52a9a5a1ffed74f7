"""Sessionization of customer activity with a 30-minute inactivity gap."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    hour,
    minute,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.changes import change_type, diff_states, insert_unseen
from martwright.operators.joins import lookup_join
from martwright.operators.validation import accepted
from martwright.sources.change_logs import Delivery, get_latest_batch_time
from martwright.sources.feeds import USER_ACTIVITY
from martwright.storage.warehouse import TableSpec, Warehouse
from martwright.streaming.runner import (
    EVERY_MINUTE,
    drain_to_temp_warehouse,
    start_feed_stream,
)

SESSION_GAP_MINUTES = 30

SEEN_EVENTS = TableSpec(
    "live",
    "session_events",
    USER_ACTIVITY.typed_schema,
    key=tuple(USER_ACTIVITY.columns),
)

SESSIONS = TableSpec(
    "live",
    "sessions",
    """customer_id string, session_start timestamp_ntz, session_end timestamp_ntz,
       activities bigint, views bigint, purchases bigint""",
    key=("customer_id", "session_start"),
)


def start_sessions(
    warehouse: Warehouse, data_dir: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Deduplicate incoming events and merge them into nearby stored sessions."""
    job_warehouse = warehouse.annex("sessions")
    sessions_table = warehouse[SESSIONS]
    seen_table = job_warehouse[SEEN_EVENTS]

    def apply_delivery(delivery: Delivery) -> None:
        activity_df = delivery.feeds[USER_ACTIVITY]
        inserts = accepted(activity_df.filter(change_type() == "INSERT"), USER_ACTIVITY)
        events = inserts.groupBy(seen_table.key).agg(
            F.min("loaded_at").alias("loaded_at")
        )
        seen_table.update(
            events, partial(insert_unseen, key=seen_table.key), delivery.number
        )

        def compute_session_changes(
            stored_df: DataFrame, new_partial_sessions: DataFrame
        ) -> DataFrame:
            nearby_df = _find_nearby_sessions(stored_df, new_partial_sessions)
            merged_df = merge_partial_sessions(
                nearby_df.unionByName(new_partial_sessions)
            )
            return diff_states(
                nearby_df,
                merged_df,
                sessions_table.key,
                get_latest_batch_time(activity_df),
            )

        partial_sessions = build_partial_sessions(
            seen_table.changes(sessions_table.mark)
        )
        sessions_table.update(
            partial_sessions,
            compute_session_changes,
            seen_table.version,
            match_on=["customer_id"],
        )

    return start_feed_stream(
        job_warehouse, data_dir, apply_delivery, every, [USER_ACTIVITY]
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, built from inserted events. A late event can merge two sessions."""
    return drain_to_temp_warehouse(spark, start_sessions, data_dir)[SESSIONS].read()


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's events into 30-minute tumbling windows, which never span sessions.

    This leaves at most 48 rows per customer per day for `merge_partial_sessions` to sort.
    """
    minute_of_day = hour("activity_time") * 60 + minute("activity_time")
    time_bucket = struct(
        to_date("activity_time"), floor(minute_of_day / SESSION_GAP_MINUTES)
    )
    single_event_sessions = events.selectExpr(
        "*",
        "activity_time AS session_start",
        "activity_time AS session_end",
        "1 AS activities",
        "int(activity_type = 'view') AS views",
        "int(activity_type = 'purchase') AS purchases",
    )
    return _aggregate_sessions(single_event_sessions, time_bucket)


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each customer's partial sessions that are separated by at most the session gap."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timed_out = col("session_start") > previous_end + expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    flagged_df = partial_sessions.withColumn("timed_out", timed_out)
    return _aggregate_sessions(flagged_df, count_if("timed_out").over(customer_window))


def _find_nearby_sessions(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return sessions sharing a customer and date with a partial session padded by the session gap."""

    def explode_by_day(df: DataFrame, margin_minutes: int) -> DataFrame:
        margin = expr(f"INTERVAL {margin_minutes} MINUTES")
        bounds = col("session_start") - margin, col("session_end") + margin
        return df.withColumn("day", explode(sequence(*map(to_date, bounds))))

    affected_days = explode_by_day(partial_sessions, SESSION_GAP_MINUTES).select(
        "customer_id", "day"
    )
    return (
        lookup_join(
            explode_by_day(sessions, 0),
            affected_days,
            affected_days.columns,
            "left_semi",
        )
        .drop("day")
        .distinct()
    )


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    grouped = partial_sessions.withColumn("group", group_key).groupBy(
        "customer_id", "group"
    )
    return grouped.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in ("activities", "views", "purchases")],
    ).drop("group")
