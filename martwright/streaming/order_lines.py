"""Join order lines to their orders, regardless of which arrives first.

The fact table drops lines that arrive before their order. This job keeps unmatched lines
indefinitely. The change log records each match once, in the delivery that produced it.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.money import MONEY_TYPE
from martwright.operators.changes import diff_states, is_removal
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.validation import accepted
from martwright.session import run_concurrently
from martwright.sources.change_logs import Delivery, get_latest_batch_time
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, Feed
from martwright.storage.keyed_tables import KeyedTable, ids_to_look_up
from martwright.storage.progress import INITIAL_WATERMARK
from martwright.storage.warehouse import TableSpec, Warehouse
from martwright.streaming.runner import (
    EVERY_MINUTE,
    drain_to_temp_warehouse,
    start_feed_stream,
)

LINE_MATCHES = TableSpec(
    "live",
    "line_matches",
    f"""order_item_id string, order_id string, quantity bigint, line_loaded_at timestamp_ntz,
        order_date date, total_amount {MONEY_TYPE}, matched_at timestamp_ntz, waited boolean""",
    key=("order_item_id",),
)


def start_line_matching(
    warehouse: Warehouse, data_dir: str, every: str | None = EVERY_MINUTE
) -> StreamingQuery:
    """Join new lines, and existing lines of new orders, to the orders seen so far."""
    job_warehouse = warehouse.annex("line_matching")
    matches = warehouse[LINE_MATCHES]
    orders = job_warehouse[_first_seen_table(ORDERS)]
    lines = job_warehouse[_first_seen_table(ORDER_ITEMS)]

    def read_new_rows(table: KeyedTable) -> DataFrame:
        changes = table.changes(table.change_rows.version_at(matches.mark))
        return changes.filter(~is_removal()).select(table.columns)

    def process_delivery(delivery: Delivery) -> None:
        batch_time = get_latest_batch_time(union_all(*delivery.feeds.values()))
        tasks = [
            partial(_upsert_first_seen_rows, job_warehouse, delivery, feed, batch_time)
            for feed in delivery.feeds
        ]
        run_concurrently(warehouse.spark, tasks)

        get_order_ids = partial(
            ids_to_look_up,
            column="order_id",
            is_increment=matches.mark > INITIAL_WATERMARK,
        )
        affected_lines = read_new_rows(lines)
        if matches.mark > INITIAL_WATERMARK:
            affected_lines = union_all(
                affected_lines,
                lines.read(matching=get_order_ids(read_new_rows(orders))),
            ).distinct()
        joined_lines = _with_order(
            affected_lines, orders.read(matching=get_order_ids(affected_lines))
        )
        upsert_metadata = {
            "loaded_at": timestamp_ntz_literal(batch_time),
            "is_delete": lit(False),
        }
        matches.merge(joined_lines.withColumns(upsert_metadata), delivery.number)

    return start_feed_stream(
        job_warehouse, data_dir, process_delivery, every, [ORDERS, ORDER_ITEMS]
    )


def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line joined to its order, using the first valid version of both.

    Each row includes the match time and whether the line arrived before its order.
    """
    return drain_to_temp_warehouse(spark, start_line_matching, data_dir)[
        LINE_MATCHES
    ].read()


def _first_seen_table(feed: Feed) -> TableSpec:
    schema = f"{feed.typed_schema}, first_loaded_at timestamp_ntz, change_seq bigint"
    return TableSpec("live", f"first_{feed.name}", schema, key=(feed.key,))


def _upsert_first_seen_rows(
    warehouse: Warehouse, delivery: Delivery, feed: Feed, batch_time: datetime
) -> None:
    """Upsert the earliest valid non-delete row per key, by feed order rather than arrival order."""

    def get_earliest_rows(df: DataFrame) -> DataFrame:
        first_row = F.min(struct("first_loaded_at", "change_seq", *feed.attributes))
        return (
            df.groupBy(feed.key)
            .agg(first_row.alias("first"))
            .select(feed.key, "first.*")
        )

    def compute_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return diff_states(
            existing,
            get_earliest_rows(union_all(existing, incoming)),
            [feed.key],
            batch_time,
        )

    valid_df = accepted(delivery.feeds[feed].filter(~is_removal()), feed)
    earliest_df = get_earliest_rows(
        valid_df.withColumnRenamed("loaded_at", "first_loaded_at")
    )
    warehouse[_first_seen_table(feed)].update(
        earliest_df, compute_changes, delivery.number
    )


def _with_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    is_late_order = col("first_loaded_at") > col("line_loaded_at")
    matched_at = when(
        isnotnull(is_late_order), greatest("first_loaded_at", "line_loaded_at")
    )
    lines = lines.drop("change_seq").withColumnRenamed(
        "first_loaded_at", "line_loaded_at"
    )
    return lookup_join(lines, orders, "order_id").withColumns(
        {"matched_at": matched_at, "waited": is_late_order}
    )
