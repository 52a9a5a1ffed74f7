"""Change data capture (CDC) queries for received, pending and applied changes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from martwright.functions.dates import (
    ONE_MICROSECOND,
    start_of_day,
    timestamp_ntz_literal,
)
from martwright.functions.text import trim_to_null
from martwright.jobs.star import build_temporary_star
from martwright.operators.changes import (
    as_upserts,
    change_sign,
    change_type,
    compute_net_changes,
)
from martwright.operators.joins import union_all
from martwright.operators.validation import compute_valid_changes
from martwright.plans.intake import pending_rows
from martwright.plans.layers import FACT_SALES
from martwright.plans.readers import read_valid_changes
from martwright.plans.validation import validate
from martwright.session import run_concurrently
from martwright.settings import CUTOFF_DATE
from martwright.sources.change_logs import (
    NUMBERED_FIELDS,
    fields_as_text,
    filter_loaded_after,
    number_fields,
    read_single_delivery,
    read_feed,
    read_feeds,
    union_feeds,
)
from martwright.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_FEEDS,
    USER_ACTIVITY,
    Feed,
    FeedRows,
)
from martwright.storage.progress import encode_watermark, decode_batch_time
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import ingest_new_files

# Maps each star schema load task to the feeds whose valid changes trigger it.
STAR_TASKS = {
    "dim_customers": [CUSTOMERS],
    "dim_products": [PRODUCTS],
    "dim_date": [ORDERS],
    "dim_user_activity": [USER_ACTIVITY],
    "fact_sales": [ORDERS, ORDER_ITEMS],
}


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, deletes and skipped update pre-images per feed and batch."""

    def select_change_columns(df: DataFrame, feed: Feed) -> DataFrame:
        record_id = trim_to_null(feed.key).alias("record_id")
        return df.select("loaded_at", "change_action", "is_update", record_id)

    changes_df = union_feeds(read_feeds(spark, data_dir), select_change_columns)
    return changes_df.groupBy(
        "feed", "loaded_at", change_type().alias("change_type")
    ).agg(count("*").alias("row_count"), count_distinct("record_id").alias("id_count"))


def pending_changes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return the raw rows pending for a consumer whose watermark is just before `cutoff`."""
    bookmark = Warehouse.temporary(spark).bookmark("consumer")
    bookmark.advance(encode_watermark(start_of_day(cutoff) - ONE_MICROSECOND))
    watermark = decode_batch_time(bookmark.position())
    feed_dfs = read_feeds(spark, data_dir)
    return _union_raw_changes(
        {feed: filter_loaded_after(df, watermark) for feed, df in feed_dfs.items()}
    )


def read_pending_changes(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Ingest new files and return the pending raw rows of all batches, without consuming them."""
    ingest_new_files(warehouse, data_dir)
    return _union_raw_changes(pending_rows(warehouse))


def table_changes(spark: SparkSession, data_dir: str, feed: Feed = ORDERS) -> DataFrame:
    """Return a valid table's change stream: net inserts, deletes and update pairs per batch."""
    changes_df = compute_valid_changes(read_feed(spark, data_dir, feed), feed)
    return changes_df.select(
        "loaded_at", feed.key, "change_action", "is_update", *feed.attributes
    )


def consume_valid_changes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Consume the five valid tables' changes just before `cutoff` and after the last batch."""
    warehouse = Warehouse.temporary(spark)
    delivery = read_single_delivery(spark, data_dir)

    def read_changes(feed: Feed, read_no: int) -> DataFrame:
        with read_valid_changes(
            spark, warehouse.location, feed, "report"
        ) as changes_df:
            id_exprs = (
                f"'{feed.name}' AS feed",
                f"{read_no} AS read_no",
                "field_1 AS record_id",
            )
            columns = *id_exprs, "change_action", "is_update", *NUMBERED_FIELDS[1:]
            return materialize(fields_as_text(changes_df, feed).selectExpr(*columns))

    result_dfs = []
    for read_no, available_delivery in enumerate(
        [delivery.before(cutoff), delivery], start=1
    ):
        validate(warehouse, available_delivery)
        result_dfs += run_concurrently(
            spark, [partial(read_changes, feed, read_no) for feed in FEEDS]
        )
    return union_all(*result_dfs)


def fact_sales_changes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return the net changes to the sales fact table from `cutoff` onward.

    Rows inserted and then deleted in that period are excluded. A line that moved to another order
    appears as a delete and an insert.
    """
    fact_table = build_temporary_star(spark, data_dir, SALES_FEEDS)[FACT_SALES]
    id_columns = ["order_id", "order_item_id", "change_action", "is_update"]
    value_columns = [
        "fact_order_key",
        "order_date",
        "quantity",
        "total_amount",
        "gross_amount",
    ]
    pending_df = fact_table.changes().filter(
        col("loaded_at") >= timestamp_ntz_literal(cutoff)
    )
    change_log_df = pending_df.select(
        *id_columns, *value_columns, "updated_at", "version", "loaded_at"
    )
    return compute_net_changes(change_log_df, fact_table.key).select(
        *id_columns, *value_columns, "updated_at"
    )


def raw_orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyless raw orders table from its change log, as distinct rows with counts."""
    change_log_df = read_feed(spark, data_dir, ORDERS)
    deduplicated_df = change_log_df.select(
        "change_seq", *ORDERS.columns, "change_action"
    ).distinct()
    counts_df = deduplicated_df.groupBy(ORDERS.columns).agg(
        F.sum(change_sign()).alias("copies")
    )
    return counts_df.filter("copies > 0")


def task_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch input counts for the ten load tasks, and whether each runs or is skipped.

    Validation tasks count their feed's raw rows. Star schema tasks count only valid records that
    changed, so a batch of redelivered and rejected rows triggers none of them.
    """

    def get_task_inputs(df: DataFrame, feed: Feed) -> DataFrame:
        upserts_df = as_upserts(compute_valid_changes(df, feed))
        return union_all(
            df.selectExpr("loaded_at", "true AS is_raw"),
            upserts_df.selectExpr("loaded_at", "false AS is_raw"),
        )

    is_raw, feed_col = col("is_raw"), col("feed")
    task_filters = {
        f"validate_{feed.name}": is_raw & (feed_col == feed.name) for feed in FEEDS
    }
    for task, feeds in STAR_TASKS.items():
        task_filters[task] = ~is_raw & feed_col.isin([feed.name for feed in feeds])
    count_exprs = [
        count_if(is_input).alias(task) for task, is_input in task_filters.items()
    ]
    batch_counts_df = (
        union_feeds(read_feeds(spark, data_dir), get_task_inputs)
        .groupBy("loaded_at")
        .agg(*count_exprs)
    )
    run_log_df = batch_counts_df.unpivot(
        "loaded_at", list(task_filters), "task", "input_count"
    )
    return run_log_df.withColumn("has_work", col("input_count") > 0)


def _union_raw_changes(feed_dfs: FeedRows) -> DataFrame:
    return union_feeds(feed_dfs, number_fields).select(
        "feed",
        "change_seq",
        *NUMBERED_FIELDS,
        "change_action",
        "is_update",
        "loaded_at",
    )
