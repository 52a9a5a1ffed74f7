"""Jobs that validate the feeds and return the valid records and quarantined rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.operators.joins import union_all
from martwright.operators.sieves import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from martwright.operators.validation import VALID, get_accepted_rows
from martwright.plans.intake import consume_pending
from martwright.plans.layers import checked_table, invalid_table, valid_table
from martwright.plans.replay import NUMERIC_FEEDS, replay_rejected
from martwright.plans.validation import (
    validate_new_batches,
    quarantine_rejected,
    validate,
)
from martwright.session import run_concurrently
from martwright.sources.change_logs import (
    NUMBERED_FIELDS,
    fields_as_text,
    read_single_delivery,
    union_feeds,
)
from martwright.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import ingest_new_files


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid customers: ID, name and signup date required; names and cities title-cased."""
    return _build_valid_table(spark, data_dir, CUSTOMERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid products, with an ID, name, title-cased category and non-negative price."""
    return _build_valid_table(spark, data_dir, PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders, with an ID, customer ID, date and non-negative total."""
    return _build_valid_table(spark, data_dir, ORDERS)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines, with all three IDs and a quantity that rounds to at least 1."""
    return _build_valid_table(spark, data_dir, ORDER_ITEMS)


def validate_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid activities, with an ID, customer ID, lowercased type and timestamp."""
    return _build_valid_table(spark, data_dir, USER_ACTIVITY)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected row from the five feeds, with its batch time and first failed rule.

    Duplicates and deletes of invalid rows are also logged. Later corrections do not remove entries.
    """
    warehouse = Warehouse.temporary(spark)
    delivery = read_single_delivery(spark, data_dir)

    def validate_and_quarantine(feed: Feed) -> None:
        validate_new_batches(warehouse, delivery, feed)
        quarantine_rejected(warehouse, feed)

    run_concurrently(spark, [partial(validate_and_quarantine, feed) for feed in FEEDS])
    return _read_quarantined_rows(warehouse)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows recovered by stripping `$` and commas, with their merge outcomes."""
    warehouse = Warehouse.temporary(spark)
    validate(warehouse, read_single_delivery(spark, data_dir, NUMERIC_FEEDS))
    return replay_all(warehouse)


def replay_all(warehouse: Warehouse) -> DataFrame:
    """Run `replay_rejected` per numeric feed and union the results with a leading `feed` column."""
    replay_tasks = [partial(replay_rejected, warehouse, feed) for feed in NUMERIC_FEEDS]
    outcomes_by_feed = dict(
        zip(NUMERIC_FEEDS, run_concurrently(warehouse.spark, replay_tasks))
    )
    return union_feeds(outcomes_by_feed, lambda df, _: df)


def validate_available(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Validate all unconsumed files, regardless of age, and union the valid and quarantine tables.

    Each valid record has its cleaned fields as strings and the batch time of its last accepted row.
    """
    warehouse = Warehouse(spark, location)
    ingest_new_files(warehouse, data_dir)
    consume_pending(warehouse, partial(validate, warehouse))

    def add_latest_batch_time(df: DataFrame, feed: Feed) -> DataFrame:
        checked = warehouse[checked_table(feed)]
        single_row_dfs = []
        accepted_df = get_accepted_rows(checked.read())
        if checked.is_worth_sifting():
            # For a key with a single accepted row, the insert time is also the latest batch time.
            duplicate_filter = build_duplicate_bloom_filter(
                accepted_df.select(feed.key)
            )
            accepted_df, _ = split_by_bloom_filter(
                accepted_df, [feed.key], duplicate_filter
            )
            df, unique_df = split_by_bloom_filter(df, [feed.key], duplicate_filter)
            single_row_dfs.append(
                unique_df.withColumn("loaded_at", col("load_timestamp"))
            )
        latest_batches_df = accepted_df.groupBy(feed.key).agg(
            F.max("loaded_at").alias("loaded_at")
        )
        return fields_as_text(
            union_all(df.join(latest_batches_df, feed.key), *single_row_dfs), feed
        )

    valid_df = union_feeds(
        {feed: warehouse[valid_table(feed)].read() for feed in FEEDS},
        add_latest_batch_time,
    )
    column_renames = {"error_message": "record_status", "load_timestamp": "loaded_at"}
    rejected_df = _read_quarantined_rows(warehouse).withColumnsRenamed(column_renames)
    combined_df = union_all(
        valid_df.withColumn("record_status", lit(VALID)), rejected_df
    )
    return combined_df.select("feed", "record_status", *NUMBERED_FIELDS, "loaded_at")


def _read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    df = union_feeds(
        {feed: warehouse[invalid_table(feed)].read() for feed in FEEDS}, fields_as_text
    )
    return df.select("feed", *NUMBERED_FIELDS, "load_timestamp", "error_message")


def _build_valid_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    validate(warehouse, read_single_delivery(spark, data_dir, [feed]))
    return warehouse[valid_table(feed)].read()
