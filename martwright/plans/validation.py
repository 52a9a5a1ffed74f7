"""Validate raw rows and route them to the valid and quarantine tables.

Rows are parsed and validated once into the feed's checked table, which is the source for both.
Each of the three tables tracks its own progress, so replaying a delivery is a no-op, and a run
interrupted between writes is completed by the next. The checked table retains every key's position
in the feed, including deletes, so late-arriving rows are applied in feed order.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.changes import is_removal, compute_net_changes
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.sieves import (
    build_bloom_filter,
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from martwright.operators.validation import (
    build_batch_upserts,
    get_rejected_rows,
    validate_rows,
    build_late_upserts,
    get_accepted_rows,
)
from martwright.plans.layers import checked_table, invalid_table, valid_table
from martwright.session import run_concurrently
from martwright.sources.change_logs import (
    Delivery,
    get_latest_batch_time,
    filter_loaded_after,
)
from martwright.sources.feeds import FEEDS, Feed
from martwright.storage.progress import (
    WatermarkStore,
    decode_delivery_number,
    encode_watermark,
    decode_batch_time,
)
from martwright.storage.scratch import materialize, scratch_scope
from martwright.storage.warehouse import Warehouse


def validation_watermark(warehouse: Warehouse, feed: Feed) -> WatermarkStore:
    """Return the watermark store that tracks a feed's latest validated batch time."""
    return warehouse.bookmark(f"validate_{feed.name}")


def get_latest_validated_time(warehouse: Warehouse) -> datetime:
    """Return the warehouse's logical time: the latest validated batch time across all feeds."""
    latest = max(validation_watermark(warehouse, feed).position() for feed in FEEDS)
    return decode_batch_time(latest) or datetime.min


def validate(warehouse: Warehouse, delivery: Delivery) -> None:
    """Validate a delivery and route each row to its valid or quarantine table exactly once."""
    tasks = [
        partial(validate_feed, warehouse, delivery, feed) for feed in delivery.feeds
    ]
    run_concurrently(warehouse.spark, tasks)


def validate_feed(warehouse: Warehouse, delivery: Delivery, feed: Feed) -> None:
    """Validate and route one feed. Writes nothing if all its rows are already processed."""
    route_validated_rows(warehouse, feed)
    validate_new_batches(warehouse, delivery, feed)
    route_validated_rows(warehouse, feed)


def validate_new_batches(warehouse: Warehouse, delivery: Delivery, feed: Feed) -> None:
    """Validate a delivery's unprocessed batches and append them to the feed's checked table."""
    checked = warehouse[checked_table(feed)]
    rows = delivery.feeds[feed]
    if decode_delivery_number(checked.mark) == delivery.number:
        rows = filter_loaded_after(rows, decode_batch_time(checked.mark))
    if latest_batch_time := get_latest_batch_time(rows):
        checked.append(
            validate_rows(rows, feed),
            encode_watermark(latest_batch_time, delivery.number),
        )


def route_validated_rows(warehouse: Warehouse, feed: Feed) -> None:
    """Route new rows from the checked table to the valid and quarantine tables."""
    if latest_batch_time := decode_batch_time(warehouse[checked_table(feed)].mark):
        writers = (merge_accepted, quarantine_rejected)
        run_concurrently(
            warehouse.spark, [partial(writer, warehouse, feed) for writer in writers]
        )
        validation_watermark(warehouse, feed).advance(
            encode_watermark(latest_batch_time)
        )


def merge_accepted(warehouse: Warehouse, feed: Feed) -> None:
    """Merge the newly accepted rows into the valid table.

    For large deliveries, Bloom filters identify keys that occur only once across new and existing
    rows, so those rows can skip the merge comparison.
    """
    checked = warehouse[checked_table(feed)]
    valid = warehouse[valid_table(feed)]
    if valid.mark >= checked.version:
        return
    incoming = get_accepted_rows(checked.appended(valid.mark))
    existing = get_accepted_rows(checked.read(through=valid.mark))
    watermark = decode_batch_time(validation_watermark(warehouse, feed).position())
    has_late_rows = (
        watermark
        and not incoming.filter(
            col("loaded_at") <= timestamp_ntz_literal(watermark)
        ).isEmpty()
    )
    audit_columns = {"load_timestamp": col("loaded_at")}
    inserts = None
    with scratch_scope():
        if checked.is_worth_sifting(after=valid.mark):
            candidate_matches, _ = split_by_bloom_filter(
                existing, valid.key, build_bloom_filter(incoming.select(feed.key))
            )
            duplicate_keys_filter = materialize(
                build_duplicate_bloom_filter(
                    union_all(candidate_matches, incoming).select(feed.key)
                )
            )
            existing, _ = split_by_bloom_filter(
                existing, valid.key, duplicate_keys_filter
            )
            incoming, unique_rows = split_by_bloom_filter(
                incoming, valid.key, duplicate_keys_filter
            )
            inserts = unique_rows.filter(
                ~is_removal() & isnotnull("loaded_at")
            ).withColumns(audit_columns)
        if has_late_rows:
            matched = lookup_join(
                existing, incoming.select(feed.key).distinct(), feed.key, "left_semi"
            )
            valid.merge(
                build_late_upserts(matched, incoming, feed),
                checked.version,
                fresh=inserts,
            )
        else:
            upserts = build_batch_upserts(incoming, feed).withColumns(audit_columns)
            valid.merge(
                upserts, checked.version, set_once=["load_timestamp"], fresh=inserts
            )


def quarantine_rejected(warehouse: Warehouse, feed: Feed) -> None:
    """Append the newly rejected rows to quarantine."""
    checked = warehouse[checked_table(feed)]
    invalid = warehouse[invalid_table(feed)]
    if invalid.mark < checked.version:
        invalid.append(
            get_rejected_rows(checked.appended(invalid.mark), feed), checked.version
        )


def read_changes_since(warehouse: Warehouse, feed: Feed, since: int) -> DataFrame:
    """Return changes to a valid table's business fields after version `since`.

    There is at most one change per key and batch. Later writes may revise a batch that was split
    across deliveries, so changes are netted across writes. Within a single write only updates need
    netting, since an update may have changed only the `load_timestamp`.
    """
    valid = warehouse[valid_table(feed)]
    changes = valid.changes(since).drop("load_timestamp")
    if valid.version == 1:
        return changes
    group_keys = [feed.key, "loaded_at"]
    if valid.version == since + 1:
        updates = materialize(
            compute_net_changes(changes.filter("is_update"), group_keys)
        )
        return union_all(updates, changes.filter("NOT is_update").drop("version"))
    return materialize(compute_net_changes(changes, group_keys))
