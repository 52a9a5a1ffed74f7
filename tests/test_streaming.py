"""Test streaming queries across multiple deliveries, restarts and failures."""

from datetime import datetime

import pytest

from martwright.plans.layers import DIM_CUSTOMERS, valid_table
from martwright.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, USER_ACTIVITY
from martwright.streaming import hourly_activity, order_lines, star
from martwright.streaming.validation import start_validation, validation_log
from tests.samples import parse_batch, between, write_feeds
from tests.support import format_rows

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))


def test_running_stream_ingests_new_files_without_dropping_late_data(
    warehouse, tmp_path
):
    feeds_dir = tmp_path / "feeds"
    data_dir = write_feeds(
        feeds_dir, {CUSTOMERS: parse_batch(TUESDAY, "1,ann,oslo,2020-01-01")}
    )
    query = star.start_curation(warehouse, data_dir, every="1 second")
    try:
        query.processAllAvailable()
        write_feeds(feeds_dir, {CUSTOMERS: parse_batch(MONDAY, "2,bo,rome,2020-01-01")})
        query.processAllAvailable()
    finally:
        query.stop()
    assert format_rows(warehouse[DIM_CUSTOMERS].read(), "name", "effective_from") == [
        "Ann|2024-01-02 00:00:00",
        "Bo|2024-01-01 00:00:00",
    ]
    assert warehouse[valid_table(ORDERS)].mark == 0


def test_order_line_is_buffered_until_order_arrives_and_matched_once(
    warehouse, tmp_path
):
    deliveries = [
        {ORDER_ITEMS: parse_batch(MONDAY, "early,o,p,1;alone,never,p,1")},
        {
            ORDERS: parse_batch(TUESDAY, "o,c,2024-01-01,5"),
            ORDER_ITEMS: parse_batch(TUESDAY, "early,o,p,9"),
        },
        {
            ORDERS: parse_batch(WEDNESDAY, "o,c,2024-01-01,6"),
            ORDER_ITEMS: parse_batch(WEDNESDAY, "late,o,p,2"),
        },
    ]
    for delivery in deliveries:
        data_dir = write_feeds(tmp_path / "feeds", delivery)
        order_lines.start_line_matching(
            warehouse, data_dir, every=None
        ).awaitTermination()
    emitted_df = (
        warehouse[order_lines.LINE_MATCHES].changes().filter("matched_at IS NOT NULL")
    )
    columns = ["order_item_id", "quantity", "total_amount", "waited"]
    assert format_rows(emitted_df, *columns) == [
        "early|1|5.00|True",
        "late|2|5.00|False",
    ]

    write_feeds(tmp_path / "feeds", {ORDERS: parse_batch(MONDAY, "o,c,2024-01-01,4")})
    order_lines.start_line_matching(warehouse, data_dir, every=None)
    matches_df = (
        warehouse[order_lines.LINE_MATCHES].read().filter("order_item_id = 'early'")
    )
    assert format_rows(matches_df, *columns, "matched_at") == [
        "early|1|4.00|False|2024-01-01 00:00:00"
    ]


def test_stream_can_start_with_empty_source(warehouse, tmp_path):
    for delivery in ({}, {ORDERS: parse_batch(MONDAY, "1,c,2020-01-01,5;2,c,,5")}):
        data_dir = write_feeds(tmp_path / "feeds", delivery)
        start_validation(warehouse, data_dir, every=None).awaitTermination()
    assert format_rows(validation_log(warehouse)) == [
        "orders|2024-01-01 00:00:00|2|1|1|0|0|1"
    ]


def test_hourly_counts_are_stored_per_batch_and_not_reverted_by_late_data(
    warehouse, tmp_path
):
    newer_rows = parse_batch(TUESDAY, "~a1,c,view,2024-01-01;a2,c,purchase,2024-01-01")
    newer_rows += parse_batch(WEDNESDAY, "a3,d,purchase,2024-01-01")
    for rows in (
        newer_rows,
        parse_batch(MONDAY, "a1,c,view,2024-01-01;a2,c,view,2024-01-01"),
    ):
        data_dir = write_feeds(tmp_path / "feeds", {USER_ACTIVITY: rows})
        hourly_activity.start_hourly_activity(warehouse, data_dir, every=None)
    hourly_table = warehouse[hourly_activity.HOURLY_ACTIVITY]
    assert format_rows(hourly_table.read().drop("hour_start")) == ["purchase|2|2"]
    inserts_df = hourly_table.changes().filter("change_action = 'INSERT'")
    assert format_rows(inserts_df.selectExpr("day(loaded_at)", "activities")) == [
        "2|1",
        "3|2",
    ]
