"""Tests for split and late-arriving batches, lagging readers, replays and deletes."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from martwright.jobs.validation import validate_available
from martwright.plans import layers
from martwright.plans.maintenance import take_snapshots
from martwright.plans.readers import read_valid_changes
from martwright.plans.replay import replay_rejected
from martwright.plans.runs import load_pending, load_star
from martwright.plans.validation import validate
from martwright.sources.change_logs import Delivery, read_feeds
from martwright.sources.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from martwright.streaming.runner import TRIGGER_BYTES_SETTING
from martwright.streaming.star import start_curation
from martwright.streaming.validation import start_validation
from tests.samples import (
    parse_batch,
    between,
    split_round_robin,
    generate_messy_feeds,
    write_feeds,
)
from tests.support import (
    assert_matches_reference,
    get_file_mtimes,
    reopen_warehouse,
    settings,
    format_rows,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))

VALID = [
    "valid_customers",
    "valid_products",
    "valid_orders",
    "valid_lines",
    "valid_activities",
]


@pytest.fixture
def delivery(spark, tmp_path):
    def make_delivery(number, feeds):
        data_dir = write_feeds(tmp_path / str(number), feeds)
        return Delivery(number, read_feeds(spark, data_dir, feeds))

    return make_delivery


def test_split_and_late_batches_produce_same_tables_as_complete_batches(
    spark, warehouse, tmp_path
):
    """Alternate batch and streaming runs against the same warehouse."""
    history = generate_messy_feeds()
    first_half, second_half = split_round_robin(between(history, 3, 7), ways=2)
    data_dir = write_feeds(tmp_path / "feeds", first_half)
    validate_available(spark, data_dir, warehouse.location)
    write_feeds(tmp_path / "feeds", second_half)
    start_validation(reopen_warehouse(warehouse), data_dir, every=None)
    write_feeds(tmp_path / "feeds", between(history, 0, 2))
    actual_df = validate_available(spark, data_dir, warehouse.location)

    assert_matches_reference(actual_df, "valid_and_quarantined_rows", data_dir)
    for feed, name in zip(FEEDS, VALID):
        assert_matches_reference(
            warehouse[layers.valid_table(feed)].read(), name, data_dir
        )

    load_pending(warehouse)
    current_df = warehouse[layers.DIM_CUSTOMERS].read().filter("is_current")
    dimensions = {
        CUSTOMERS: current_df,
        PRODUCTS: warehouse[layers.DIM_PRODUCTS].read(),
    }
    for feed, dim_df in dimensions.items():
        valid_df = warehouse[layers.valid_table(feed)].read()
        assert format_rows(dim_df, *feed.columns) == format_rows(
            valid_df, *feed.columns
        )
        assert (
            len(set(format_rows(dim_df, dim_df.columns[0])) - {"-"}) == valid_df.count()
        )


def test_star_schema_loads_split_and_late_batches(warehouse, delivery):
    city_changes = parse_batch(TUESDAY, "c,ann,oslo,2020-01-01;c,ann,rome,2020-01-01")
    oslo, rome = split_round_robin({CUSTOMERS: city_changes}, ways=2)
    late_batch = {
        ORDERS: parse_batch(MONDAY, "o,c,2024-01-01,1"),
        ORDER_ITEMS: parse_batch(MONDAY, "i,o,p,1"),
    }
    load_star(
        warehouse,
        delivery(1, oslo | {ORDERS: parse_batch(TUESDAY, "o,c,2024-01-01,2")}),
    )
    load_star(warehouse, delivery(2, rome | late_batch))

    versions_df = warehouse[layers.DIM_CUSTOMERS].read()
    assert format_rows(versions_df, "city", "is_current") == ["Oslo|False", "Rome|True"]
    assert len(set(format_rows(versions_df, "customer_key"))) == 2
    assert format_rows(
        warehouse[layers.FACT_SALES].read(), "order_item_id", "total_amount"
    ) == ["i|2.00"]


def test_order_item_is_loaded_when_order_arrives_in_later_trigger(
    spark, warehouse, tmp_path
):
    order_items = {ORDER_ITEMS: parse_batch(MONDAY, "1,a,p,1;2,b,p,1;3,c,p,1")}
    for order_id, other_feeds in zip("abc", [order_items, {}, {}]):
        feeds = {
            ORDERS: parse_batch(MONDAY, f"{order_id},c,2024-01-01,1")
        } | other_feeds
        data_dir = write_feeds(tmp_path / "feeds", feeds)
    with settings(spark, {TRIGGER_BYTES_SETTING: "1"}):
        start_curation(warehouse, data_dir, every=None)
    assert warehouse[layers.raw_table(ORDERS)].version == 3
    assert format_rows(warehouse[layers.FACT_SALES].read(), "order_id") == [
        "a",
        "b",
        "c",
    ]


def test_snapshot_before_pending_load_does_not_affect_fact_sales(warehouse, delivery):
    order_items = {ORDER_ITEMS: parse_batch(MONDAY, "i1,o1,p,1;i2,o2,p,1")}
    orders = [
        (MONDAY, "o1,c,2024-01-01,100;o2,c,2024-01-01,7"),
        (TUESDAY, "o1,c,2024-01-01,999"),
    ]
    validate(warehouse, delivery(1, {ORDERS: parse_batch(*orders[0])} | order_items))
    order_changes = parse_batch(*orders[1]) + parse_batch(TUESDAY, "~o2,c,2024-01-01,7")
    validate(warehouse, delivery(2, {ORDERS: order_changes}))
    warehouse[layers.valid_table(ORDERS)].take_snapshot()
    load_pending(warehouse)
    sales = format_rows(
        warehouse[layers.FACT_SALES].read(), "order_item_id", "total_amount"
    )
    assert sales == ["i1|100.00", "i2|7.00"]


def test_readers_have_independent_offsets_and_retain_unread_changes(
    spark, warehouse, delivery
):
    def read_changes(reader):
        with read_valid_changes(
            spark, warehouse.location, PRODUCTS, reader
        ) as changes_df:
            return format_rows(changes_df, "product_id", "price", "change_action")

    validate(warehouse, delivery(1, {PRODUCTS: parse_batch(MONDAY, "p,pen,office,1")}))
    assert read_changes("slow") == ["p|1.00|INSERT"]
    later_changes = parse_batch(TUESDAY, "p,pen,office,2;q,ink,office,1") + parse_batch(
        WEDNESDAY, "~q,ink,office,1"
    )
    validate(warehouse, delivery(2, {PRODUCTS: later_changes}))
    with pytest.raises(OSError), read_valid_changes(
        spark, warehouse.location, PRODUCTS, "slow"
    ):
        raise OSError("the reader fails")
    for obsolete_dir in take_snapshots(warehouse):
        shutil.rmtree(obsolete_dir)

    assert read_changes("new") == ["p|2.00|INSERT"]
    assert read_changes("slow") == ["p|1.00|DELETE", "p|2.00|INSERT"]
    assert read_changes("slow") == []


def test_replayed_rows_are_applied_in_original_feed_order(warehouse, delivery):
    def make_price_changes(loaded_at, **prices):
        rows = parse_batch(
            loaded_at,
            ";".join(f"{key.replace('_', '~')},pen,office,0" for key in prices),
        )
        return [
            row._replace(fields=(*row.fields[:3], p))
            for row, p in zip(rows, prices.values())
        ]

    rows = make_price_changes(MONDAY, changed="1", gone="1", same="1000", stale="$9")
    rows += make_price_changes(
        TUESDAY, changed=" $1,249.505", _gone="$1", same="1,000", stale="2", new="$3"
    )
    rows += make_price_changes(TUESDAY, unclear="18,75", huge="$100,000,000")
    validate(warehouse, delivery(1, {PRODUCTS: rows}))

    assert format_rows(
        replay_rejected(warehouse, PRODUCTS), "record_id", "outcome"
    ) == [
        "changed|UPDATED",
        "gone|DELETED",
        "new|INSERTED",
        "same|UNCHANGED",
        "stale|SUPERSEDED",
    ]
    mtimes_before = get_file_mtimes(warehouse.location)
    replay_rejected(reopen_warehouse(warehouse), PRODUCTS)
    assert get_file_mtimes(warehouse.location) == mtimes_before
    assert warehouse[layers.invalid_table(PRODUCTS)].read().count() == 7

    load_pending(warehouse)
    prices = format_rows(warehouse[layers.DIM_PRODUCTS].read(), "product_id", "price")
    assert prices == ["changed|1249.51", "new|3.00", "same|1000.00", "stale|2.00"]
