"""Tests for shuffle volume, storage size and rows per task, using synthetic data."""

import uuid
from contextlib import contextmanager
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    spark_partition_id,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.jobs.validation import validate_available
from martwright.models.recommendations import recommend_products
from martwright.operators import grouping
from martwright.plans import layers
from martwright.plans.dimensions import load_activity
from martwright.plans.erasure import erase_deleted_customers
from martwright.plans.intake import ingest_delivery
from martwright.plans.runs import load_dimensions, load_pending, load_star
from martwright.plans.sales_fact import load_sales
from martwright.plans.validation import read_changes_since, validate
from martwright.sources.change_logs import Delivery, as_raw_rows, read_single_delivery
from martwright.sources.feeds import (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    USER_ACTIVITY,
)
from martwright.storage import keyed_tables, tables
from martwright.storage.warehouse import TableSpec
from martwright.streaming.star import sales_through_keys
from tests.samples import (
    MESSY_BATCHES,
    parse_batch,
    between,
    generate_messy_feeds,
    write_feeds,
)
from tests.support import assert_matches_reference, to_multiset, settings, format_rows

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)

NUM_ROWS = 20_000

# Text that does not compress in a shuffle, so shuffling all rows once writes `FULL_SCAN_BYTES`.
PAYLOAD_EXPR = "concat(sha2(string(id), 512), sha2(string(-id), 512))"
FULL_SCAN_BYTES = NUM_ROWS * 256

NOTES = TableSpec("test", "notes", "id bigint, note string", key=("id",))


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(tables, "SIFT_FROM_BYTES", 0, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


@contextmanager
def measured(spark):
    """Collect shuffle write bytes (`shuffled`) and input rows (`rows_read`) for enclosed jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(n)
        for n in {n for j in jobs for n in j.stageIds}
    ]
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)


@pytest.fixture
def notes(spark, warehouse):
    """Return a table with every twentieth row deleted."""
    for mark, (day, step) in enumerate([(MONDAY, 1), (TUESDAY, 20)], start=1):
        df = spark.range(0, NUM_ROWS, step).selectExpr(
            "id", f"{PAYLOAD_EXPR} note", f"{step > 1} is_delete"
        )
        warehouse[NOTES].merge(
            df.withColumn("loaded_at", timestamp_ntz_literal(day)), mark
        )
    return warehouse[NOTES]


def test_read_shuffles_only_deleted_or_requested_rows(spark, notes):
    lookup_keys_df = spark.range(0, NUM_ROWS, 10).selectExpr("int(id) AS id")
    with measured(spark) as metrics:
        all_rows = notes.read().collect()
        matched_rows = notes.read(matching=lookup_keys_df).collect()
    assert sorted(row.id for row in all_rows) == [n for n in range(NUM_ROWS) if n % 20]
    assert sorted(row.id for row in matched_rows) == list(range(10, NUM_ROWS, 20))
    assert metrics.shuffled < FULL_SCAN_BYTES / 2


def test_range_pruning_is_skipped_when_batch_is_as_large_as_table(
    spark, notes, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "SKIP_BY_RANGE_FROM_BYTES", 0)
    monkeypatch.setattr(
        keyed_tables, "covering_ranges", lambda *_: pytest.fail("ranges sought")
    )
    assert (
        notes.read(matching=spark.range(NUM_ROWS)).count() == NUM_ROWS - NUM_ROWS // 20
    )


def make_raw_rows(spark, feed, day, ids, *column_exprs):
    """Build raw INSERT rows for an ID range, with other columns as SQL expressions over `id`."""
    fields = [
        f"string({expr}) AS {name}"
        for expr, name in zip(["id", *column_exprs], feed.columns)
    ]
    cdc_fields = ["id AS change_seq", "'INSERT' AS change_action", "false AS is_update"]
    df = spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(*fields, *cdc_fields)
    return {feed: as_raw_rows(df.withColumn("loaded_at", timestamp_ntz_literal(day)))}


def activities(spark, day, ids):
    return make_raw_rows(
        spark, USER_ACTIVITY, day, ids, "id % 1000", PAYLOAD_EXPR, f"'{day}'"
    )


def test_late_delivery_shuffles_only_ids_with_multiple_rows(spark, warehouse):
    with measured(spark) as metrics:
        validate(
            warehouse, Delivery(1, activities(spark, TUESDAY, range(0, NUM_ROWS, 100)))
        )
        validate(warehouse, Delivery(2, activities(spark, MONDAY, range(NUM_ROWS))))
    valid_df = warehouse[layers.valid_table(USER_ACTIVITY)].read()
    daily_counts_df = valid_df.groupBy(
        F.day("load_timestamp"), F.day("activity_time")
    ).count()
    assert format_rows(daily_counts_df) == ["1|1|19800", "1|2|200"]
    assert metrics.shuffled < FULL_SCAN_BYTES / 2


def test_late_deliveries_with_prefiltering_match_reference(spark, warehouse, tmp_path):
    history = {ORDERS: generate_messy_feeds()[ORDERS]}
    single_change_orders = {
        ORDERS: parse_batch(MONDAY, "lone,c,2024-01-01,1;~unknown,c,2024-01-01,1")
    }
    write_feeds(tmp_path / "feeds", single_change_orders)
    for first, last in [(3, 7), (0, 2)]:
        data_dir = write_feeds(tmp_path / "feeds", between(history, first, last))
        result = validate_available(spark, data_dir, warehouse.location)
    assert_matches_reference(result, "valid_and_quarantined_rows", data_dir)


def test_consecutive_ids_are_stored_in_less_than_a_byte_each(spark, warehouse):
    table = warehouse[TableSpec("test", "ids", "id bigint, text string")]
    table.append(
        spark.range(0, NUM_ROWS, 1, 1).selectExpr("id", "string(id) AS text"), mark=1
    )
    assert table.read().filter("string(id) = text").distinct().count() == NUM_ROWS
    assert table.folder.size() < NUM_ROWS


def test_reading_changes_from_single_write_does_not_shuffle_inserts(spark, warehouse):
    validate(warehouse, Delivery(1, activities(spark, MONDAY, range(10))))
    validate(warehouse, Delivery(2, activities(spark, TUESDAY, range(NUM_ROWS))))
    with measured(spark) as metrics:
        changes_df = read_changes_since(warehouse, USER_ACTIVITY, since=1)
        action_counts = format_rows(
            changes_df.groupBy("change_action", "is_update").count()
        )
    assert action_counts == ["DELETE|True|10", "INSERT|False|19990", "INSERT|True|10"]
    assert metrics.shuffled < FULL_SCAN_BYTES / 10


def test_erasure_does_not_shuffle_the_activity_of_other_customers(spark, warehouse):
    [(_, customer_df)] = make_raw_rows(
        spark, CUSTOMERS, MONDAY, range(1), "'a'", "'b'", "'2020-01-01'"
    ).items()
    feeds = {CUSTOMERS: customer_df.withColumn("change_action", lit("DELETE"))}
    ingest_delivery(
        warehouse, Delivery(1, feeds | activities(spark, MONDAY, range(NUM_ROWS)))
    )
    load_pending(warehouse)
    with measured(spark) as metrics:
        assert format_rows(
            erase_deleted_customers(warehouse).report, "activities_removed"
        ) == ["20"]
    for table in (layers.raw_table(USER_ACTIVITY), layers.DIM_USER_ACTIVITY):
        assert warehouse[table].read().count() == NUM_ROWS - 20
    assert metrics.shuffled < FULL_SCAN_BYTES / 2


def test_aggregation_scales_tasks_with_cardinality_and_counts_hot_keys_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 5_000)
    df = spark.range(200_000).selectExpr("IF(id % 2 = 0, id, NULL) AS value")
    counts_df = grouping.aggregate_high_cardinality(
        df, ["value"], [count("*").alias("rows")], 200_000
    )
    partitions = (
        counts_df.groupBy(spark_partition_id()).agg(count("*").alias("keys")).collect()
    )
    assert max(partition.keys for partition in partitions) <= 5_000
    assert format_rows(counts_df.groupBy("rows").count()) == ["100000|1", "1|100000"]


def customers(spark):
    return make_raw_rows(
        spark, CUSTOMERS, MONDAY, range(1000), PAYLOAD_EXPR, "'oslo'", "'2024-01-01'"
    )


def make_sales(spark, order_id="id", customer_id="id % 1000"):
    """Build one order per line item, with order and customer IDs as SQL expressions over `id`."""
    feeds = make_raw_rows(
        spark, ORDERS, MONDAY, range(NUM_ROWS), customer_id, "'2024-01-01'", "5"
    )
    orders_df = feeds[ORDERS].withColumn("id", col("change_seq"))
    feeds[ORDERS] = orders_df.withColumn(
        "order_id", F.expr(f"string({order_id})")
    ).drop("id")
    return feeds | make_raw_rows(
        spark, ORDER_ITEMS, MONDAY, range(NUM_ROWS), order_id, "id % 1000", "1"
    )


def test_fact_load_shuffles_new_order_items_only_for_joins(spark, warehouse):
    validate(warehouse, Delivery(1, make_sales(spark, order_id=PAYLOAD_EXPR)))
    with measured(spark) as metrics:
        load_sales(warehouse)
    assert warehouse[layers.FACT_SALES].read().count() == NUM_ROWS
    assert metrics.shuffled < 2.8 * FULL_SCAN_BYTES


def test_incremental_star_load_with_prefiltering_matches_reference(
    spark, warehouse, messy_dir
):
    feeds = read_single_delivery(spark, messy_dir)
    for delivery in (feeds.before(MESSY_BATCHES[4]), feeds):
        load_star(warehouse, delivery)
    assert_matches_reference(
        sales_through_keys(warehouse), "sales_through_keys", messy_dir
    )
    activity_df = warehouse[layers.DIM_USER_ACTIVITY].read()
    assert_matches_reference(activity_df, "activity_dimension", messy_dir)


def test_recommendation_ranking_scales_tasks_with_customer_count(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 400)
    purchases_df = spark.range(2_000).selectExpr(
        "id AS customer_id",
        "id AS order_id",
        "id % 20 AS product_id",
        "'toys' AS category",
    )
    recommendations_df = recommend_products(purchases_df, per_customer=3).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(recommendations_df.collect())
    expected = [
        p for n in range(2_000) for p in [p for p in range(4) if p != n % 20][:3]
    ]
    assert [row.product_id for row in rows] == expected
    assert max(to_multiset([row.task] for row in rows).values()) <= 500


def test_activity_load_assigns_surrogate_keys_and_merges_in_one_shuffle(
    spark, warehouse
):
    feeds = customers(spark) | activities(spark, MONDAY, range(NUM_ROWS))
    load_dimensions(warehouse, Delivery(1, feeds))
    with measured(spark) as metrics:
        load_activity(warehouse)
    key_counts = [count_distinct(name) for name in ("activity_key", "customer_key")]
    assert format_rows(warehouse[layers.DIM_USER_ACTIVITY].read().agg(*key_counts)) == [
        f"{NUM_ROWS}|1000"
    ]
    assert metrics.shuffled < 2.8 * FULL_SCAN_BYTES


def test_sales_fact_files_are_clustered_by_customer(spark, warehouse):
    products = make_raw_rows(
        spark, PRODUCTS, MONDAY, range(1000), PAYLOAD_EXPR, "'toys'", "2"
    )
    feeds = customers(spark) | products | make_sales(spark, customer_id="id div 20")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        load_star(warehouse, Delivery(1, feeds))
    changes_df = warehouse[layers.FACT_SALES].changes()
    assert len(changes_df.inputFiles()) > 1
    assert (
        changes_df.select("customer_key", input_file_name()).distinct().count() == 1000
    )


def test_history_shuffles_only_deleted_rows(spark, notes):
    with measured(spark) as metrics:
        end_times = sorted((row.id, row.valid_to) for row in notes.history().collect())
    assert end_times == [(n, None if n % 20 else TUESDAY) for n in range(NUM_ROWS)]
    assert metrics.shuffled < FULL_SCAN_BYTES / 2
