"""Test the query plan properties that jobs rely on to handle large or skewed data."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from martwright.analytics import activity, baskets, customers, products, revenue
from martwright.jobs import changes
from martwright.operators.changes import merge_changes
from martwright.operators.joins import lookup_join
from martwright.operators.validation import accepted, build_upserts_from_raw
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import ORDERS
from martwright.storage import keyed_tables
from martwright.storage.warehouse import TableSpec
from tests.support import make_df, settings

# Lower the thresholds so that Spark plans a small table as it would a very large one.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_lookup_join_splits_skewed_key_with_aggregated_dimension(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    dimension_df = spark.range(2_000).groupBy((col("id") % 1000).alias("key")).count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        by_partition = lookup_join(skewed_df, dimension_df, "key").groupBy(
            spark_partition_id()
        )
        partition_counts = by_partition.agg(
            count_if(col("payload") != col("count")).alias("rows")
        ).collect()
    assert sum(partition.rows for partition in partition_counts) == 90_000
    assert max(partition.rows for partition in partition_counts) < 9_000


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(build_upserts_from_raw(read_feed(spark, small_dir, ORDERS), ORDERS))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_fields_are_parsed_once(spark, small_dir, plan_of):
    plan = plan_of(accepted(read_feed(spark, small_dir, ORDERS), ORDERS))
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1


def test_processed_batches_are_skipped_by_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(changes.pending_changes(spark, small_dir), "formatted")
    assert len(re.findall(r"PushedFilters: .*GreaterThan\(loaded_at", plan)) == 5


def test_small_batch_merge_does_not_shuffle_target_table(spark, warehouse, plan_of):
    table = warehouse[
        TableSpec("test", "numbers", "id bigint, value bigint", key=("id",))
    ]

    def build_upserts(count, day):
        loaded_at_expr = f"TIMESTAMP_NTZ '{datetime(2024, 1, day)}' AS loaded_at"
        return spark.range(count).selectExpr(
            "id", f"id + {day} AS value", loaded_at_expr, "false is_delete"
        )

    def check_plan_and_merge(target_df, upserts_df):
        assert "LeftSemi, BuildRight" in plan_of(target_df)
        assert "Exchange hashpartitioning" not in plan_of(target_df)
        return merge_changes(target_df, upserts_df, table.key)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        table.merge(build_upserts(100_000, day=1), mark=1)
        for day in (2, 3):
            table.update(build_upserts(10, day), check_plan_and_merge, mark=day)
        filtered_plan = plan_of(table.read().where("value = 5"), "formatted")
    assert (
        "EqualTo(value,5)" in filtered_plan and "hashpartitioning" not in filtered_plan
    )


def test_small_batch_lookup_uses_data_skipping(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed_tables, "SKIP_BY_RANGE_FROM_BYTES", 0)
    table = warehouse[TableSpec("test", "ids", "id string, value int", key=("id",))]
    insert_exprs = [
        "string(id)",
        "1 AS value",
        "NULL AS loaded_at",
        "false AS is_update",
    ]
    insert_exprs.append("'INSERT' AS change_action")
    table.record(
        spark.range(0, 2_000_000, numPartitions=2).selectExpr(*insert_exprs), mark=1
    )

    ids = ["7", "345678", *map(str, range(1_999_000, 2_001_000))]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(matching=make_df(spark, zip(ids), "id string"))
        assert {row.id for row in matched_df.collect()} == set(ids[:1002])
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1002 <= scan.metrics().apply("numOutputRows").value() < 200_000


def test_top_products_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(products.top_products_by_month(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        activity.activity_before_order,
        baskets.product_pair_affinity,
        customers.orders_customer_as_of,
        customers.customer_rfm_scores,
        products.product_price_history,
        revenue.sales_cube,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(query(spark, small_dir))
    )
