"""Tests comparing sketch-based estimates with exact results."""

import pytest

from martwright.analytics import estimates
from martwright.definitions import build_definition_sql
from tests.support import connect_duckdb, run_reference_sql, settings


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "name", "exact_columns"),
    [
        (estimates.approx_monthly_buyers, "exact_monthly_buyers", 3),
        (estimates.approx_rolling_active_customers, "exact_active_customers", 2),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, query, name, exact_columns
):
    exact_rows = sorted(
        tuple(row.values()) for row in run_reference_sql(name, data_dir)
    )
    for estimated, expected in zip(
        sorted(query(spark, data_dir).collect()), exact_rows, strict=True
    ):
        assert estimated[:exact_columns] == expected[:exact_columns]
        assert estimated[exact_columns:] == pytest.approx(
            expected[exact_columns:], rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts_by_period = {}
    for order in run_reference_sql("valid_orders", data_dir):
        for period in (f"{order['order_date']:%Y-%m}", "ALL"):
            amounts_by_period.setdefault(period, []).append(order["total_amount"])

    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.period: row.total_orders for row in rows} == {
        p: len(a) for p, a in amounts_by_period.items()
    }
    for row in rows:
        amounts = amounts_by_period[row.period]
        for name, quantile in estimates.QUANTILES.items():
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.005
            ) * len(amounts)
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.005
            ) * len(amounts)


def test_reports_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        f"""SELECT feed, trim(if(feed = 'order_items', field_3, field_2), ' ') AS id,
                   count(*), sum(count(*)) OVER (PARTITION BY feed)
            FROM ({build_definition_sql("feed_rows")})
            WHERE feed IN ('orders', 'order_items', 'user_activity') AND id <> '' GROUP BY 1, 2"""
    )
    rows = estimates.approx_hot_keys(spark, data_dir).collect()
    reported = {(row.source.split(".")[0], row.hot_id): row for row in rows}
    for feed, value, count, total_rows in exact_counts.fetchall():
        if row := reported.pop((feed, value), None):
            assert count >= 0.0025 * total_rows and row.source_rows == total_rows
            assert row.approx_rows == pytest.approx(
                count, abs=max(1, 0.001 * total_rows)
            )
        else:
            assert count < 0.005 * total_rows
    assert not reported


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "'test' AS source",
        "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 401 = 1 THEN 'warm' ELSE string(id) END value",
    )
    sparse_partitions_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, sparse_partitions_conf):
        [row] = estimates.find_heavy_hitters(values_df).collect()
    assert row == ("test", "hot", pytest.approx(5_000, abs=1_000), 1_000_000)


def test_empty_feeds_have_no_hot_keys(spark, empty_dir):
    assert estimates.approx_hot_keys(spark, empty_dir).collect() == []
