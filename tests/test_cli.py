"""Tests for the command-line interface, using synthetic retail data."""

from datetime import datetime

import pytest

from martwright.cli import main
from martwright.sources.feeds import ORDER_ITEMS, ORDERS
from tests.samples import parse_batch, write_feeds

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_loads_rebuilds_queries_and_resets_warehouse(run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    feeds_dir = tmp_path / "feeds"
    revenue_sql = "SELECT total_revenue FROM sales_performance_summary"

    write_feeds(
        feeds_dir, {ORDER_ITEMS: parse_batch(MONDAY, "early-line,late-order,p,1")}
    )
    run("stream", "validation", warehouse_dir, feeds_dir, "--drain")
    write_feeds(
        feeds_dir, {ORDERS: parse_batch(TUESDAY, "late-order,c,2023-05-05,12.34")}
    )
    pending_output = run("pending", warehouse_dir, feeds_dir)
    assert "12.34" in pending_output and "early-line" not in pending_output

    run("process", warehouse_dir, feeds_dir, "--as-of", "2024-02-01")
    assert "12.34" not in run("sql", warehouse_dir, revenue_sql)
    run("rebuild", warehouse_dir)
    assert "12.34" in run("sql", warehouse_dir, revenue_sql)
    run("reset", warehouse_dir)
    assert "12.34" not in run("sql", warehouse_dir, revenue_sql)


def test_writes_report_as_parquet(spark, run, small_dir, tmp_path):
    run(
        "report",
        "audits.feeds.feed_column_profile",
        small_dir,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
