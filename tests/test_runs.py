"""Loads must produce the same tables and keys regardless of batching, failures or maintenance."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from martwright.plans import layers, maintenance
from martwright.plans.intake import ingest_delivery
from martwright.plans.runs import load_star, process_pending, count_table_rows
from martwright.sources.change_logs import read_single_delivery
from martwright.sources.feeds import CUSTOMERS
from tests.samples import MESSY_BATCHES, between
from tests.support import (
    to_multiset,
    reopen_warehouse,
)


@pytest.fixture(scope="module")
def feeds(spark, messy_dir):
    return read_single_delivery(spark, messy_dir)


def collect_derived_tables(warehouse):
    return {
        table.name: to_multiset(warehouse[table].read().collect())
        for table in layers.DERIVED_TABLES
    }


def test_reset_clears_all_data_and_preserves_schemas(spark, warehouse, messy_dir):
    customer_delivery = read_single_delivery(spark, messy_dir, [CUSTOMERS])
    ingest_delivery(warehouse, customer_delivery)
    load_star(warehouse, customer_delivery.before(MESSY_BATCHES[2]))
    maintenance.reset(warehouse)

    reopened = reopen_warehouse(warehouse)
    process_pending(reopened)
    assert {
        row.row_count for row in count_table_rows(reopened, layers.ALL_TABLES).collect()
    } == {0}
    for table in layers.ALL_TABLES:
        [file] = Path(warehouse.location, "generation-1").glob(
            f"*/{table.name}/*/*.parquet"
        )
        assert pq.read_schema(file).names == reopened[table].columns
