"""Warehouse maintenance: resets and snapshots."""

from martwright.plans.layers import ALL_TABLES
from martwright.plans.readers import get_min_consumed_version
from martwright.plans.runs import create_tables, load_pending
from martwright.session import run_concurrently
from martwright.storage.warehouse import Warehouse

KEYED_TABLES = tuple(table for table in ALL_TABLES if table.key)


def reset(warehouse: Warehouse) -> None:
    """Truncate all 25 tables, keeping their schemas, and discard pending rows and all progress."""
    warehouse.start_over()
    create_tables(warehouse)


def take_snapshots(warehouse: Warehouse) -> list[str]:
    """Snapshot each changed valid and curated table, and return the superseded folders.

    The star schema is updated first. Folders with change rows that a downstream reader has not yet
    consumed are excluded. Nothing is removed: delete the returned folders once no running query
    uses them.
    """
    load_pending(warehouse)
    run_concurrently(
        warehouse.spark, [warehouse[table].take_snapshot for table in KEYED_TABLES]
    )
    return [
        folder
        for table in KEYED_TABLES
        for folder in warehouse[table].superseded(
            get_min_consumed_version(warehouse, table)
        )
    ]
