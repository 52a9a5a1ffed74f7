"""Incremental reads of valid-table changes, with a separate offset per downstream consumer."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.changes import compute_net_changes
from martwright.plans.layers import valid_table
from martwright.sources.feeds import Feed
from martwright.storage.warehouse import TableSpec, Warehouse


@contextmanager
def read_valid_changes(
    spark: SparkSession, location: str, feed: Feed, consumer_name: str
) -> Iterator[DataFrame]:
    """Yield the net changes to a feed's valid records since the consumer's last committed offset.

    The offset is committed when the `with` block exits without an error, so use the rows inside it.
    """
    if not re.fullmatch(r"[\w-]+", consumer_name):
        raise ValueError("a reader's name may hold only letters, digits, '_' and '-'")
    warehouse = Warehouse(spark, location)
    table = valid_table(feed)
    valid = warehouse[table]
    bookmark = warehouse.bookmark(f"{_consumer_group_name(table)}/{consumer_name}")
    yield compute_net_changes(
        valid.changes(bookmark.position()).drop("load_timestamp"), valid.key
    )
    bookmark.advance(valid.version)


def get_min_consumed_version(warehouse: Warehouse, table: TableSpec) -> int | None:
    """Return the table version reached by the slowest consumer, or None if there are no consumers."""
    return min(
        (b.position() for b in warehouse.bookmarks(_consumer_group_name(table))),
        default=None,
    )


def _consumer_group_name(table: TableSpec) -> str:
    return f"readers_of_{table.name}"
