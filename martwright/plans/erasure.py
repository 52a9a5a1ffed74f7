"""Erase deleted customers' names, cities and activity while retaining their sales and keys."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.changes import DELETE, change_type
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.sieves import build_bloom_filter, split_by_bloom_filter
from martwright.operators.validation import get_accepted_rows
from martwright.plans.layers import (
    DIM_CUSTOMERS,
    DIM_USER_ACTIVITY,
    FACT_SALES,
    MART_TABLES,
    checked_table,
    invalid_table,
    raw_table,
    valid_table,
)
from martwright.plans.runs import load_pending, process_pending
from martwright.plans.validation import get_latest_validated_time
from martwright.session import run_concurrently
from martwright.sources.change_logs import FEED_ORDER
from martwright.sources.feeds import ACTIVITY_FEEDS, CUSTOMERS, USER_ACTIVITY, Feed
from martwright.storage.scratch import materialize
from martwright.storage.tables import Table
from martwright.storage.warehouse import TableSpec, Warehouse

KEYED_PII_TABLES = (*map(valid_table, ACTIVITY_FEEDS), DIM_CUSTOMERS, DIM_USER_ACTIVITY)
RAW_TEXT_PII_TABLES = (
    *map(raw_table, ACTIVITY_FEEDS),
    *map(invalid_table, ACTIVITY_FEEDS),
)


@dataclass(frozen=True)
class ErasureResult:
    """A per-customer erasure report and the folders that must still be deleted manually."""

    report: DataFrame
    folders_to_delete: list[str]


def erase_deleted_customers(
    warehouse: Warehouse, as_of: date | None = None
) -> ErasureResult:
    """Erase the PII of every customer whose latest accepted row is a hard delete.

    Affected tables are rewritten without the data. Superseded folders written through this
    `warehouse` instance are removed. Older ones are only listed, and must be deleted to complete
    the erasure. Let downstream readers catch up first, since old change rows are removed too.
    Idempotent: a second call writes nothing.
    """
    load_pending(warehouse)
    latest_change = F.max(
        struct(*FEED_ORDER, change_type().alias("change_type"))
    ).alias("last")
    customers = (
        get_accepted_rows(warehouse[checked_table(CUSTOMERS)].read())
        .groupBy("customer_id")
        .agg(latest_change)
    )
    deleted = customers.filter("last.change_type = 'DELETE'")
    deleted = materialize(
        deleted.selectExpr("customer_id", "last.loaded_at AS deleted_at")
    )
    report = materialize(_build_erasure_report(warehouse, deleted))
    ids = deleted.select("customer_id")

    tasks = [
        partial(_redact_customer_versions, warehouse, ids),
        partial(_delete_activity, warehouse, ids),
    ]
    tasks += [
        partial(_drop_rows, warehouse, table, ids) for table in RAW_TEXT_PII_TABLES
    ]
    tasks += [
        partial(_replace_with_tombstones, warehouse, feed, ids)
        for feed in ACTIVITY_FEEDS
    ]
    run_concurrently(warehouse.spark, tasks)
    process_pending(warehouse, as_of)
    snapshot_tasks = [
        partial(warehouse[table].take_snapshot, regroup=False)
        for table in KEYED_PII_TABLES
    ]
    run_concurrently(warehouse.spark, snapshot_tasks)

    pii_tables = (
        *KEYED_PII_TABLES,
        *RAW_TEXT_PII_TABLES,
        *map(checked_table, ACTIVITY_FEEDS),
        *MART_TABLES,
    )
    remaining_folders = [
        warehouse[table].remove_own(warehouse[table].superseded())
        for table in pii_tables
    ]
    return ErasureResult(
        report, [folder for folders in remaining_folders for folder in folders]
    )


def _build_erasure_report(warehouse: Warehouse, deleted: DataFrame) -> DataFrame:
    tables_by_metric = {
        "versions_blanked": [DIM_CUSTOMERS],
        "activities_removed": [valid_table(USER_ACTIVITY)],
        "quarantine_removed": [invalid_table(feed) for feed in ACTIVITY_FEEDS],
        "sales_kept": [FACT_SALES],
    }
    customer_refs = [
        warehouse[table]
        .read()
        .selectExpr("trim(customer_id) AS customer_id", f"'{metric}' AS kind")
        for metric, tables in tables_by_metric.items()
        for table in tables
    ]
    matched = lookup_join(union_all(*customer_refs), deleted, "customer_id", "inner")
    counts = [
        count_if(col("kind") == metric).alias(metric) for metric in tables_by_metric
    ]
    return union_all(matched, deleted).groupBy("customer_id", "deleted_at").agg(*counts)


def _redact_customer_versions(warehouse: Warehouse, ids: DataFrame) -> None:
    unredacted = warehouse[DIM_CUSTOMERS].read(matching=ids).filter("name IS NOT NULL")
    redacted = unredacted.withColumns(
        dict.fromkeys(["name", "city"], lit(None).cast("string"))
    )
    _merge_now(warehouse, DIM_CUSTOMERS, redacted, is_delete=False)


def _delete_activity(warehouse: Warehouse, ids: DataFrame) -> None:
    table = valid_table(USER_ACTIVITY)
    _merge_now(warehouse, table, warehouse[table].read(matching=ids), is_delete=True)


def _merge_now(
    warehouse: Warehouse, table: TableSpec, rows: DataFrame, is_delete: bool
) -> None:
    if not rows.isEmpty():
        merge_columns = {
            "loaded_at": timestamp_ntz_literal(get_latest_validated_time(warehouse)),
            "is_delete": lit(is_delete),
        }
        warehouse[table].merge(rows.withColumns(merge_columns), mark=None)


def _drop_rows(warehouse: Warehouse, spec: TableSpec, ids: DataFrame) -> None:
    table = warehouse[spec]
    matched, unmatched = _split_by_owner(table, trim("customer_id"), ids)
    if not matched.isEmpty():
        table.replace(unmatched, table.mark)


def _replace_with_tombstones(warehouse: Warehouse, feed: Feed, ids: DataFrame) -> None:
    """Tombstone the customers' accepted rows so late-arriving rows cannot restore a record."""
    checked = warehouse[checked_table(feed)]
    first_attribute = feed.attributes[0]
    is_tombstone = isnull(first_attribute) & isnull("error_message")
    owner_id = when(~is_tombstone, coalesce("customer_id", trim("raw_customer_id")))
    matched, unmatched = _split_by_owner(checked, owner_id, ids)
    if not matched.isEmpty():
        tombstones = (
            get_accepted_rows(matched)
            .drop(*feed.attributes)
            .withColumn("change_action", lit(DELETE))
        )
        checked.replace(union_all(unmatched, tombstones), checked.mark)


def _split_by_owner(
    table: Table, owner_id: Column, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the table into rows whose `owner_id` is in `ids` and all remaining rows."""
    rows, owner_ids, bloom_misses = (
        table.read().withColumn("owner", owner_id),
        ids.toDF("owner"),
        [],
    )
    if table.is_worth_sifting():
        rows, *bloom_misses = split_by_bloom_filter(
            rows, ["owner"], build_bloom_filter(owner_ids)
        )
    matched, unmatched = (
        lookup_join(rows, owner_ids, "owner", how) for how in ("left_semi", "left_anti")
    )
    return matched, union_all(unmatched, *bloom_misses)
