"""Incremental loads of the four dimensions from the valid tables' changes.

A dimension's watermark (`mark`) is the last version of its valid table that it has processed. If
there is no newer version, the load returns without starting a Spark job.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, expr, quarter, zeroifnull

from martwright.functions.dates import is_weekend
from martwright.operators.changes import (
    as_upserts,
    insert_unseen,
    is_removal,
    merge_changes,
)
from martwright.operators.joins import as_of_join
from martwright.operators.keys import (
    assign_surrogate_keys,
    reserve_key_blocks,
    with_key_bucket,
)
from martwright.operators.versions import version_changes
from martwright.plans.layers import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_USER_ACTIVITY,
    valid_table,
)
from martwright.plans.validation import read_changes_since
from martwright.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, USER_ACTIVITY, Feed
from martwright.storage.keyed_tables import ids_to_look_up
from martwright.storage.progress import INITIAL_WATERMARK
from martwright.storage.warehouse import TableSpec, Warehouse

# Upserts that need a new surrogate key: those that insert a record or open a new version.
NEW_RECORD_CONDITION = "NOT is_delete AND NOT is_update"
NEW_VERSION_CONDITION = "NOT is_delete"


def load_customers(warehouse: Warehouse) -> None:
    """Close the SCD2 versions of changed and deleted customers, and open new ones with new keys."""
    source = warehouse[valid_table(CUSTOMERS)]
    dimension = warehouse[DIM_CUSTOMERS]
    if dimension.mark >= source.version:
        return
    upserts = _build_keyed_upserts(
        warehouse, CUSTOMERS, DIM_CUSTOMERS, NEW_VERSION_CONDITION
    )
    merge_scd2 = partial(version_changes, record_id=CUSTOMERS.key)
    dimension.update(upserts, merge_scd2, source.version, match_on=[CUSTOMERS.key])


def load_products(warehouse: Warehouse) -> None:
    """Insert new products, update changed ones in place (SCD1), and remove deleted ones."""
    source = warehouse[valid_table(PRODUCTS)]
    dimension = warehouse[DIM_PRODUCTS]
    if dimension.mark >= source.version:
        return
    upserts = _build_keyed_upserts(
        warehouse, PRODUCTS, DIM_PRODUCTS, NEW_RECORD_CONDITION
    )
    with_timestamps = upserts.selectExpr(
        "*", "loaded_at AS created_at", "loaded_at AS updated_at"
    )
    dimension.merge(
        with_timestamps, source.version, set_once=["product_key", "created_at"]
    )


def load_dates(warehouse: Warehouse) -> None:
    """Insert new order dates into the date dimension. Dates are never deleted."""
    source = warehouse[valid_table(ORDERS)]
    dimension = warehouse[DIM_DATE]
    if dimension.mark >= source.version:
        return
    orders = source.changes(dimension.mark).filter(~is_removal())
    dates = orders.groupBy(col("order_date").alias("full_date")).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    insert_new_dates = partial(insert_unseen, key=dimension.key)
    dimension.update(with_calendar_attributes(dates), insert_new_dates, source.version)


def load_activity(warehouse: Warehouse) -> None:
    """Merge activity changes, looking up each one's customer version. Load customers first."""
    source = warehouse[valid_table(USER_ACTIVITY)]
    dimension = warehouse[DIM_USER_ACTIVITY]
    if dimension.mark >= source.version:
        return
    customer_ids = ids_to_look_up(
        source.changes(dimension.mark),
        "customer_id",
        dimension.mark > INITIAL_WATERMARK,
    )
    join_customers = partial(
        tie_to_customer, customers=warehouse[DIM_CUSTOMERS].read(matching=customer_ids)
    )
    upserts = _build_keyed_upserts(
        warehouse,
        USER_ACTIVITY,
        DIM_USER_ACTIVITY,
        NEW_RECORD_CONDITION,
        join_customers,
    )

    def merge_by_bucket(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        bucketed = with_key_bucket(stored, USER_ACTIVITY.key)
        return merge_changes(
            bucketed, incoming, ["lane", *dimension.key], ["activity_key"]
        )

    dimension.update(upserts, merge_by_bucket, source.version)


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add calendar attributes and a stable `yyyyMMdd` integer key for each `full_date`."""
    year = F.year("full_date")
    month = F.month("full_date")
    day = F.day("full_date")
    return dates.withColumns(
        {
            "date_key": year * 10_000 + month * 100 + day,
            "year": year,
            "month": month,
            "day": day,
            "quarter": quarter("full_date"),
            "day_of_week": dayname("full_date"),
            "is_weekend": is_weekend("full_date"),
        }
    )


def tie_to_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each row to the customer version that was current after the row's batch.

    Sets `customer_key`, `customer_id` and `customer_from`, all null if there was no such version.
    """
    periods = customers.selectExpr(
        "customer_id",
        "customer_key",
        "effective_from AS customer_from",
        "effective_from AS valid_from",
        "IF(is_current, NULL, effective_to) AS valid_to",
    )
    joined = as_of_join(rows, periods, "customer_id", col("loaded_at"))
    return joined.withColumn(
        "customer_id", expr("IF(customer_key IS NULL, NULL, customer_id)")
    )


def key_allocation_table(dimension: TableSpec) -> TableSpec:
    """Return the table spec for a dimension's reserved key blocks, one row per load and batch."""
    schema = "loaded_at timestamp_ntz, first_key bigint, last_key bigint"
    return TableSpec("control", f"{dimension.name}_keys", schema)


def _build_keyed_upserts(
    warehouse: Warehouse,
    feed: Feed,
    target: TableSpec,
    needs_key: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Build upserts from the feed's unapplied valid changes, with new surrogate keys where needed.

    The surrogate key is the target's first column. Blocks are recorded in the allocation table
    before use, so a key is never issued twice, even after its row is deleted. Blocks from a failed
    load were never used and are reserved again. `enrich` adds columns before rows are bucketed.
    """
    source_version = warehouse[valid_table(feed)].version
    dimension = warehouse[target]
    allocations = warehouse[key_allocation_table(target)]
    upserts = as_upserts(read_changes_since(warehouse, feed, dimension.mark))
    if allocations.mark < source_version:
        used_blocks = allocations.read(through=allocations.version_at(dimension.mark))
        last_key = zeroifnull(F.max("last_key"))
        max_reserved_key = (
            used_blocks.agg(last_key).first()[0]
            if dimension.mark > INITIAL_WATERMARK
            else 0
        )
        allocations.append(
            reserve_key_blocks(upserts.filter(needs_key), max_reserved_key),
            source_version,
        )

    blocks = allocations.appended(after=allocations.version - 1)
    return assign_surrogate_keys(
        enrich(upserts), blocks, feed.key, dimension.columns[0], needs_key
    )
