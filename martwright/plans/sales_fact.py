"""The sales fact table: one row per order line, with order date, order total and dimension keys."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.money import gross_amount
from martwright.operators.changes import diff_states, is_removal
from martwright.operators.joins import lookup_join, as_of_join, union_all
from martwright.operators.sieves import build_bloom_filter, split_by_bloom_filter
from martwright.plans.dimensions import tie_to_customer
from martwright.plans.layers import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, valid_table
from martwright.plans.validation import get_latest_validated_time, read_changes_since
from martwright.sources.feeds import ORDER_ITEMS, ORDERS
from martwright.storage.keyed_tables import ids_to_look_up
from martwright.storage.progress import INITIAL_WATERMARK
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse

# A fact row for an order line has this record type, and the key ORD-<order id>-<line id>.
ORDER_RECORD = "ORDER"
KEY_PREFIX = "ORD"

# Columns reserved for activity records. No load populates them.
RESERVED_COLUMNS = {
    "activity_id": "string",
    "activity_time": "timestamp_ntz",
    "activity_type": "string",
}


def load_sales(warehouse: Warehouse) -> None:
    """Merge changed order lines into the fact table. Load orders, customers and products first.

    Only line changes trigger updates: later changes to an order, customer or price do not restate
    existing rows, and a line that arrives before its order is not retried. Use `rebuild_sales` to
    correct both cases.
    """
    lines = warehouse[valid_table(ORDER_ITEMS)]
    fact = warehouse[FACT_SALES]
    if fact.mark >= lines.version:
        return
    changes = read_changes_since(warehouse, ORDER_ITEMS, fact.mark)
    incoming = changes.filter(~is_removal())
    join_keys = [*fact.key, "loaded_at"]
    # An update's pre-image deletes a row only if the line moved to another order.
    deletes = changes.filter(is_removal()).join(
        incoming.filter("is_update"), join_keys, "left_anti"
    )
    to_fact_rows = _make_line_joiner(
        warehouse, incoming, is_increment=fact.mark > INITIAL_WATERMARK
    )
    inserts = None
    if lines.change_rows.is_worth_sifting(after=fact.mark):
        # Lines with no update or delete in this change set are new and can be inserted directly.
        modified_keys_filter = build_bloom_filter(
            changes.filter(is_removal()).select(lines.key)
        )
        incoming, new_lines = split_by_bloom_filter(
            incoming, lines.key, modified_keys_filter
        )
        inserts = to_fact_rows(new_lines.filter("loaded_at IS NOT NULL"))
    upserts = union_all(
        to_fact_rows(incoming).withColumn("is_delete", lit(False)),
        deletes.select(*join_keys, lit(True).alias("is_delete")),
    )
    fact.merge(upserts, lines.version, set_once=["created_at"], fresh=inserts)


def recompute_sales_fact(warehouse: Warehouse) -> DataFrame:
    """Compute the fact rows as if every valid order line had arrived in the latest batch."""
    lines = warehouse[valid_table(ORDER_ITEMS)].read()
    single_batch = lines.withColumn(
        "loaded_at", timestamp_ntz_literal(get_latest_validated_time(warehouse))
    )
    return _make_line_joiner(warehouse, single_batch, is_increment=False)(single_batch)


def rebuild_sales(warehouse: Warehouse) -> None:
    """Rebuild the fact table with `recompute_sales_fact`, emitting the diff as change rows."""
    lines = warehouse[valid_table(ORDER_ITEMS)]
    fact = warehouse[FACT_SALES]
    changes = diff_states(
        fact.read(),
        recompute_sales_fact(warehouse),
        fact.key,
        get_latest_validated_time(warehouse),
    )
    fact.record(changes, lines.version if lines.version > fact.mark else None)
    fact.take_snapshot()


def repair_sales(warehouse: Warehouse) -> DataFrame:
    """Backfill missing dimension keys from late-arriving customers and products.

    Returns the resulting state of every row that was missing a key, with the flags
    `customer_repaired` and `product_repaired`. Only repaired rows are written.
    """
    fact = warehouse[FACT_SALES]
    batch_time = timestamp_ntz_literal(get_latest_validated_time(warehouse))
    unmatched = fact.read().filter("customer_key IS NULL OR product_key IS NULL")
    backfilled = materialize(
        _backfill_product(warehouse, _backfill_customer(warehouse, unmatched))
    )
    upserts = backfilled.filter("customer_repaired OR product_repaired").withColumns(
        {"loaded_at": batch_time, "updated_at": batch_time, "is_delete": lit(False)}
    )
    fact.merge(upserts, mark=None, set_once=["created_at"])
    return backfilled


def _make_line_joiner(
    warehouse: Warehouse, lines: DataFrame, is_increment: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that builds fact rows for any subset of `lines` using shared lookups."""
    get_lookup_ids = partial(ids_to_look_up, is_increment=is_increment)
    valid_orders = warehouse[valid_table(ORDERS)]
    orders = valid_orders.history(matching=get_lookup_ids(lines, "order_id"))
    if valid_orders.version > 1:
        orders = materialize(_backdate_to_first_insert(orders))
    customers = warehouse[DIM_CUSTOMERS].read(
        matching=get_lookup_ids(orders, "customer_id")
    )
    products = warehouse[DIM_PRODUCTS].history(
        matching=get_lookup_ids(lines, "product_id")
    )
    columns = [*warehouse[FACT_SALES].columns, "loaded_at"]
    return lambda subset: _build_fact_rows(subset, orders, customers, products).select(
        columns
    )


def _build_fact_rows(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order lines to their product, order and customer as of each line's batch time.

    The customer join comes last so that rows for the same order and customer are co-located,
    which lets the marts pre-aggregate them before any shuffle.
    """
    batch_time = col("loaded_at")
    with_product = as_of_join(lines, products, "product_id", batch_time)
    with_order = as_of_join(
        with_product, orders.drop("load_timestamp"), "order_id", batch_time, "inner"
    )
    with_customer = tie_to_customer(with_order, customers)
    derived_columns = {
        "fact_order_key": concat_ws("-", lit(KEY_PREFIX), "order_id", "order_item_id"),
        "record_type": lit(ORDER_RECORD),
        "product_id": expr("IF(product_key IS NULL, NULL, product_id)"),
        "product_from": col("created_at"),
        "gross_amount": gross_amount(col("quantity"), col("price")),
        "created_at": batch_time,
        "updated_at": batch_time,
    }
    reserved_columns = {
        name: lit(None).cast(data_type) for name, data_type in RESERVED_COLUMNS.items()
    }
    return with_customer.withColumns(derived_columns | reserved_columns)


def _backdate_to_first_insert(orders: DataFrame) -> DataFrame:
    """Backdate an order's first version to its insert time if the insert arrived after an update."""
    order_window = Window.partitionBy("order_id")
    version_window = order_window.orderBy("valid_from", asc_nulls_last("valid_to"))
    is_first = row_number().over(version_window) == 1
    inserted_at = F.min("load_timestamp").over(order_window)
    backdated_start = when(is_first & (inserted_at < col("valid_from")), inserted_at)
    return orders.withColumn("valid_from", backdated_start.otherwise(col("valid_from")))


def _backfill_customer(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Fill missing customer keys from the current version of the customer now on each order."""
    order_customers = (
        warehouse[valid_table(ORDERS)]
        .read()
        .selectExpr("order_id", "customer_id AS buyer")
    )
    current_customers = warehouse[DIM_CUSTOMERS].read().filter("is_current")
    customer_lookup = current_customers.selectExpr(
        "customer_id AS buyer",
        "struct(customer_key, customer_id, effective_from AS customer_from) AS found",
    )
    candidates = lookup_join(
        lookup_join(rows, order_customers, "order_id"), customer_lookup, "buyer"
    )
    return _fill_missing_columns(
        candidates, "customer", ["customer_key", "customer_id", "customer_from"]
    )


def _backfill_product(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Fill missing product keys and gross amounts from each line's current product and price."""
    lines = warehouse[valid_table(ORDER_ITEMS)].read()
    line_products = lines.selectExpr("order_item_id", "product_id AS article")
    product_lookup = (
        warehouse[DIM_PRODUCTS]
        .read()
        .selectExpr(
            "product_id AS article",
            "struct(product_key, product_id, created_at AS product_from, price) AS found",
        )
    )
    candidates = lookup_join(
        rows.join(line_products, "order_item_id", "left"), product_lookup, "article"
    )
    amount = when(
        isnull("product_key"), gross_amount(col("quantity"), col("found.price"))
    )
    with_amount = candidates.withColumn(
        "gross_amount", amount.otherwise(col("gross_amount"))
    )
    return _fill_missing_columns(
        with_amount, "product", ["product_key", "product_id", "product_from"]
    )


def _fill_missing_columns(
    candidates: DataFrame, dimension: str, columns: list[str]
) -> DataFrame:
    """Fill null dimension columns from the `found` struct and flag the repaired rows."""
    filled_columns = {name: coalesce(name, f"found.{name}") for name in columns}
    repaired_flag = {
        f"{dimension}_repaired": isnull(f"{dimension}_key") & isnotnull("found")
    }
    return candidates.withColumns(filled_columns | repaired_flag).drop("found")
