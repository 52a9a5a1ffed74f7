"""Reprocess quarantined rows after normalizing their numeric formatting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, translate, trim, when

from martwright.operators.joins import lookup_join
from martwright.operators.validation import validate_rows, get_accepted_rows
from martwright.plans.layers import checked_table, invalid_table, valid_table
from martwright.plans.validation import route_validated_rows
from martwright.sources.change_logs import FEED_ORDER
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse

# Feeds whose last field is numeric.
NUMERIC_FEEDS = (PRODUCTS, ORDERS, ORDER_ITEMS)

# A number with an optional dollar sign and thousands separators. Excludes the ambiguous "18,75".
FORMATTED_NUMBER_PATTERN = r"\A\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def replay_rejected(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Revalidate quarantined rows without `$` and commas, and merge those that pass in feed order.

    Returns the recovered rows with their `raw_value` and an `outcome`: SUPERSEDED if a later
    accepted row has the same key, otherwise this call's effect on the valid record. The rows remain
    in quarantine, and the next star schema load picks up the changes. A second call writes nothing.
    """
    route_validated_rows(warehouse, feed)
    checked = warehouse[checked_table(feed)]
    valid = warehouse[valid_table(feed)]
    numeric_column = feed.columns[-1]
    sort_key = struct(*FEED_ORDER, *feed.attributes)

    quarantined = (
        warehouse[invalid_table(feed)]
        .read()
        .withColumnRenamed("load_timestamp", "loaded_at")
    )
    normalized = quarantined.filter(
        trim(numeric_column).rlike(FORMATTED_NUMBER_PATTERN)
    ).withColumns(
        {
            "raw_value": col(numeric_column),
            numeric_column: translate(numeric_column, "$,", ""),
        }
    )
    recovered = materialize(
        get_accepted_rows(validate_rows(normalized.distinct(), feed)).withColumn(
            "place", sort_key
        )
    )
    ids = recovered.select(feed.key).distinct()

    def read_sort_keys() -> DataFrame:
        accepted = lookup_join(
            get_accepted_rows(checked.read()), ids, feed.key, "left_semi"
        )
        return accepted.select(feed.key, sort_key.alias("place"))

    def read_valid_records(alias: str) -> DataFrame:
        return valid.read(matching=ids).select(
            feed.key, struct(*feed.attributes).alias(alias)
        )

    before = read_valid_records("before")
    unmerged = lookup_join(
        recovered, read_sort_keys(), [feed.key, "place"], "left_anti"
    )
    if not unmerged.isEmpty():
        checked.append(unmerged, mark=None)
        route_validated_rows(warehouse, feed)

    latest_sort_keys = (
        read_sort_keys().groupBy(feed.key).agg(F.max("place").alias("last_place"))
    )
    for lookup in (latest_sort_keys, before, read_valid_records("after")):
        recovered = lookup_join(recovered, lookup, feed.key)
    outcome = (
        when(col("place") < col("last_place"), "SUPERSEDED")
        .when(col("before").eqNullSafe(col("after")), "UNCHANGED")
        .when(isnull("before"), "INSERTED")
        .when(isnull("after"), "DELETED")
        .otherwise("UPDATED")
    )
    return recovered.select(
        "change_seq",
        col(feed.key).alias("record_id"),
        "raw_value",
        col(numeric_column).cast("decimal(21,2)").alias("repaired_value"),
        outcome.alias("outcome"),
    )
