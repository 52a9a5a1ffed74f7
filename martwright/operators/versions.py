"""Record versioning for type 2 slowly changing dimensions (SCD2)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lead, lit, row_number, struct

from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.changes import diff_to_changes
from martwright.operators.joins import union_all

# The `effective_to` of a version that is still current.
OPEN_END_DATE = date(9999, 12, 31)


def build_validity_periods(
    upserts: DataFrame, record_id: str, *tie_breakers: Column
) -> DataFrame:
    """Return one row per non-delete upsert, valid until the record's next upsert.

    Adds `valid_from`, `valid_to` (null for current rows) and `is_first`. The input must not
    contain no-op upserts.
    """
    record_window = Window.partitionBy(record_id).orderBy("loaded_at", *tie_breakers)
    validity_columns = {
        "valid_from": col("loaded_at"),
        "valid_to": lead("loaded_at").over(record_window),
        "is_first": row_number().over(record_window) == 1,
    }
    return upserts.withColumns(validity_columns).filter("NOT is_delete")


def version_changes(stored: DataFrame, upserts: DataFrame, record_id: str) -> DataFrame:
    """Return the SCD2 changes that close superseded versions and open new ones.

    Both are derived from one window, so they are written atomically. A version superseded by a
    later part of the same batch gets a zero-length validity period.
    """
    values = struct(*[name for name in stored.columns if name != record_id])
    current_versions = stored.filter("is_current").withColumns(
        {"loaded_at": col("effective_from"), "is_delete": lit(False), "before": values}
    )
    versions = build_validity_periods(
        union_all(current_versions, upserts), record_id, isnull("before")
    ).withColumns(
        {
            "effective_from": col("valid_from"),
            "effective_to": coalesce("valid_to", timestamp_ntz_literal(OPEN_END_DATE)),
            "is_current": isnull("valid_to"),
            "loaded_at": coalesce("valid_to", "valid_from"),
        }
    )
    return diff_to_changes(
        versions.select(record_id, "loaded_at", "before", values.alias("after"))
    )
