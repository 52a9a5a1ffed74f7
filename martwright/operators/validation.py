"""Validation and cleansing of a feed's raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lag, lit, struct, when

from martwright.operators.changes import is_removal, merge_changes
from martwright.operators.joins import lookup_join, union_all
from martwright.sources.change_logs import FEED_ORDER, SOURCE_METADATA_SCHEMA
from martwright.sources.feeds import Feed

VALID = "VALID"

# Quarantine stores raw field values, except for these fields, which are stored parsed.
PARSED_IN_QUARANTINE = ("signup_date",)


def classify_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each field's parsed value, and `record_status`: VALID or the first failed rule."""
    parsed = {
        f"parsed_{field.name}": field.parse(col(field.name)) for field in feed.fields
    }
    failures = [
        when(rule.fails(col(f"parsed_{rule.field}")), rule.reason)
        for rule in feed.rules
    ]
    # The explode blocks predicate pushdown on the status, which would repeat the parsing.
    status = explode(array(coalesce(*failures, lit(VALID))))
    return raw_df.withColumns(parsed).withColumn("record_status", status)


def cleanse(classified_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the raw text of classified rows with trimmed, typed and case-normalised values."""
    parsed = {field: col(f"parsed_{field.name}") for field in feed.fields}
    cleaned = {
        field.name: field.recase(value) if field.recase else value
        for field, value in parsed.items()
    }
    return classified_df.withColumns(cleaned).drop(
        *[f"parsed_{name}" for name in feed.columns]
    )


def accepted(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the cleansed rows that pass every validation rule."""
    return cleanse(
        classify_rows(raw_df, feed).filter(col("record_status") == VALID), feed
    )


def validate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse all rows once and add a `verdict` for `get_accepted_rows` and `get_rejected_rows`.

    All fields are cleansed. Rejected rows also keep their original values in `raw_<field>` and the
    first failed rule in `error_message`.
    """
    is_rejected = col("record_status") != VALID
    audit_sources = {f"raw_{name}": name for name in feed.columns} | {
        "error_message": "record_status"
    }
    audit_columns = {
        name: when(is_rejected, col(source)) for name, source in audit_sources.items()
    }
    audit_columns["verdict"] = when(is_rejected, "rejected").otherwise("accepted")
    return cleanse(classify_rows(raw_df, feed).withColumns(audit_columns), feed)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("verdict = 'accepted'")


def get_rejected_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that failed validation, in quarantine format."""
    raw_values = {
        n: col(f"raw_{n}") for n in feed.columns if n not in PARSED_IN_QUARANTINE
    }
    rejected_df = validated_df.filter("verdict = 'rejected'").withColumns(raw_values)
    return rejected_df.withColumnRenamed("loaded_at", "load_timestamp")


def validated_schema(feed: Feed) -> str:
    """Return the DDL schema of the columns retained from `validate_rows`."""
    raw_fields = ", ".join(f"raw_{name} string" for name in feed.columns)
    result_fields = "error_message string, verdict string"
    return f"{feed.typed_schema}, loaded_at timestamp_ntz, {SOURCE_METADATA_SCHEMA}, {raw_fields}, {result_fields}"


def quarantine_schema(feed: Feed) -> str:
    """Return the DDL schema for rejected rows: fields, batch time, error and source metadata."""
    fields = ", ".join(
        f"{field.name} {field.data_type if field.name in PARSED_IN_QUARANTINE else 'string'}"
        for field in feed.fields
    )
    return f"{fields}, load_timestamp timestamp_ntz, error_message string, {SOURCE_METADATA_SCHEMA}"


def build_batch_upserts(cleaned_df: DataFrame, feed: Feed) -> DataFrame:
    """Build upserts for the valid table: the latest accepted row per business key and batch."""
    return _get_latest_rows(cleaned_df, feed, per=[feed.key, "loaded_at"])


def build_upserts_from_raw(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Validate raw rows and apply `build_batch_upserts` to the accepted ones."""
    return build_batch_upserts(accepted(raw_df, feed), feed)


def build_late_upserts(
    existing_df: DataFrame, new_df: DataFrame, feed: Feed
) -> DataFrame:
    """Build upserts for late-arriving data, as if existing and new accepted rows arrived in order.

    Each key's upserts start at its latest existing batch, so an older row never overwrites newer
    data. It can only correct the record's insert time, `load_timestamp`.
    """
    key_window = Window.partitionBy(feed.key).orderBy("loaded_at")
    history = build_batch_upserts(union_all(existing_df, new_df), feed)
    history = history.withColumn(
        "was_absent", lag("is_delete", 1, True).over(key_window)
    )
    inserted_at = F.max(when(col("was_absent"), col("loaded_at"))).over(key_window)
    key_watermarks = existing_df.groupBy(feed.key).agg(
        F.max("loaded_at").alias("settled_at")
    )
    upserts = lookup_join(
        history.withColumn("load_timestamp", inserted_at), key_watermarks, feed.key
    )
    return upserts.filter("settled_at IS NULL OR loaded_at >= settled_at")


def valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest accepted row per business key, unless that row is a DELETE."""
    latest_df = _get_latest_rows(accepted(raw_df, feed), feed, per=[feed.key])
    return latest_df.filter("NOT is_delete").select(feed.columns)


def compute_valid_changes(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute each batch's net changes to the valid records, starting from an empty table."""
    upserts = build_upserts_from_raw(raw_df, feed)
    return merge_changes(upserts.select(feed.columns).limit(0), upserts, [feed.key])


def _get_latest_rows(cleaned_df: DataFrame, feed: Feed, per: list[str]) -> DataFrame:
    """Return the latest accepted row per group, breaking ties within a file by greatest values.

    Uses an aggregate rather than a window so that hot keys are deduplicated before the shuffle.
    """
    order_columns = [name for name in FEED_ORDER if name not in per]
    latest_row = F.max(
        struct(*order_columns, *feed.attributes, is_removal().alias("is_delete"))
    )
    latest_df = cleaned_df.groupBy(per).agg(latest_row.alias("last"))
    return latest_df.select(
        *per, *[f"last.{name}" for name in (*feed.attributes, "is_delete")]
    )
