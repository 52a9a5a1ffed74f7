"""Data quality audits for individual feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from martwright.audits.verdicts import row_verdicts, is_final_state_valid
from martwright.functions.text import trim_to_null
from martwright.operators.changes import change_type
from martwright.operators.grouping import aggregate_high_cardinality
from martwright.operators.joins import lookup_join
from martwright.operators.validation import accepted
from martwright.sources.change_logs import read_feeds, union_feeds
from martwright.sources.feeds import FEEDS, Feed
from martwright.sources.landing import file_outcomes
from martwright.storage.scratch import materialize


def landing_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and skipped lines per landing file so that skipped errors stay visible."""
    return file_outcomes(spark.read.parquet(f"{data_dir}/landing_lines.parquet"))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and shares by feed, batch and status (passed or rejection reason)."""
    validation_results = union_feeds(read_feeds(spark, data_dir), row_verdicts)
    counts = validation_results.groupBy("feed", "loaded_at", "record_status").agg(
        count("*").alias("row_count")
    )
    batch_row_count = F.sum("row_count").over(Window.partitionBy("feed", "loaded_at"))
    return counts.withColumn("share", col("row_count") / batch_row_count)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, max length, cardinality and mode."""

    def unpivot_feed(df: DataFrame, feed: Feed) -> DataFrame:
        return df.unpivot([], feed.columns, "column_name", "raw")

    profile_keys = ["feed", "column_name"]
    feeds = read_feeds(spark, data_dir)
    unpivoted = union_feeds(feeds, unpivot_feed).selectExpr(
        *profile_keys,
        "trim(raw) AS value",
        "octet_length(raw) - octet_length(trim(raw)) AS padding",
    )
    agg_exprs = [
        count("*").alias("rows"),
        count_if(col("padding") > 0).alias("padded"),
        (char_length("value") + F.max("padding")).alias("length"),
    ]
    cell_count = sum(df.count() * len(feed.columns) for feed, df in feeds.items())
    value_stats = aggregate_high_cardinality(
        unpivoted, [*profile_keys, "value"], agg_exprs, cell_count
    )
    row_count = col("rows")
    is_non_empty = col("value") != ""
    profiles = value_stats.groupBy(profile_keys).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(isnull("value"), row_count)).alias("null_count"),
        F.sum(when(~is_non_empty, row_count)).alias("blank_count"),
        F.sum(when(is_non_empty, col("padded"))).alias("padded_count"),
        F.max("length").alias("max_length"),
        count_if(is_non_empty).alias("distinct_count"),
        F.min(when(is_non_empty, struct(-row_count, "value")))["value"].alias(
            "top_value"
        ),
        F.max(when(is_non_empty, row_count)).alias("top_count"),
    )

    # Include the columns of empty feeds, with counts of 0.
    values_sql = ", ".join(
        f"('{feed.name}', '{name}')" for feed in FEEDS for name in feed.columns
    )
    all_columns = spark.sql(f"VALUES {values_sql}").toDF(*profile_keys)
    count_cols = [name for name in profiles.columns if name.endswith("_count")]
    return all_columns.join(profiles, profile_keys, "left").fillna(0, count_cols)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids inserted more than once in a batch.

    `variants` is 1 for harmless exact duplicates and greater than 1 for conflicting records.
    """
    record_keys = ["loaded_at", "record_id"]

    def find_duplicate_inserts(df: DataFrame, feed: Feed) -> DataFrame:
        inserts = df.filter(change_type() == "INSERT").withColumn(
            "record_id", trim_to_null(feed.key)
        )
        # Duplicates are rare, so detect them by id before parsing any rows.
        inserts_by_key = inserts.groupBy(record_keys)
        duplicate_keys = inserts_by_key.agg(
            expr("min(change_seq) < max(change_seq) AS repeated")
        ).filter("repeated")
        candidates = lookup_join(inserts, duplicate_keys, record_keys, "left_semi")
        accepted_by_key = accepted(candidates, feed).groupBy(record_keys)
        return accepted_by_key.agg(
            count_distinct("change_seq").alias("deliveries"),
            count_distinct(struct(feed.attributes)).alias("variants"),
            F.max("change_seq").alias("last_change_seq"),
        )

    return union_feeds(read_feeds(spark, data_dir), find_duplicate_inserts).filter(
        "deliveries > 1"
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resolution status of each record with a rejected row.

    A record is FIXED if an accepted row followed its last rejection. Otherwise it is STALE if an
    older version is still valid, or MISSING if no valid version exists.
    """
    record_keys = ["feed", "record_id"]
    validation_results = union_feeds(read_feeds(spark, data_dir), row_verdicts).filter(
        "record_id IS NOT NULL"
    )
    validation_results = materialize(validation_results.drop("record_status"))
    rejections = validation_results.filter("NOT is_accepted AND NOT is_delete")
    rejection_stats = rejections.groupBy(record_keys).agg(
        count("*").alias("rejected_rows"), F.max("place").alias("last_rejected")
    )

    fixed_at_expr = (
        "IF(is_accepted AND NOT is_delete AND place > last_rejected, loaded_at, NULL)"
    )
    histories = lookup_join(validation_results, rejection_stats, record_keys, "inner")
    record_states = histories.groupBy(*record_keys, "rejected_rows").agg(
        F.max("last_rejected.loaded_at").alias("last_rejected_at"),
        is_final_state_valid().alias("is_valid"),
        F.min(expr(fixed_at_expr)).alias("fixed_at"),
    )
    outcome = (
        when(isnotnull("fixed_at"), "FIXED")
        .when(col("is_valid"), "STALE")
        .otherwise("MISSING")
    )
    return record_states.select(
        *record_keys,
        "rejected_rows",
        "last_rejected_at",
        outcome.alias("outcome"),
        "fixed_at",
    )
