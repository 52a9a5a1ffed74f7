"""Feeds that arrive as Parquet change logs, one file or folder `<feed>_raw.parquet` each.

Every source yields *raw rows*: the feed's four fields as text, followed by

- `change_seq`: the row's place in its log;
- `change_action` and `is_update`: `INSERT` or `DELETE`, and whether it is half of an update;
- `loaded_at`: the time of its batch, which stands in for the clock everywhere;
- `sent_at` and `file_name`: when and in which CSV file it was first delivered. They keep the rows
  in order when several deliveries are loaded as one batch.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.dates import timestamp_ntz_literal, format_timestamp
from martwright.operators.joins import union_all
from martwright.sources.feeds import FEEDS, Feed, FeedRows

LOG_SCHEMA = "change_seq bigint, change_action string, is_update boolean, loaded_at timestamp_ntz"

# All raw row columns other than the business fields and the batch time.
SOURCE_METADATA_SCHEMA = """change_seq bigint, change_action string, is_update boolean,
                   sent_at timestamp_ntz, file_name string"""

# Sort columns that define the order in which a feed's rows are applied.
FEED_ORDER = ("loaded_at", "sent_at", "file_name", "change_seq")

# Generic business field names, used when several feeds share a DataFrame.
NUMBERED_FIELDS = ("field_1", "field_2", "field_3", "field_4")

# By default a file stream ignores files more than a week older than the newest one it has seen.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Delivery:
    """Raw rows that arrived together, from any mix of old and new batches.

    Deliveries are numbered from 1 in arrival order, and their rows are immutable. A delivery may be
    processed a few batches at a time, in time order, and replayed any number of times.
    """

    number: int
    feeds: FeedRows

    def before(self, cutoff: date | datetime) -> "Delivery":
        """Return this delivery filtered to the batches before `cutoff`."""
        is_before = col("loaded_at") < timestamp_ntz_literal(cutoff)
        return Delivery(
            self.number, {f: rows.filter(is_before) for f, rows in self.feeds.items()}
        )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all raw rows of one feed."""
    reader = spark.read.schema(f"{feed.text_schema}, {LOG_SCHEMA}")
    return as_raw_rows(reader.parquet(f"{data_dir}/{feed.name}_raw.parquet"))


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> FeedRows:
    """Read all raw rows of the given feeds."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def read_single_delivery(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> Delivery:
    """Read the feeds as one delivery, for a warehouse that will receive no other deliveries."""
    return Delivery(1, read_feeds(spark, data_dir, feeds))


def stream_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS, **options: str
) -> DataFrame:
    """Union the feeds into one stream of raw rows so they share triggers and a checkpoint."""

    def read_stream(feed: Feed) -> DataFrame:
        # A file stream requires a directory unless its path is a glob pattern, hence the braces.
        reader = spark.readStream.schema(f"{feed.text_schema}, {LOG_SCHEMA}")
        reader.options(**FILE_AGE_OPTIONS, **options)
        return as_raw_rows(reader.parquet(f"{data_dir}/{{{feed.name}_raw.parquet}}"))

    return union_feeds({feed: read_stream(feed) for feed in feeds}, number_fields)


def as_raw_rows(change_log: DataFrame) -> DataFrame:
    """Add the delivery metadata columns to a change log."""
    return change_log.selectExpr(
        "*", "loaded_at AS sent_at", "string(NULL) AS file_name"
    )


def number_fields(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rename the feed's business fields to `field_1` through `field_4`."""
    return rows.withColumnsRenamed(dict(zip(feed.columns, NUMBERED_FIELDS)))


def fields_as_text(rows: DataFrame, feed: Feed) -> DataFrame:
    """Cast business fields to strings and apply `number_fields`. Timestamps keep microseconds."""
    dtypes = dict(rows.dtypes)
    string_columns = {
        name: (
            format_timestamp(name)
            if dtypes[name] == "timestamp_ntz"
            else col(name).cast("string")
        )
        for name in feed.columns
    }
    return number_fields(rows.withColumns(string_columns), feed)


def union_feeds(
    feeds: FeedRows, transform: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Transform each feed to a common schema and union the results with a leading `feed` column."""
    tagged = [
        transform(rows, feed).select(lit(feed.name).alias("feed"), "*")
        for feed, rows in feeds.items()
    ]
    return union_all(*tagged)


def extract_feed(unioned: DataFrame, feed: Feed) -> DataFrame:
    """Filter unioned rows to one feed and restore its original field names."""
    rows = unioned.filter(col("feed") == feed.name).drop("feed")
    return rows.withColumnsRenamed(dict(zip(NUMBERED_FIELDS, feed.columns)))


def filter_loaded_after(rows: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows loaded after `watermark`, or all rows if it is None."""
    return (
        rows
        if watermark is None
        else rows.filter(col("loaded_at") > timestamp_ntz_literal(watermark))
    )


def iter_batch_times(rows: DataFrame) -> Iterator[datetime]:
    """Yield distinct batch times in ascending order, querying each one lazily."""
    batch_time = None
    while (
        batch_time := filter_loaded_after(rows, batch_time)
        .agg(F.min("loaded_at"))
        .first()[0]
    ):
        yield batch_time


def get_latest_batch_time(rows: DataFrame) -> datetime | None:
    """Return the latest batch time, or None if there are no rows."""
    return rows.agg(F.max("loaded_at")).first()[0]
