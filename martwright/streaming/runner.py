"""File streams that ingest each file into the raw tables once and pass the new rows to a job."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.intake import consume_pending, ingest_delivery
from martwright.sources.change_logs import Delivery, stream_feeds, extract_feed
from martwright.sources.feeds import FEEDS, Feed
from martwright.storage.scratch import cached, scratch_scope
from martwright.storage.warehouse import Warehouse

EVERY_MINUTE = "1 minute"
EVERY_TWO_MINUTES = "2 minutes"

# Session config key that limits how many backlog bytes one trigger reads from each feed.
TRIGGER_BYTES_SETTING = "spark.martwright.maxBytesPerTrigger"
DEFAULT_TRIGGER_BYTES = 32 << 30


def start_stream(
    warehouse: Warehouse,
    read_stream: Callable[..., DataFrame],
    ingest_batch: Callable[[DataFrame, int], None],
    process_pending: Callable[[], None],
    every: str | None,
) -> StreamingQuery:
    """Process the backlog of `read_stream(**options)`, then keep streaming unless `every` is None.

    `ingest_batch(batch_df, batch_number)` stores a micro-batch; a replay gets the same number.
    `process_pending()` processes the stored rows. Before this returns, the backlog is ingested in
    size-limited triggers and then processed as a whole, so trigger boundaries do not affect results.
    """

    def start_query(
        options: dict[str, str], after_batch: Callable[[], None], **trigger
    ) -> StreamingQuery:
        def on_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                ingest_batch(batch_df, batch_id + 1)
                after_batch()

        writer = (
            read_stream(**options)
            .writeStream.foreachBatch(on_micro_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", warehouse.checkpoint_location
        ).start()

    max_bytes = warehouse.spark.conf.get(
        TRIGGER_BYTES_SETTING, str(DEFAULT_TRIGGER_BYTES)
    )
    backlog_query = start_query(
        {"maxBytesPerTrigger": max_bytes}, lambda: None, availableNow=True
    )
    backlog_query.awaitTermination()
    with scratch_scope():
        process_pending()
    return (
        start_query({}, process_pending, processingTime=every)
        if every
        else backlog_query
    )


def start_feed_stream(
    warehouse: Warehouse,
    data_dir: str,
    apply: Callable[[Delivery], None] | None,
    every: str | None,
    feeds: Sequence[Feed] = FEEDS,
) -> StreamingQuery:
    """Run `start_stream` on the change logs in `data_dir`. Without `apply`, rows stay pending."""

    def ingest_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Filters are not pushed down to micro-batch files; uncached, each writer would scan all feeds.
        with cached(batch_df):
            feed_names = {
                row.feed for row in batch_df.select("feed").distinct().collect()
            }
            if feed_dfs := {
                feed: extract_feed(batch_df, feed)
                for feed in feeds
                if feed.name in feed_names
            }:
                ingest_delivery(warehouse, Delivery(batch_number, feed_dfs))

    def process_pending() -> None:
        if apply:
            consume_pending(warehouse, apply)

    read_stream = partial(stream_feeds, warehouse.spark, data_dir, feeds)
    return start_stream(warehouse, read_stream, ingest_batch, process_pending, every)


def ingest_new_files(warehouse: Warehouse, data_dir: str) -> None:
    """Ingest all new change log files into the warehouse, leaving their rows pending."""
    start_feed_stream(warehouse, data_dir, apply=None, every=None)


def drain_to_temp_warehouse(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], source_dir: str
) -> Warehouse:
    """Stream all available data in `source_dir` into a temporary warehouse and return it."""
    warehouse = Warehouse.temporary(spark)
    start_query(warehouse, source_dir, every=None).awaitTermination()
    return warehouse
