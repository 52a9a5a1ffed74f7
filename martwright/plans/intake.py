"""Raw-layer ingestion: rows are ingested once and stay pending until they are consumed.

Progress is tracked by delivery number, not batch time, so a batch may be split across deliveries
or arrive out of order.
"""

from collections.abc import Callable
from functools import partial

from martwright.plans.layers import raw_table
from martwright.session import run_concurrently
from martwright.sources.change_logs import Delivery
from martwright.sources.feeds import FEEDS, FeedRows
from martwright.storage.scratch import scratch_scope
from martwright.storage.warehouse import Warehouse


def ingest_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Append a delivery to the raw tables unless it has already been ingested."""
    rows_by_table = {
        warehouse[raw_table(feed)]: rows for feed, rows in delivery.feeds.items()
    }
    tasks = [
        partial(raw.append, rows, delivery.number)
        for raw, rows in rows_by_table.items()
    ]
    run_concurrently(warehouse.spark, tasks)
    warehouse.bookmark("received").advance(delivery.number)


def read_raw_tables(warehouse: Warehouse) -> FeedRows:
    """Read all rows of the five raw tables."""
    return {feed: warehouse[raw_table(feed)].read() for feed in FEEDS}


def pending_rows(warehouse: Warehouse) -> FeedRows:
    """Return the pending raw rows without marking them as consumed."""
    last_committed = warehouse.bookmark("finished").position()
    tables = {feed: warehouse[raw_table(feed)] for feed in FEEDS}
    return {
        feed: raw.appended(raw.version_at(last_committed))
        for feed, raw in tables.items()
    }


def consume_pending(warehouse: Warehouse, handler: Callable[[Delivery], None]) -> None:
    """Pass all pending rows to `handler` as one delivery, then mark them as consumed.

    The delivery's end offset is checkpointed first. If `handler` fails, the next call retries the
    same delivery before processing anything received since.
    """
    received, started, committed = map(
        warehouse.bookmark, ("received", "begun", "finished")
    )
    while (last_committed := committed.position()) < received.position():
        if started.position() == last_committed:
            started.advance(received.position())
        end_offset, feeds = started.position(), {}
        for feed in FEEDS:
            raw = warehouse[raw_table(feed)]
            if raw.version_at(last_committed) < min(
                raw.version, raw.version_at(end_offset)
            ):
                feeds[feed] = raw.appended(
                    raw.version_at(last_committed), raw.version_at(end_offset)
                )
        with scratch_scope():
            handler(Delivery(end_offset, feeds))
        committed.advance(end_offset)
