"""Run the warehouse's jobs from the command line."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from martwright.jobs.changes import read_pending_changes
from martwright.jobs.marts import refresh_for_day
from martwright.jobs.operations import process_available
from martwright.jobs.validation import replay_all
from martwright.plans import maintenance
from martwright.plans.erasure import erase_deleted_customers
from martwright.plans.marts import refresh_marts
from martwright.plans.readers import read_valid_changes
from martwright.plans.runs import load_pending, register_views, count_table_rows
from martwright.plans.sales_fact import rebuild_sales, repair_sales
from martwright.session import build_session
from martwright.sources.feeds import FEEDS
from martwright.storage.warehouse import Warehouse
from martwright.streaming.engagement import start_engagement_status
from martwright.streaming.hourly_activity import start_hourly_activity
from martwright.streaming.landing import (
    load_files_to_marts,
    start_file_load,
    start_landed_orders,
    start_landing_to_marts,
)
from martwright.streaming.marts import start_mart_refresh
from martwright.streaming.order_lines import start_line_matching
from martwright.streaming.sessions import start_sessions
from martwright.streaming.star import start_curation
from martwright.streaming.validation import start_validation

STREAMS = {
    "validation": start_validation,
    "curation": start_curation,
    "marts": start_mart_refresh,
    "files": start_file_load,
    "landed-orders": start_landed_orders,
    "landing-to-marts": start_landing_to_marts,
    "hourly-activity": start_hourly_activity,
    "sessions": start_sessions,
    "line-matching": start_line_matching,
    "engagement": start_engagement_status,
}

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

ARGUMENTS = {
    "storage": {"help": "where the warehouse is kept"},
    "source": {
        "help": "the folder of the change logs, or the landing folder of CSV files"
    },
    "stream": {"choices": STREAMS},
    "day": {"type": date.fromisoformat, "help": "the date to draw the marts up on"},
    "feed": {"choices": FEEDS_BY_NAME},
    "reader": {"help": "the name under which the reader's position is kept"},
    "output": {"help": "a new folder to write the rows to as Parquet"},
    "statement": {"help": "a SELECT over the warehouse's tables"},
    "query": {
        "help": "a query's module and name, such as analytics.revenue.sales_cube"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the marts' date; default: the last batch's",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the batch's time",
    },
    "--drain": {"action": "store_true", "help": "process what is there and stop"},
    "--output": {
        "help": "a new folder to write the result to as Parquet, instead of showing it"
    },
}

MAX_DISPLAY_ROWS = 50


def process(args: argparse.Namespace) -> None:
    """Process new change log files through every layer."""
    process_available(build_session(), args.source, args.storage, args.as_of)


def refresh(args: argparse.Namespace) -> None:
    """Refresh the marts for another as-of date, even without new data."""
    refresh_for_day(build_session(), args.storage, args.day)


def load_files(args: argparse.Namespace) -> None:
    """Load new CSV files through every layer as a single batch."""
    load_files_to_marts(build_session(), args.source, args.storage, args.load_time)


def stream(args: argparse.Namespace) -> None:
    """Run a streaming query until it terminates."""
    trigger_kwargs = {"every": None} if args.drain else {}
    STREAMS[args.stream](_open(args), args.source, **trigger_kwargs).awaitTermination()


def pending(args: argparse.Namespace) -> None:
    """Show the raw rows pending validation."""
    read_pending_changes(_open(args), args.source).show(MAX_DISPLAY_ROWS)


def sizes(args: argparse.Namespace) -> None:
    """Show the row count of each table."""
    count_table_rows(_open(args)).orderBy("layer", "table_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    warehouse = _open(args)
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def report(args: argparse.Namespace) -> None:
    """Run one of the library's queries on a folder of change logs."""
    module_name, query_name = f"martwright.{args.query}".rsplit(".", 1)
    query = getattr(importlib.import_module(module_name), query_name)
    _write_or_show(query(build_session(), args.source), args)


def repair(args: argparse.Namespace) -> None:
    """Backfill missing customer and product keys in the fact table, and refresh the marts."""
    _update_fact_and_marts(repair_sales, args)


def rebuild(args: argparse.Namespace) -> None:
    """Rebuild the fact table from the valid tables, and refresh the marts."""
    _update_fact_and_marts(rebuild_sales, args)


def changes(args: argparse.Namespace) -> None:
    """Export the net changes to a valid table since the reader's last read."""
    feed = FEEDS_BY_NAME[args.feed]
    with read_valid_changes(
        build_session(), args.storage, feed, args.reader
    ) as changes_df:
        changes_df.write.parquet(args.output)


def replay(args: argparse.Namespace) -> None:
    """Replay rows quarantined only for a dollar sign or thousands separators in a numeric field."""
    replay_all(_open(args)).groupBy("feed", "outcome").count().show(MAX_DISPLAY_ROWS)


def erase(args: argparse.Namespace) -> None:
    """Erase deleted customers' data, and list the old folders that must then be deleted."""
    print(*erase_deleted_customers(_open(args), args.as_of).folders_to_delete, sep="\n")


def snapshot(args: argparse.Namespace) -> None:
    """Write full snapshots of the changed tables, and list the folders that may then be deleted."""
    print(*maintenance.take_snapshots(_open(args)), sep="\n")


def reset(args: argparse.Namespace) -> None:
    """Truncate every table and clear all saved progress."""
    maintenance.reset(_open(args))


COMMANDS = {
    process: ["storage", "source", "--as-of"],
    refresh: ["storage", "day"],
    load_files: ["storage", "source", "--load-time"],
    stream: ["stream", "storage", "source", "--drain"],
    pending: ["storage", "source"],
    sizes: ["storage"],
    sql: ["storage", "statement", "--output"],
    report: ["query", "source", "--output"],
    repair: ["storage", "--as-of"],
    rebuild: ["storage", "--as-of"],
    changes: ["storage", "feed", "reader", "output"],
    replay: ["storage"],
    erase: ["storage", "--as-of"],
    snapshot: ["storage"],
    reset: ["storage"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(run=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)
    args.run(args)


def _open(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.storage)


def _update_fact_and_marts(
    update_fact: Callable[[Warehouse], object], args: argparse.Namespace
) -> None:
    warehouse = _open(args)
    load_pending(warehouse)
    update_fact(warehouse)
    refresh_marts(warehouse, args.as_of)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
