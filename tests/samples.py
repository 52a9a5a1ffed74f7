"""Small sample feeds for the tests. All names, IDs and data quality defects are synthetic."""

import random
import uuid
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)


class Change(NamedTuple):
    fields: tuple
    loaded_at: datetime
    action: str = "INSERT"
    is_update: bool = False
    place: int | None = None


# Covers two batches on the same day, one exactly at the cutoff, one with fractional seconds
# and one after the reporting period.
MESSY_BATCHES = [
    datetime(2022, 12, 30, 2),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 2, 31),
    datetime(2023, 5, 1),
    datetime(2023, 10, 20, 23, 59, 59, 500_000),
    datetime(2023, 11, 1),
    datetime(2023, 12, 24, 6),
    datetime(2024, 2, 10, 6),
]

MALFORMED_VALUES = [
    None,
    "",
    "  ",
    "n/a",
    "2023-05",
    "2023-02-30",
    "-1",
    "0.4",
    "1,5",
    "9" * 45,
    "\t",
]
NAMES = [
    "ann lee",
    "ANN LEE",
    "Ann Lea",
    "Ann Leah",
    "An Lea",
    "o'neil-öst",
    "Бо",
    "Ба",
    "Jo 🎁",
]
CITIES = [None, " ", "oslo", " OSLO", "oslo", "st. évian"]
ACTIVITY_TYPES = [
    "login",
    "view",
    " VIEW",
    "Purchase",
    "logout",
    "view\t",
    "Évaluation",
]


def write_feeds(data_dir: Path, feeds: dict[Feed, list[Change]]) -> str:
    """Append one Parquet file to each feed's change log and return the logs' parent directory."""
    for feed in FEEDS:
        log_dir = data_dir / f"{feed.name}_raw.parquet"
        if feeds.get(feed) or not log_dir.exists():
            log_dir.mkdir(parents=True, exist_ok=True)
            temp_path = log_dir / f".{uuid.uuid4().hex}"
            pq.write_table(_to_arrow_table(feed, feeds.get(feed, [])), temp_path)
            temp_path.rename(log_dir / f"{temp_path.name[1:]}.parquet")
    return str(data_dir)


def _to_arrow_table(feed: Feed, changes: list[Change]) -> pa.Table:
    """Convert changes to an Arrow table with the feed's change log schema.

    Later batches get lower sequence numbers, and repeats of one object share a sequence number.
    """
    seq_by_id, batch_sizes = {}, Counter()
    for change in changes:
        position = batch_sizes[change.loaded_at] = batch_sizes[change.loaded_at] + 1
        minutes_left = (datetime(2030, 1, 1) - change.loaded_at) // timedelta(minutes=1)
        seq_by_id.setdefault(
            id(change), minutes_left * 100_000 + (change.place or position)
        )
    columns = {"change_seq": pa.array([seq_by_id[id(c)] for c in changes], pa.int64())}
    for position, name in enumerate(feed.columns):
        columns[name] = pa.array([c.fields[position] for c in changes], pa.string())
    columns["change_action"] = pa.array([c.action for c in changes], pa.string())
    columns["is_update"] = pa.array([c.is_update for c in changes], pa.bool_())
    columns["loaded_at"] = pa.array([c.loaded_at for c in changes], pa.timestamp("us"))
    return pa.table(columns)


def parse_batch(loaded_at: datetime, text: str) -> list[Change]:
    """Parse changes from text: `;` separates rows, `,` fields, and a leading `~` marks a delete."""
    return [
        Change(
            tuple(field or None for field in row.removeprefix("~").split(",")),
            loaded_at,
            "DELETE" if row.startswith("~") else "INSERT",
        )
        for row in text.split(";")
    ]


def between(
    feeds: dict[Feed, list[Change]], first: int, last: int
) -> dict[Feed, list[Change]]:
    """Filter each feed to the `MESSY_BATCHES` from index `first` to `last`, inclusive."""
    batch_times = MESSY_BATCHES[first : last + 1]
    return {
        feed: [c for c in rows if c.loaded_at in batch_times]
        for feed, rows in feeds.items()
    }


def split_round_robin(
    feeds: dict[Feed, list[Change]], ways: int
) -> list[dict[Feed, list[Change]]]:
    """Split rows round-robin into `ways` deliveries, preserving each row's position in its feed."""
    numbered = {
        f: [c._replace(place=n) for n, c in enumerate(rows, 1)]
        for f, rows in feeds.items()
    }
    return [
        {feed: rows[offset::ways] for feed, rows in numbered.items()}
        for offset in range(ways)
    ]


def generate_messy_feeds(seed: int = 7) -> dict[Feed, list[Change]]:
    """Generate many duplicates, updates, malformed values, deletes and reinserts over a few keys."""
    rng = random.Random(seed)

    def random_id(prefix: str, count: int) -> str:
        return rng.choice(["{}", "{}", " {} "]).format(
            f"{prefix}{rng.randrange(count)}"
        )

    def random_date() -> str:
        day = date(2022, 11, 1) + timedelta(
            rng.choice([0, 59, 131, 181, 365, rng.randrange(470)])
        )
        return day.strftime(rng.choice(["%Y-%m-%d", "%m/%d/%Y", " %d-%b-%Y"]))

    def random_timestamp(loaded_at: datetime) -> str:
        lag = timedelta(
            days=rng.choice([0, 0, 30, 31, 200]), minutes=15 * rng.randrange(9)
        )
        return (loaded_at - lag).strftime(
            rng.choice(["%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S.%fZ"])
        )

    def random_amount() -> str:
        return rng.choice(
            ["0", "-0.004", "19.995", "+20.00", "1.5e+3", "31000.07", "333.33"]
        )

    row_factories = {
        CUSTOMERS: lambda _: (
            random_id("c", 16),
            rng.choice(NAMES),
            rng.choice(CITIES),
            random_date(),
        ),
        PRODUCTS: lambda _: (
            random_id("p", 9),
            rng.choice(["Pen", "ink pot "]),
            rng.choice(["office", "OFFICE", "audio/video"]),
            random_amount(),
        ),
        ORDERS: lambda _: (
            random_id("o", 30),
            random_id("c", 18),
            random_date(),
            random_amount(),
        ),
        ORDER_ITEMS: lambda _: (
            random_id("i", 300),
            random_id("o", 32),
            random_id("p", 10),
            rng.choice(["1", "2", "2.5", "1e1"]),
        ),
        USER_ACTIVITY: lambda loaded_at: (
            random_id("a", 250),
            random_id("c", rng.choice([1, 3, 18])),
            rng.choice(ACTIVITY_TYPES),
            random_timestamp(loaded_at),
        ),
    }
    events_per_batch = {
        CUSTOMERS: 14,
        PRODUCTS: 8,
        ORDERS: 24,
        ORDER_ITEMS: 110,
        USER_ACTIVITY: 50,
    }
    return {
        feed: _generate_history(
            rng, row_factories[feed], events_per_batch[feed], FEEDS.index(feed)
        )
        for feed in FEEDS
    }


def _generate_history(
    rng: random.Random, row_factory, events_per_batch: int, feed_index: int
) -> list[Change]:
    changes = []
    for batch_index, loaded_at in enumerate(MESSY_BATCHES):
        is_empty_batch = batch_index == feed_index + 1
        for _ in range(0 if is_empty_batch else events_per_batch):
            new_row = row_factory(loaded_at)
            old_row = rng.choice(changes).fields if changes else new_row
            position = rng.randrange(4)
            updated_row = (
                *old_row[:position],
                new_row[position],
                *old_row[position + 1 :],
            )
            malformed_row = (
                *old_row[:position],
                rng.choice(MALFORMED_VALUES),
                *old_row[position + 1 :],
            )
            scenarios = [
                [Change(new_row, loaded_at)],
                [Change(new_row, loaded_at)] * 2,
                [Change(old_row, loaded_at)],
                [
                    Change(old_row, loaded_at, "DELETE", True),
                    Change(updated_row, loaded_at, "INSERT", True),
                ],
                [
                    Change(
                        malformed_row,
                        loaded_at,
                        rng.choice(["INSERT", "INSERT", "DELETE"]),
                    )
                ],
                [Change(old_row, loaded_at, "DELETE")],
            ]
            changes += rng.choices(scenarios, weights=[8, 1, 2, 4, 3, 2])[0]
    return changes
