"""Test table storage, bookmarks and scratch directories."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martwright.operators.changes import row_periods
from martwright.session import run_concurrently
from martwright.storage.progress import (
    decode_delivery_number,
    encode_watermark,
    decode_batch_time,
)
from martwright.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from martwright.storage.warehouse import TableSpec
from tests.support import get_file_mtimes, make_df, reopen_warehouse, format_rows

NOTES = TableSpec("test", "notes", "id bigint")
PRICES = TableSpec("test", "prices", "id string, price int", key=("id",))


@pytest.fixture
def upserts(spark):
    def build_upserts(day, **prices):
        rows = [
            (key, p, datetime(2024, 1, day), p is None) for key, p in prices.items()
        ]
        return make_df(
            spark, rows, f"{PRICES.schema}, loaded_at timestamp_ntz, is_delete boolean"
        )

    return build_upserts


def test_append_is_idempotent(spark, warehouse):
    assert warehouse[NOTES].read().dtypes == [("id", "bigint")]
    for watermark in (1, 1, 2):
        reopen_warehouse(warehouse)[NOTES].append(spark.range(watermark), watermark)
    assert format_rows(reopen_warehouse(warehouse)[NOTES].read()) == ["0", "0", "1"]


def test_uncommitted_write_is_ignored(spark, warehouse):
    uncommitted_path = (
        f"{warehouse.location}/generation-0/test/notes/00000001-append-1-deadbeef"
    )
    spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(uncommitted_path)
    assert warehouse[NOTES].mark == 0
    warehouse[NOTES].append(spark.range(1), mark=1)
    assert format_rows(reopen_warehouse(warehouse)[NOTES].read()) == ["0"]


def test_merge_writes_only_changed_rows(warehouse, upserts):
    prices = warehouse[PRICES]
    prices.merge(upserts(1, a=1, b=1, c=1, d=1), mark=1)
    initial_mtimes = get_file_mtimes(warehouse.location)
    prices.merge(upserts(2, a=2, b=None, c=1, e=1, f=None), mark=2)

    assert format_rows(reopen_warehouse(warehouse)[PRICES].read()) == [
        "a|2",
        "c|1",
        "d|1",
        "e|1",
    ]
    assert initial_mtimes.items() <= get_file_mtimes(warehouse.location).items()
    changes = format_rows(
        prices.changes(since=1), "id", "price", "change_action", "is_update"
    )
    assert changes == [
        "a|1|DELETE|True",
        "a|2|INSERT|True",
        "b|1|DELETE|False",
        "e|1|INSERT|False",
    ]

    prices.merge(upserts(3, a=2), mark=3)
    assert (prices.mark, prices.version) == (3, 2)


def test_history_has_validity_period_for_each_row_version(warehouse, upserts):
    batches = [upserts(1, a=1), upserts(2, a=2), upserts(3, a=None), upserts(4, a=1)]
    warehouse[PRICES].merge(batches[0].union(batches[1]), mark=1)
    warehouse[PRICES].merge(batches[2].union(batches[3]), mark=2)
    history_df = row_periods(warehouse[PRICES].changes(), ["id"])
    periods_df = history_df.select(F.day("valid_from"), F.day("valid_to"), "price")
    assert format_rows(periods_df) == ["1|2|1", "2|3|2", "4|-|1"]


def test_snapshot_preserves_rows_watermark_and_change_log(warehouse, upserts):
    prices = warehouse[PRICES]
    prices.merge(upserts(1, a=1, b=1), mark=1)
    prices.merge(upserts(2, a=2, b=None), mark=2)
    prices.take_snapshot()
    assert (prices.mark, prices.version, prices.changes().count()) == (2, 2, 5)
    assert [
        len(prices.superseded(reader_version)) for reader_version in (0, 1, None)
    ] == [0, 1, 2]

    prices.merge(upserts(3, a=3), mark=3)
    assert format_rows(prices.read()) == ["a|3"]
    input_files = "".join(prices.read().inputFiles())
    assert not any(directory in input_files for directory in prices.superseded())


def test_superseded_directories_can_be_deleted_after_changes_are_consumed(
    warehouse, upserts
):
    for day, price in enumerate([1, 2, 2], start=1):
        warehouse[PRICES].merge(upserts(day, a=price), mark=day)
    warehouse[PRICES].take_snapshot()
    for directory in warehouse[PRICES].superseded():
        shutil.rmtree(directory)

    prices = reopen_warehouse(warehouse)[PRICES]
    assert (prices.mark, prices.version) == (3, 2)
    prices.merge(upserts(4, b=1), mark=4)
    assert format_rows(prices.changes(since=2), "id") == ["b"]
    assert format_rows(prices.changes(), "id", "price") == ["a|2", "b|1"]
    with pytest.raises(LookupError, match="deleted"):
        prices.changes(since=1)


def test_cleanup_removes_only_versions_written_by_current_run(spark, warehouse):
    reopen_warehouse(warehouse)[NOTES].replace(spark.range(1), mark=1)
    for watermark in (2, 3, 4):
        warehouse[NOTES].replace(spark.range(watermark), watermark)
    assert len(warehouse[NOTES].remove_own(warehouse[NOTES].superseded(keep=2))) == 1
    remaining_dirs = sorted(Path(warehouse.location).glob("*/test/notes/*"))
    assert [int(directory.name[:8]) for directory in remaining_dirs] == [1, 3, 4]


def test_bookmark_advances_monotonically(warehouse):
    assert warehouse.bookmark("reader").position() == 0
    positions = [
        (datetime(2024, 1, 2, 3, 4, 5, 6), 0),
        (datetime(999, 1, 1), 10),
        (datetime.max, 9),
    ]
    for position in positions:
        assert (
            decode_batch_time(encode_watermark(*position)),
            decode_delivery_number(encode_watermark(*position)),
        ) == position
        warehouse.bookmark("reader").advance(encode_watermark(*position))
    assert reopen_warehouse(warehouse).bookmark(
        "reader"
    ).position() == encode_watermark(*positions[1])
    assert len(list(Path(warehouse.location).glob("*/progress/reader/[0-9]*"))) == 1


def test_materialized_dataframe_reads_from_scratch_root(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(get_scratch_root(spark) in file for file in df.inputFiles())


def test_scratch_scope_removes_only_directories_created_within_it(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert [
        file.exists() for file in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, False, True]


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(make_cluster_session({}))
