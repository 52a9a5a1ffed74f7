"""Shared test helpers for building and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.definitions import build_definition_sql
from martwright.sources.feeds import FEEDS
from martwright.storage.keyed_tables import KeyedTable
from martwright.storage.tables import Table
from martwright.storage.warehouse import Warehouse

# Surrogate key values are implementation-defined, so the reference SQL cannot reproduce them.
SURROGATE_KEYS = {"customer_key", "product_key", "activity_key"}


def connect_duckdb(data_dir: str):
    """Connect to DuckDB with a view per table in `data_dir`; `landing_lines` is empty if missing."""
    connection = duckdb.connect()
    connection.sql(
        """CREATE VIEW landing_lines AS SELECT '' AS file_name, 1 AS line_no, '' AS line_text,
           TIMESTAMP '2000-01-01' AS landed_at WHERE false"""
    )
    corpus_tables = ["documents", "benchmark", "embeddings"]
    for table in [
        "landing_lines",
        *corpus_tables,
        *[f"{feed.name}_raw" for feed in FEEDS],
    ]:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE OR REPLACE VIEW {table} AS FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows as dicts."""
    result = connect_duckdb(data_dir).sql(build_definition_sql(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that columns and rows match the non-empty reference result, ignoring surrogate keys."""
    expected = run_reference_sql(name, data_dir)
    columns = [column for column in actual_df.columns if column not in SURROGATE_KEYS]
    assert columns == list(expected[0])
    assert to_multiset(actual_df.select(columns).collect()) == to_multiset(
        row.values() for row in expected
    )


def to_multiset(rows) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as sorted strings, with `|` between values and `-` for null."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        "|".join("-" if v is None else str(v) for v in row)
        for row in selected_df.collect()
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def get_file_mtimes(location: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(location).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def get_backing_table(table: Table | KeyedTable) -> Table:
    """Return the underlying table that a load writes to."""
    return table.change_rows if isinstance(table, KeyedTable) else table


@contextmanager
def fails_after_writing(table: Table | KeyedTable):
    """Inject and expect a failure after the table commit, before the stream records its progress."""
    table = get_backing_table(table)
    original_commit = table._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise OSError("power cut")

    with patch.object(table, "_commit", commit_and_fail):
        with pytest.raises((OSError, StreamingQueryException), match="power cut"):
            yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new Warehouse at the same location to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.location)


def run_cases_concurrently(
    request, cases: dict[str, Callable]
) -> Iterator[dict[str, Future]]:
    """Run a module's selected cases in a thread pool, since one case leaves most cores idle."""
    selected_names = " ".join(
        item.name for item in request.session.items if item.path == request.path
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(case)
        for name, case in cases.items()
        if f"[{name}]" in selected_names
    }
    pool.shutdown(cancel_futures=True)
