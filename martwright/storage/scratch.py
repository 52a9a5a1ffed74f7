"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.storage.folders import PARQUET_OPTIONS, Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used as the root for intermediate data.

    It may be unset only in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the `scratch_scope` or application exits."""
    root = Folder(spark, get_scratch_root(spark))
    name = f"{prefix}-{uuid.uuid4().hex}"
    location = root.make_temporary(name)
    if scope := _scope.get():
        scope.callback(root.remove, name)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet gives the planner an accurate size and supports column pruning.
    """
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.options(**PARQUET_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. The first full scan populates the cache."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
