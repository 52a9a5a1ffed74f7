"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The warehouse never reconfigures a caller's session. It needs adaptive query execution with skew
# joins (both on by default) to handle hot keys; the other settings only improve performance.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    conf = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName("martwright").config(map=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent tasks concurrently so small jobs can use executors a large job leaves idle.

    Tasks inherit the caller's job group, tags and context variables. Waits for all tasks to finish
    before returning their results or raising the first failure.
    """
    targets = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
