"""Helpers for creating a Spark session and working with a caller-owned session."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; they make output easier to read and plans cheaper to build and run.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON compresses well and is expensive to parse, so a few hundred kilobytes justify a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # With isolation enabled, each stream would get its own class loader and recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, setting name) to the original value followed by the active overrides.
_setting_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Scopes on different threads may overlap; the last one to exit restores the original value.
    """
    with _settings_lock:
        for name, value in settings.items():
            _setting_stacks.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name, value in settings.items():
                _remove_setting_override(spark, name, value)


def _remove_setting_override(spark: SparkSession, name: str, value: str) -> None:
    stack = _setting_stacks[spark, name]
    del stack[stack.index(value, 1)]
    if stack[-1] is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, stack[-1])
    if len(stack) == 1:
        del _setting_stacks[spark, name]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across multiple actions, and unpersist on exit.

    The cache is materialized eagerly. Otherwise, concurrent actions would each populate it, since an executor does
    not wait for a partition that another executor is still computing.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
