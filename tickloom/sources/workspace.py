"""Working folders below ``spark.checkpoint.dir``, the storage that every executor shares and that outlives them."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import ManagedFolder

_scoped_scratch: ContextVar[ManagedFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, use a temporary folder in local mode and raise otherwise."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_session_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, generate_folder_path(spark, "scratch"))
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch tables when it ends, not at process exit, so long-running streams don't leak storage."""
    folder = ManagedFolder(spark, generate_folder_path(spark, "scratch"))
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back. This truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    scratch = _scoped_scratch.get() or _get_session_scratch_folder(spark)
    path = f"{scratch.path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    table, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return table, metrics["rows_written"]
