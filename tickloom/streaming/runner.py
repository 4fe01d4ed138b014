"""Helpers for starting streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import format_interval
from tickloom.session import scoped_settings
from tickloom.sources.files import Location
from tickloom.sources.workspace import scratch_scope

# Takes a micro-batch and its label, an idempotency key that is unique to the batch and stable across replays.
BatchWriter = Callable[[DataFrame, str], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, the default checkpoint file manager spawns several shell processes per file rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query options. Triggers every ``interval`` or, if unset, processes the available data and stops.

    ``settings`` are Spark SQL settings for this query only. By default, state is kept in RocksDB and may exceed memory.
    """

    interval: timedelta | None = None
    settings: Mapping[str, str] = field(default_factory=_ROCKSDB_STATE_SETTINGS.copy)

    def with_settings(self, settings: Mapping[str, str]) -> "StreamOptions":
        return replace(self, settings={**self.settings, **settings})


def start(
    df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start appending ``df`` to the sink set by ``configure_sink``, resuming from the ``checkpoint`` directory."""
    spark = df.sparkSession
    trigger = (
        {"processingTime": format_interval(options.interval)}
        if options.interval
        else {"availableNow": True}
    )
    writer = configure_sink(
        df.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    checkpoint_settings = (
        _LOCAL_CHECKPOINT_SETTINGS if Location(spark, checkpoint).is_local() else {}
    )
    with scoped_settings(spark, {**checkpoint_settings, **options.settings}):
        return writer.start()


def start_foreach_batch(
    df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch of ``df``.

    Logs and tables skip labels they have already committed, so ``write_batch`` has exactly-once semantics provided
    it passes the label to every write and updates any log or table it reads from last.
    """

    def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = uuid.UUID(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        with scratch_scope(spark):
            write_batch(batch_df, f"{query_id.hex[:12]}.{batch_id}")

    return start(
        df, lambda writer: writer.foreachBatch(write_with_label), checkpoint, options
    )


def start_streams(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Collect the queries started by a generator. If one fails to start, stop those already started."""
    with ExitStack() as cleanup_stack:
        started_queries = []
        for query in queries:
            cleanup_stack.callback(query.stop)
            started_queries.append(query)
        cleanup_stack.pop_all()
    return started_queries


def await_streams(
    *queries: StreamingQuery, meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate, calling ``meanwhile`` periodically. On any failure, stop them and re-raise."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            meanwhile()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
