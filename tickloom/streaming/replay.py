"""Replay a stored log as micro-batches grouped by arrival time."""

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import period_number
from tickloom.sources.files import Location, read_file_stream
from tickloom.sources.tables import MARK_SUCCESS
from tickloom.streaming.runner import StreamOptions, start_foreach_batch, await_streams

_PERIOD_PREFIX = "period="
_LOW_LATENCY_OPTIONS = StreamOptions(interval=timedelta(milliseconds=50))


def replay_arrivals(
    rows: DataFrame,
    path: str,
    period: timedelta,
    start_consumer: Callable[[DataFrame, StreamOptions], StreamingQuery],
) -> None:
    """Replay the stream ``rows`` into the ``start_consumer`` query, one batch per epoch-aligned arrival ``period``.

    A period can span any number of files, so a limit on files per trigger cannot define the batches. Instead, new
    ``rows`` are staged under ``path``, partitioned by period, and the partitions are moved into the consumer's input
    folder one at a time. This requires atomic directory renames. Rows that arrive after their period was replayed
    form a separate batch.
    """
    spark = rows.sparkSession

    def stage_batch(batch: DataFrame, label: str) -> None:
        batch.write.options(**MARK_SUCCESS).partitionBy("period").parquet(
            f"{path}/waiting/{uuid.uuid4().hex}"
        )

    with_period = rows.withColumn("period", period_number("appended_at", period))
    await_streams(start_foreach_batch(with_period, stage_batch, f"{path}/progress"))

    Location(spark, f"{path}/arrived").make_folder()
    query = start_consumer(
        read_file_stream(spark, f"{path}/arrived/*", rows.schema), _LOW_LATENCY_OPTIONS
    )
    try:
        query.processAllAvailable()
        for period_id, staging_id in _list_pending_periods(spark, f"{path}/waiting"):
            staged_partition = Location(
                spark, f"{path}/waiting/{staging_id}/{_PERIOD_PREFIX}{period_id}"
            )
            staged_partition.move_to(
                Location(spark, f"{path}/arrived/{period_id}-{staging_id}")
            )
            query.processAllAvailable()
    finally:
        query.stop()


def _list_pending_periods(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return ``(period_id, staging_id)`` for the partitions of all fully staged batches, oldest period first."""
    return sorted(
        (int(name.removeprefix(_PERIOD_PREFIX)), staging_id)
        for staging_id in Location(spark, folder).children()
        if "_SUCCESS" in (names := Location(spark, f"{folder}/{staging_id}").children())
        for name in names
        if name.startswith(_PERIOD_PREFIX)
    )
