"""Streaming writers that consume a message log into keyed tables, window statistics, the archive or another topic."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import DAY, format_interval, shift_timestamp
from tickloom.operators.messages import decode, keyed_and_keyless, find_keyless_messages
from tickloom.operators.topics import decode_utf8
from tickloom.operators.window_stats import WATERMARK_DELAY, WINDOW_LENGTH, window_stats
from tickloom.session import run_concurrently
from tickloom.sources.archive import (
    ARCHIVE_SETTINGS,
    PARTITION_COLUMN,
    rebalance_by_symbol,
)
from tickloom.sources.schemas import ARRIVAL_ORDER
from tickloom.sources.tables import AppendLog
from tickloom.streaming.runner import StreamOptions, start, start_foreach_batch

FORWARDED_MESSAGES_SCHEMA = (
    "topic string, source_topic string, source_offset bigint, key string, value string"
)

# To support chained stateful operators, Spark filters late rows using the previous batch's watermark. With only one
# such operator, the same watermark can both close windows and drop their late quotes, regardless of batch timing.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# Spark's initial watermark is the Unix epoch. This offset shifts event times as early as year 0 past it.
_PRE_EPOCH_OFFSET = 2000 * 366 * DAY


class UpsertSink(Protocol):
    """A sink for keyed rows: a :class:`~tickloom.sources.tables.KeyedTable` or an external database table."""

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame: ...


class AppendSink(Protocol):
    """A sink for messages: an :class:`~tickloom.sources.tables.AppendLog` or a broker."""

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class WindowConfig:
    """Window length, slide interval, watermark delay and quote ordering for a statistics stream."""

    length: timedelta = WINDOW_LENGTH
    slide: timedelta | None = None
    delay: timedelta = WATERMARK_DELAY
    order: tuple[str, ...] = ARRIVAL_ORDER


def upsert_messages(
    feed: str,
    table: UpsertSink,
    quarantine: AppendLog,
    messages: DataFrame,
    label: str | None = None,
) -> None:
    """Upsert a batch of a feed's messages into ``table``, routing those with incomplete keys to ``quarantine``."""
    with keyed_and_keyless(messages, feed) as (keyed_df, keyless_df):
        run_concurrently(
            messages.sparkSession,
            lambda: table.upsert(keyed_df, label),
            lambda: quarantine.append_missing(keyless_df, label),
        )


def start_table_writer(
    messages: DataFrame,
    feed: str,
    table: UpsertSink,
    quarantine: AppendLog,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that applies :func:`upsert_messages` to each micro-batch."""
    return start_foreach_batch(
        messages, partial(upsert_messages, feed, table, quarantine), checkpoint, options
    )


def start_quarantine_writer(
    messages: DataFrame,
    feed: str,
    quarantine: AppendLog,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Quarantine messages with incomplete keys, for applications that run no table writer."""
    return start_foreach_batch(
        find_keyless_messages(messages, feed),
        quarantine.append_missing,
        checkpoint,
        options,
    )


def start_stats_writer(
    quotes: DataFrame,
    table: UpsertSink,
    checkpoint: str,
    options: StreamOptions,
    windowing: WindowConfig = WindowConfig(),
) -> StreamingQuery:
    """Upsert each currency pair's window statistics once, when the watermark shared by all pairs closes the window.

    Late quotes for a closed window are dropped.
    """
    slide = windowing.slide or windowing.length
    time_offset = (_PRE_EPOCH_OFFSET // slide + 1) * slide
    watermarked_df = quotes.withColumn(
        "time", shift_timestamp("time", time_offset)
    ).withWatermark("time", format_interval(windowing.delay))
    stats_df = window_stats(
        watermarked_df, windowing.order, windowing.length, windowing.slide
    )
    stats_df = stats_df.withColumns(
        {
            bound: shift_timestamp(bound, -time_offset)
            for bound in ("start_time", "end_time")
        }
    )
    return start_foreach_batch(
        stats_df,
        table.upsert,
        checkpoint,
        options.with_settings(_SINGLE_WATERMARK_SETTINGS),
    )


def start_archive_writer(
    messages: DataFrame, path: str, checkpoint: str, options: StreamOptions
) -> StreamingQuery:
    """Append all stock messages, including malformed ones, to an archive, using the offset as ``archive_seq``."""
    ticks = decode(messages, "stock").selectExpr(
        "msg_offset as archive_seq", "symbol", "time", "value", "volume"
    )
    return start(
        rebalance_by_symbol(ticks),
        lambda writer: writer.format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .option("path", path),
        checkpoint,
        options.with_settings(ARCHIVE_SETTINGS),
    )


def start_forwarder(
    messages: DataFrame,
    topic: str,
    target: AppendSink,
    quarantine: AppendLog,
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Forward keys and values to ``topic`` as unparsed text, routing messages with invalid UTF-8 to ``quarantine``.

    When ``target`` is a store's internal log, a batch is rescanned only if it contains invalid messages.
    """
    invalid_fields = [
        F.when(F.isnotnull(name) & decode_utf8(name).isNull(), name)
        for name in ("msg_key", "msg_value")
    ]
    flagged_df = messages.withColumn("bad_fields", F.concat_ws(",", *invalid_fields))
    is_invalid = F.col("bad_fields") != ""

    def forward_valid(batch_df: DataFrame, label: str) -> None:
        valid_df = batch_df.filter(~is_invalid).select(
            F.lit(topic).alias("topic"),
            F.col("topic").alias("source_topic"),
            F.col("msg_offset").alias("source_offset"),
            F.col("msg_key").cast("string").alias("key"),
            F.col("msg_value").cast("string").alias("value"),
        )
        target.append(valid_df, label)

    def quarantine_invalid(batch_df: DataFrame, label: str) -> None:
        quarantine.append(
            batch_df.filter(is_invalid).withColumn("reason", F.lit("not_utf8")), label
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if isinstance(target, AppendLog):
            observation = Observation()
            forward_valid(
                batch_df.observe(observation, F.count_if(is_invalid).alias("faulty")),
                label,
            )
            if observation.get["faulty"]:
                quarantine_invalid(batch_df, label)
        else:
            # A connector may run its write outside the observed plan, which would block Observation.get forever.
            run_concurrently(
                batch_df.sparkSession,
                lambda: forward_valid(batch_df, label),
                lambda: quarantine_invalid(batch_df, label),
            )

    return start_foreach_batch(flagged_df, write_batch, checkpoint, options)
