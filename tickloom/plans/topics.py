"""Jobs that read, validate, forward and expire topic messages."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.maintenance.retention import apply_retention, max_time_literal
from tickloom.operators import messages
from tickloom.operators.json_fields import Field, expand_fields
from tickloom.operators.messages import FEED_FIELDS, STOCK_FIELDS, union_feeds
from tickloom.operators.topics import (
    decode_utf8,
    consumed_messages,
    subscribed_messages,
)
from tickloom.plans.context import JobContext
from tickloom.session import run_concurrently
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import MESSAGES_SCHEMA
from tickloom.sources.store import LOG_ORDER
from tickloom.streaming.runner import StreamOptions, start_foreach_batch, await_streams
from tickloom.streaming.writers import FORWARDED_MESSAGES_SCHEMA, start_forwarder

REMARKED_STOCK_FIELDS = (*STOCK_FIELDS, Field("Remark", "remark", "string"))


def stock_topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the subscribed stock topics, decoded as UTF-8."""
    return _read_subscribed_messages(DataFolder(spark, data_dir), "stock_messages")


def fx_topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the subscribed currency topics, decoded as UTF-8."""
    return _read_subscribed_messages(DataFolder(spark, data_dir), "fx_messages")


def stock_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stock messages into typed ticks, dropping those without a timestamp."""
    return messages.ticks(DataFolder(spark, data_dir).read("stock_messages"))


def fx_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse currency messages into typed quotes, dropping those missing a currency pair or timestamp."""
    return messages.quotes(DataFolder(spark, data_dir).read("fx_messages"))


def json_schema_expand(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = REMARKED_STOCK_FIELDS
) -> DataFrame:
    """Extract the given JSON fields from every stock message; defaults to the standard fields plus ``Remark``."""
    expanded = expand_fields(DataFolder(spark, data_dir).read("stock_messages"), fields)
    return expanded.select(*LOG_ORDER, *(field.name for field in fields))


def message_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine messages with missing or unparseable fields, and return them with their failure reasons."""
    job = JobContext(spark, data_dir, work_dir, "message_quarantine")

    def quarantine_invalid(feed: str) -> DataFrame:
        decoded = messages.decode(job.data.read(f"{feed}_messages"), feed)
        quarantine = job.store.quarantine(feed)
        quarantine.append_missing(
            messages.find_invalid_messages(decoded, FEED_FIELDS[feed])
        )
        return quarantine.read()

    quarantined = union_feeds(
        *run_concurrently(
            spark,
            partial(quarantine_invalid, "stock"),
            partial(quarantine_invalid, "fx"),
        )
    )
    return quarantined.select("feed", *LOG_ORDER, "reason", "bad_fields", "msg_value")


def log_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write both logs without messages expired at ``as_of`` (default: latest append time), and report topic counts."""
    job = JobContext(spark, data_dir, work_dir, "log_retention")
    logs = {
        log_name: job.data.read(log_name)
        for log_name in ("stock_messages", "fx_messages")
    }
    as_of_col = (
        max_time_literal(union_feeds(*logs.values()), "appended_at")
        if as_of is None
        else F.lit(as_of)
    )

    def expire_messages(log_name: str) -> DataFrame:
        retained_log = job.store.log(
            log_name, MESSAGES_SCHEMA, LOG_ORDER, "appended_at"
        )
        return apply_retention(
            logs[log_name], job.data.read("feed_topics"), as_of_col, retained_log
        )

    reports = union_feeds(
        *run_concurrently(
            spark, *(partial(expire_messages, log_name) for log_name in logs)
        )
    )
    return reports.select("feed", "topic", "kept", "expired", "first_kept_offset")


def stream_start_offsets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream both logs' subscribed topics from their start offsets, and report counts and offset ranges per topic."""
    job = JobContext(spark, data_dir, work_dir, "subscriber")
    feeds = union_feeds(
        job.data.stream("stock_messages"), job.data.stream("fx_messages")
    )
    consumed = consumed_messages(
        feeds.select("feed", *LOG_ORDER), job.data.read("feed_topics")
    )
    delivery_log = job.store.log(
        "receipts", "feed string, topic string, msg_offset bigint"
    )
    await_streams(start_foreach_batch(consumed, delivery_log.append, job.progress))
    return (
        delivery_log.read()
        .groupBy("feed", "topic")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def stream_republish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str = "stocks_copy",
) -> DataFrame:
    """Forward the stock stream's keys and values to ``topic`` as strings, and return that topic's log."""
    job = JobContext(spark, data_dir, work_dir, "forwarder")
    target = job.store.log("forwarded", FORWARDED_MESSAGES_SCHEMA)
    quarantine = job.store.quarantine("forwarder")
    source = job.data.stream("stock_messages")
    await_streams(
        start_forwarder(
            source, topic, target, quarantine, job.progress, StreamOptions()
        )
    )
    return target.read()


def _read_subscribed_messages(data: DataFolder, log_name: str) -> DataFrame:
    subscribed = subscribed_messages(data.read(log_name), data.read("feed_topics"))
    return subscribed.select(*LOG_ORDER, decode_utf8("msg_value").alias("value"))
