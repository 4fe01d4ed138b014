"""Topic subscriptions, offsets and retention for message logs."""

import re
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import micros_between
from tickloom.operators.joins import lookup_join

DEFAULT_RETENTION = timedelta(hours=24)

MAX_SUBSCRIBED_TOPICS = 500_000


def subscribed_messages(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Filter messages to subscribed topics and add each topic's ``start_offset``. ``messages`` may be a stream."""
    return lookup_join(
        messages, topics.filter("subscribed").select("topic", "start_offset"), ["topic"]
    )


def is_consumed() -> Column:
    """Return whether a message is at or after its topic's ``start_offset``. A null start offset matches all messages."""
    return F.expr("start_offset is null or msg_offset >= start_offset")


def consumed_messages(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the messages of subscribed topics at or after each topic's start offset."""
    return (
        subscribed_messages(messages, topics).filter(is_consumed()).drop("start_offset")
    )


def start_offsets(topics: DataFrame) -> dict[str, int | None]:
    """Collect the start offset of each subscribed topic, for configuring a source."""
    subscriptions = (
        topics.filter("subscribed")
        .select("topic", "start_offset")
        .limit(MAX_SUBSCRIBED_TOPICS + 1)
        .collect()
    )
    if len(subscriptions) > MAX_SUBSCRIBED_TOPICS:
        raise ValueError(
            f"One subscription can name {MAX_SUBSCRIBED_TOPICS} topics at most."
        )
    return dict(sorted(subscriptions))


def subscription_filter(topic_offsets: Mapping[str, int | None]) -> Column:
    """Build a pushdown filter that skips unsubscribed topics and offsets below the minimum start offset."""
    # A single SQL string sends thousands of topic names to the JVM in one call.
    topic_literals = ", ".join(map(_topic_sql_literal, topic_offsets)) or "null"
    is_subscribed = F.expr(f"topic in ({topic_literals})")
    return (
        is_subscribed
        if None in topic_offsets.values()
        else is_subscribed
        & (F.col("msg_offset") >= min(topic_offsets.values(), default=0))
    )


def _topic_sql_literal(topic: str) -> str:
    """Format a topic as a SQL literal. Names with special characters use hex, which avoids escaping but adds a cast."""
    return (
        f"'{topic}'"
        if re.fullmatch(r"[A-Za-z0-9._-]+", topic)
        else f"string(x'{topic.encode().hex()}')"
    )


def aggregate_offset_bitmasks(
    messages: DataFrame, keys: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Aggregate each group's offsets into a 64-bit ``mask`` per ``word``, with the distinct count in ``messages``.

    A topic's offsets are dense, so this deduplicates them with a shuffle up to 64 times smaller than that of
    ``distinct``. ``keys`` must include the topic. Pass additional aggregates as ``measures``.
    """
    mask = F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))")
    grouped = messages.groupBy(*keys, F.shiftright("msg_offset", 6).alias("word"))
    return grouped.agg(
        mask.alias("mask"), F.bit_count(mask).alias("messages"), *measures
    )


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def with_expiry(
    messages: DataFrame,
    topics: DataFrame,
    as_of: Column,
    default_retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Add ``expired``: whether a message's age at ``as_of`` exceeds its topic's retention.

    Unlisted topics and those without a retention use the default. A negative retention disables expiry.
    """
    retention_ms = F.coalesce(
        "retention_ms", F.lit(default_retention // timedelta(milliseconds=1))
    )
    exceeds_retention = micros_between("appended_at", as_of) > F.try_multiply(
        retention_ms, F.lit(1000)
    )
    joined = lookup_join(
        messages, topics.select("topic", "retention_ms"), ["topic"], "left"
    )
    return joined.withColumn(
        "expired", ((retention_ms >= 0) & exceeds_retention).eqNullSafe(True)
    ).drop("retention_ms")
