"""Audits of the topic logs: contents, missing messages and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.decoding import parse_json_object, json_type, object_text
from tickloom.functions.times import utc_date
from tickloom.operators.json_fields import Field
from tickloom.operators.messages import (
    FEED_FIELDS,
    FX_FIELDS,
    STOCK_FIELDS,
    union_feeds,
    pair_topic,
    with_event_time,
)
from tickloom.operators.sequences import with_previous
from tickloom.operators.topics import (
    is_consumed,
    aggregate_offset_bitmasks,
    subscribed_messages,
)
from tickloom.sources.schemas import PAIR_COLUMNS

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def topic_audit(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Report duplicate deliveries, offset gaps and subscription status per feed and topic.

    A gap is either a run of zeros between the set bits of an offset bitmask, or lies between two bitmasks.
    """
    bitmasks = aggregate_offset_bitmasks(
        messages, ["feed", "topic"], F.count("*").alias("deliveries")
    )
    bitmask_stats = bitmasks.selectExpr(
        "*", "regexp_extract_all(bin(mask), '(0+)1') as gaps"
    ).selectExpr(
        "feed",
        "topic",
        "deliveries",
        "messages",
        "word * 64 + length(regexp_extract(bin(mask), '1(0*)$')) as first_offset",
        "word * 64 + (length(bin(mask)) - 1) as last_offset",
        "size(gaps) as holes",
        "coalesce(length(array_max(gaps)), 0) as longest_hole",
    )
    lagged = with_previous(
        bitmask_stats,
        ["feed", "topic"],
        "first_offset",
        F.shiftright("first_offset", 24),
    )
    totals = (
        lagged.withColumn(
            "hole_before",
            F.expr("coalesce(first_offset - previous.last_offset - 1, 0)"),
        )
        .groupBy("feed", "topic")
        .agg(
            F.expr("sum(messages) as messages"),
            F.expr("sum(deliveries - messages) as repeats"),
            F.expr("min(first_offset) as first_offset"),
            F.expr("max(last_offset) as last_offset"),
            F.expr(
                "sum(hole_before + (last_offset - first_offset + 1 - messages)) as missing_offsets"
            ),
            F.expr("sum(holes) + count_if(hole_before > 0) as holes"),
            F.expr("max(greatest(longest_hole, hole_before)) as longest_hole"),
        )
    )
    status = F.expr(
        "case when subscribed then 'subscribed' when not subscribed then 'ignored' else 'unlisted' end"
    )
    with_subscription = totals.join(
        topics.select("topic", "subscribed"), "topic", "left"
    )
    return with_subscription.select(
        "feed", "topic", status.alias("status"), *totals.columns[2:]
    )


def start_offset_loss(
    stock_messages: DataFrame, fx_messages: DataFrame, topics: DataFrame
) -> DataFrame:
    """Count the messages skipped by each subscribed topic's start offset, and the skipped event times never resent."""
    keys = ["feed", "topic"]
    subscribed_offsets = subscribed_messages(
        union_feeds(stock_messages, fx_messages).select(*keys, "msg_offset"), topics
    )
    counts = (
        aggregate_offset_bitmasks(
            subscribed_offsets, [*keys, is_consumed().alias("is_consumed")]
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(messages) filter (where not is_consumed) as skipped"),
            F.expr("sum(messages) filter (where is_consumed) as consumed"),
        )
    )

    # An event time is lost only if its highest-offset message was skipped.
    events = union_feeds(
        with_event_time(stock_messages, "stock"), with_event_time(fx_messages, "fx")
    )
    latest_offsets = events.groupBy(*keys, "time").agg(
        F.max("msg_offset").alias("msg_offset")
    )
    losses = (
        subscribed_messages(latest_offsets, topics)
        .filter(~is_consumed())
        .groupBy(*keys)
        .agg(
            F.count("time").alias("lost_times"),
            F.min("time").alias("first_lost"),
            F.max("time").alias("last_lost"),
        )
    )
    subscribed_topics = topics.filter(
        F.col("subscribed") & F.col("feed").isin(*FEED_FIELDS)
    ).select(*keys)
    return (
        subscribed_topics.join(counts, keys, "left")
        .join(losses, keys, "left")
        .drop("feed")
        .fillna(0)
    )


def schema_drift(stock_messages: DataFrame, fx_messages: DataFrame) -> DataFrame:
    """Report the top-level JSON keys and types observed in each feed, and whether its schema declares each key."""
    return (
        union_feeds(
            _observed_json_keys(stock_messages, STOCK_FIELDS),
            _observed_json_keys(fx_messages, FX_FIELDS),
        )
        .groupBy("feed", "json_key", "json_type", "declared")
        .agg(
            F.sum("sent").alias("messages"),
            F.count_distinct("topic").alias("topics"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _observed_json_keys(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return JSON keys and types per topic and message schema, aggregating by schema before exploding the keys."""
    entries = F.map_entries(parse_json_object(object_text(F.col("msg_value"))))
    key_types = F.transform(
        entries,
        lambda entry: F.struct(
            entry.key.alias("json_key"), json_type(entry.value).alias("json_type")
        ),
    )
    with_schema = messages.filter("msg_value is not null").withColumn(
        "shape", F.array_distinct(key_types)
    )
    time_bounds = F.min("appended_at").alias("first"), F.max("appended_at").alias(
        "last"
    )
    schema_stats = (
        aggregate_offset_bitmasks(with_schema, ["topic", "shape"], *time_bounds)
        .groupBy("topic", "shape")
        .agg(
            F.sum("messages").alias("sent"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    keys = schema_stats.select("topic", "sent", "first", "last", F.inline("shape"))
    return keys.withColumn(
        "declared", F.col("json_key").isin([field.json_key for field in fields])
    )


def misrouted_quotes(quotes: DataFrame) -> DataFrame:
    """Count the quotes whose currency codes do not match their topic, per topic and pair.

    ``misspelt`` means that only case or spaces differ. Such quotes silently create a separate series in the tables.
    """
    normalized_topic, normalized_pair = (
        F.upper(F.replace(name, F.lit(" "))) for name in (F.col("topic"), pair_topic())
    )
    return (
        quotes.filter(F.col("topic") != pair_topic())
        .groupBy(
            "topic",
            *PAIR_COLUMNS,
            (normalized_topic == normalized_pair).alias("misspelt")
        )
        .agg(
            F.count_distinct("msg_offset").alias("messages"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def distinct_bar_estimates(stock_messages: DataFrame) -> DataFrame:
    """Count rows and approximate distinct bars per topic and append date; null means all topics or all dates.

    HyperLogLog sketches are built in one pass over the log, then merged to produce the totals.
    """
    events = with_event_time(stock_messages, "stock").filter("time is not null")
    sketches = events.groupBy(
        "topic", utc_date("appended_at").alias("append_date")
    ).agg(
        F.count("*").alias("sent"),
        F.hll_sketch_agg(F.xxhash64("topic", "time"), SKETCH_BITS).alias("bars"),
    )
    return sketches.cube("topic", "append_date").agg(
        F.sum("sent").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("distinct_bars"),
    )
