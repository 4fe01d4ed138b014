"""Message retention and expiry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.operators.topics import aggregate_offset_bitmasks, with_expiry
from tickloom.sources.tables import AppendLog
from tickloom.sources.workspace import materialize_with_count


def max_time_literal(df: DataFrame, time_col: str) -> Column:
    """Return the maximum of ``time_col`` as a literal. Empty input gives null, which as a cutoff expires nothing."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(F.max(time_col))).first()[0]).cast("bigint")
    )


def expire(log: AppendLog, topics: DataFrame, as_of: Column) -> None:
    """Delete messages past their topic's retention period. Days with no expired messages are not rewritten."""
    log.remove(lambda messages: with_expiry(messages, topics, as_of), "expired")


def apply_retention(
    messages: DataFrame, topics: DataFrame, as_of: Column, target: AppendLog
) -> DataFrame:
    """Purge expired rows from ``target``, append new unexpired ``messages``, and count kept and expired by topic."""
    expire(target, topics, as_of)
    flagged = with_expiry(messages, topics, as_of)
    target.append(_filter_new_messages(flagged.filter("not expired"), target.read()))
    expired = flagged.filter("expired").select("topic", "msg_offset", "expired")
    all_offsets = expired.union(
        target.read().select("topic", "msg_offset", F.lit(False))
    )
    return (
        aggregate_offset_bitmasks(
            all_offsets, ["topic", "expired"], F.min("msg_offset").alias("first_offset")
        )
        .groupBy("topic")
        .agg(
            F.expr("sum(if(expired, 0, messages)) as kept"),
            F.expr("sum(if(expired, messages, 0)) as expired"),
            F.expr("min(first_offset) filter (where not expired) as first_kept_offset"),
        )
    )


def _filter_new_messages(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Return deduplicated ``messages`` not in ``existing``. Only offset ranges containing duplicates are shuffled."""
    join_keys = ["topic", "word"]
    duplicate_ranges = aggregate_offset_bitmasks(
        messages, ["topic"], F.count("*").alias("copies")
    ).filter("copies > messages")
    lookup = (
        aggregate_offset_bitmasks(existing, ["topic"])
        .select(*join_keys, "mask")
        .join(duplicate_ranges.select(*join_keys, "copies"), join_keys, "full")
    )
    lookup, lookup_rows = materialize_with_count(lookup)
    bucketed = messages.withColumn("word", F.shiftright("msg_offset", 6))
    joined = lookup_join(
        bucketed, lookup, join_keys, "left", lookup_rows=lookup_rows, fine_keys=True
    )
    new_messages = joined.filter(
        "mask is null or getbit(mask, int(msg_offset & 63)) = 0"
    )
    return new_messages.filter("copies is null").union(
        new_messages.filter("copies is not null").dropDuplicates(
            ["topic", "msg_offset"]
        )
    )
