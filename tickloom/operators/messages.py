"""Encoding and decoding of topic messages. The transformations support both batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.decoding import object_text
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.json_fields import Field, expand_fields
from tickloom.session import cached
from tickloom.sources.schemas import ARRIVAL_ORDER, MESSAGE_COLUMNS, PAIR_COLUMNS

# The wire formats of the two feeds.
STOCK_FIELDS = (
    Field("Timestamp", "time", "timestamp", in_key=True),
    Field("Value", "value", "float"),
    Field("Volume", "volume", "int"),
)
FX_FIELDS = (
    Field("From Currency Code", "from_currency", "string", in_key=True),
    Field("To Currency Code", "to_currency", "string", in_key=True),
    Field("Exchange Rate", "exchange_rate", "float"),
    Field("Last Refreshed", "time", "timestamp", in_key=True),
)
FEED_FIELDS = {"stock": STOCK_FIELDS, "fx": FX_FIELDS}

# Separates the two currency codes in an FX topic name.
PAIR_SEPARATOR = "_and_"


def pair_topic() -> Column:
    """Build the topic name from the ``from_currency`` and ``to_currency`` columns."""
    return F.concat_ws(PAIR_SEPARATOR, *PAIR_COLUMNS)


def union_feeds(stock_df: DataFrame, fx_df: DataFrame) -> DataFrame:
    """Union stock and FX rows by column name, adding a ``feed`` column that identifies the source."""
    return stock_df.withColumn("feed", F.lit("stock")).unionByName(
        fx_df.withColumn("feed", F.lit("fx"))
    )


def encode(fields: Sequence[Field], **values: Column) -> Column:
    """Serialize one value per field name to a JSON message, omitting nulls and non-finite numbers."""
    values |= {
        field.name: finite_or_null(values[field.name])
        for field in fields
        if field.data_type == "float"
    }
    return F.to_json(
        F.struct(*(values[field.name].alias(field.json_key) for field in fields))
    )


def has_key(fields: Sequence[Field]) -> Column:
    """Return whether all key fields of a decoded message are non-null."""
    return F.expr(
        " and ".join(f"{field.name} is not null" for field in fields if field.in_key)
    )


def decode(messages: DataFrame, feed: str) -> DataFrame:
    """Add a feed's typed fields and, for stocks, a ``symbol`` taken from the topic name. No rows are dropped."""
    decoded = expand_fields(messages, FEED_FIELDS[feed])
    return decoded.withColumn("symbol", F.col("topic")) if feed == "stock" else decoded


def with_published_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the ``message`` string and its fields as published: an unparsed ``time_text`` and 64-bit numbers."""
    wide_types = {"float": "double", "int": "bigint"}
    expanded = expand_fields(
        messages,
        [
            field._replace(data_type=wide_types.get(field.data_type, "raw"))
            for field in fields
        ],
    )
    return expanded.withColumnRenamed("time", "time_text").withColumn(
        "message", F.col("msg_value").cast("string")
    )


def with_event_time(messages: DataFrame, feed: str) -> DataFrame:
    """Add the event ``time`` of each message without decoding its other fields."""
    return expand_fields(messages, FEED_FIELDS[feed], only=["time"])


def decode_keyed_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Decode messages and keep those whose key fields are all non-null."""
    return decode(messages, feed).filter(has_key(FEED_FIELDS[feed]))


def ticks(messages: DataFrame) -> DataFrame:
    """Return decoded stock messages that have a timestamp, with their offset and append time."""
    return decode_keyed_messages(messages, "stock").select(
        "symbol", "time", "value", "volume", "msg_offset", "appended_at"
    )


def quotes(messages: DataFrame) -> DataFrame:
    """Return decoded FX messages that have a currency pair and a timestamp, with their arrival order columns."""
    return decode_keyed_messages(messages, "fx").select(
        *PAIR_COLUMNS, "time", "exchange_rate", *ARRIVAL_ORDER
    )


def find_invalid_messages(decoded: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the raw messages that have a missing or invalid field, adding ``reason`` and ``bad_fields``.

    The reason is the first of ``no_value``, ``malformed``, ``no_key`` and ``no_measure`` that applies.
    """
    value = F.col("msg_value")
    reason = (
        F.when(value.isNull(), "no_value")
        .when(F.json_object_keys(object_text(value)).isNull(), "malformed")
        .when(~has_key(fields), "no_key")
        .otherwise("no_measure")
    )
    bad_fields = F.concat_ws(
        ",", *(F.when(F.isnull(field.name), field.json_key) for field in fields)
    )
    invalid = decoded.filter(" or ".join(f"{field.name} is null" for field in fields))
    return invalid.select(
        *MESSAGE_COLUMNS, reason.alias("reason"), bad_fields.alias("bad_fields")
    )


def find_keyless_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Return the subset of :func:`find_invalid_messages` that cannot be stored because a key field is null."""
    fields = FEED_FIELDS[feed]
    keyless = expand_fields(
        messages, fields, [field.name for field in fields if field.in_key]
    ).filter(~has_key(fields))
    return find_invalid_messages(
        expand_fields(
            keyless, fields, [field.name for field in fields if not field.in_key]
        ),
        fields,
    )


@contextmanager
def keyed_and_keyless(
    messages: DataFrame, feed: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Decode once and yield :func:`decode_keyed_messages` (raw bytes nulled) and :func:`find_keyless_messages`."""
    fields = FEED_FIELDS[feed]
    is_keyless = ~has_key(fields)
    raw_columns = {
        name: F.when(is_keyless, F.col(name)) for name in ("msg_key", "msg_value")
    }
    with cached(decode(messages, feed).withColumns(raw_columns)) as decoded:
        yield decoded.filter(~is_keyless), find_invalid_messages(
            decoded.filter(is_keyless), fields
        )


def normalize_key_case(messages: DataFrame, feed: str) -> DataFrame:
    """Normalize the case of JSON keys to match the feed's schema, dropping messages that are not JSON text."""
    text = object_text(F.col("msg_value"))
    for field in FEED_FIELDS[feed]:
        text = F.regexp_replace(
            text, rf'(?i)"{field.json_key}"(?=\s*:)', f'"{field.json_key}"'
        )
    return messages.withColumn("msg_value", text.cast("binary")).filter(
        "msg_value is not null"
    )
