"""Validation, snapshot change detection, and bar and quote extraction for raw provider responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.decoding import (
    CORRUPT_RECORD_COLUMN,
    object_text,
    parse_json,
    parse_integer,
    parse_number,
    json_string_or_null,
    parse_timestamp,
    parse_zoned_timestamp,
)
from tickloom.operators.projections import with_columns_evaluated_once
from tickloom.operators.sequences import with_previous
from tickloom.operators.upserts import deduplicate_by_version

# The provider's JSON keys in intraday responses.
META = "Meta Data"
MARKER = "3. Last Refreshed"
ZONE = "6. Time Zone"
SERIES = "Time Series (5min)"
OPEN = "1. open"
HIGH = "2. high"
LOW = "3. low"
CLOSE = "4. close"
VOLUME = "5. volume"

# The provider's JSON keys in currency responses.
QUOTE = "Realtime Currency Exchange Rate"
FROM_CODE = "1. From_Currency Code"
TO_CODE = "3. To_Currency Code"
RATE = "5. Exchange Rate"
REFRESHED = "6. Last Refreshed"
BID = "8. Bid Price"
ASK = "9. Ask Price"

# The provider's JSON key in the response to a throttled call.
THROTTLE_NOTE = "Note"


def poll_block() -> Column:
    """Bucket ``poll_seq`` into blocks of 65,536, so that an instrument's polls can be sorted in parallel."""
    return F.shiftright("poll_seq", 16)


def validate_intraday(polls: DataFrame) -> DataFrame:
    """Add the refresh ``marker``, the bars' time ``zone``, ``has_series`` and a reject ``reason`` (null if valid)."""
    # The empty struct checks that the series is an object while letting the parser skip its bars.
    parsed = _parse(
        polls,
        f"`{META}` struct<`{MARKER}`: string, `{ZONE}`: string>, `{SERIES}` struct<>",
    )
    meta = F.col("_body")[META]
    has_series = F.col("_body")[SERIES].isNotNull()
    reason = _reject_reason(has_series & meta[MARKER].isNotNull())
    new_columns = {
        "marker": meta[MARKER],
        "zone": meta[ZONE],
        "has_series": has_series,
        "reason": reason,
    }
    return parsed.withColumns(new_columns).drop("_body")


def validate_fx(polls: DataFrame) -> DataFrame:
    """Add a ``quote`` struct and a reject ``reason`` (null if valid).

    The struct contains the ``from_currency``, ``to_currency``, ``exchange_rate``, ``bid``, ``ask`` and unparsed
    ``refreshed`` timestamp reported in the response.
    """
    quote_schema = ", ".join(
        f"`{key}`: string" for key in (FROM_CODE, TO_CODE, RATE, REFRESHED, BID, ASK)
    )
    raw_quote = F.col("_body")[QUOTE]
    quote = F.struct(
        json_string_or_null(
            raw_quote[FROM_CODE], F.col("payload"), QUOTE, FROM_CODE
        ).alias("from_currency"),
        json_string_or_null(raw_quote[TO_CODE], F.col("payload"), QUOTE, TO_CODE).alias(
            "to_currency"
        ),
        parse_number(raw_quote[RATE]).alias("exchange_rate"),
        parse_number(raw_quote[BID]).alias("bid"),
        parse_number(raw_quote[ASK]).alias("ask"),
        raw_quote[REFRESHED].alias("refreshed"),
    )
    parsed = _parse(polls, f"`{QUOTE}` struct<{quote_schema}>")
    return parsed.withColumns(
        {"quote": quote, "reason": _reject_reason(raw_quote.isNotNull())}
    ).drop("_body")


def top_level_keys(payload: Column) -> Column:
    """Return a payload's top-level keys, or null if it is not a well-formed JSON object."""
    return F.json_object_keys(object_text(payload))


def _parse(polls: DataFrame, schema: str) -> DataFrame:
    """Parse the payload into a ``_body`` struct, which is null unless the payload is a well-formed JSON object."""
    parsed = with_columns_evaluated_once(
        polls,
        _body=parse_json(
            object_text(F.col("payload")), f"{schema}, {CORRUPT_RECORD_COLUMN} string"
        ),
    )
    # A corrupt record is either a type mismatch, which leaves other fields usable, or malformed JSON, which does not.
    is_well_formed = (
        F.col("_body")[CORRUPT_RECORD_COLUMN].isNull()
        | top_level_keys(F.col("payload")).isNotNull()
    )
    return parsed.withColumn("_body", F.when(is_well_formed, F.col("_body")))


def _reject_reason(has_data: Column) -> Column:
    payload = F.col("payload")
    keys = top_level_keys(payload)
    return (
        F.when(has_data, None)
        .when(payload.isNull() | ~payload.rlike(r"\S"), "empty")
        .when(keys.isNull(), "malformed")
        .when(F.size(keys) == 0, "empty")
        .when(F.array_contains(keys, THROTTLE_NOTE), "throttled")
        .otherwise("no_data")
    )


def detect_snapshot_changes(
    snapshots: DataFrame, initial_marker: Column | None = None
) -> DataFrame:
    """Compare each valid snapshot's marker with the symbol's previous one, adding ``previous_marker`` and ``changed``.

    Only consecutive markers are compared: in A, A, B, A only the second is unchanged. A symbol's first snapshot
    is compared with ``initial_marker``, falling back to an empty string. The input should have few columns and one
    row per ``poll_seq``.
    """
    fallbacks = [F.lit("")] if initial_marker is None else [initial_marker, F.lit("")]
    return (
        with_previous(snapshots, ["symbol"], "poll_seq", poll_block())
        .withColumn("previous_marker", F.coalesce("previous.marker", *fallbacks))
        .withColumn("changed", F.col("marker") != F.col("previous_marker"))
        .drop("previous")
    )


def parse_series(payload: Column) -> Column:
    """Parse an intraday payload into a map from each bar's timestamp string to its JSON."""
    return parse_json(payload, f"`{SERIES}` map<string, string>")[SERIES]


def parse_snapshots(polls: DataFrame) -> DataFrame:
    """Parse each intraday ``payload`` in a single pass and replace it with the extracted columns.

    Adds ``marker``, a reject ``reason`` (null if valid), ``bars`` (parseable timestamps, oldest first) and
    ``timeless_bars`` (unparseable timestamps). Both arrays contain ``(time, bar_key, bar)`` structs.
    """
    parsed = _parse(
        polls, f"`{META}` struct<`{MARKER}`: string>, `{SERIES}` map<string, string>"
    )
    marker = F.col("_body")[META][MARKER]
    series = F.col("_body")[SERIES]
    timestamped_bars = F.transform(
        F.map_entries(series),
        lambda bar: F.struct(
            parse_timestamp(bar.key).alias("time"),
            bar.key.alias("bar_key"),
            bar.value.alias("bar"),
        ),
    )
    new_columns = {
        "marker": marker,
        "reason": _reject_reason(series.isNotNull() & marker.isNotNull()),
        "bars": F.sort_array(F.filter("_timed", lambda bar: bar.time.isNotNull())),
        "timeless_bars": F.filter("_timed", lambda bar: bar.time.isNull()),
    }
    return (
        parsed.withColumn("_timed", timestamped_bars)
        .withColumns(new_columns)
        .drop("payload", "_body", "_timed")
    )


def explode_bars(snapshots: DataFrame) -> DataFrame:
    """Explode the ``bars`` array from :func:`parse_snapshots` into one row per bar.

    Adds a 1-based ``position`` and the bar's ``time``, close ``value`` and ``volume``, along with the raw
    strings they were parsed from: ``bar_key``, ``value_text`` and ``volume_text``.
    """
    passthrough_columns = [
        name for name in snapshots.columns if name not in ("bars", "timeless_bars")
    ]
    exploded = snapshots.select(
        *passthrough_columns, F.posexplode("bars").alias("index", "entry")
    )
    return exploded.select(
        "*", F.json_tuple("entry.bar", CLOSE, VOLUME).alias("value_text", "volume_text")
    ).select(
        *passthrough_columns,
        (F.col("index") + 1).alias("position"),
        "entry.bar_key",
        "entry.time",
        "value_text",
        "volume_text",
        parse_number(F.col("value_text")).alias("value"),
        parse_integer(F.col("volume_text")).alias("volume"),
    )


def latest_ohlcv_bars(polls: DataFrame) -> DataFrame:
    """Return the latest polled version of each symbol's OHLCV bars, with UTC time and the validity flag ``sound``."""
    polls_with_series = validate_intraday(polls).filter("has_series")
    exploded = polls_with_series.select(
        "symbol",
        "poll_seq",
        "zone",
        F.explode(parse_series(F.col("payload"))).alias("local_time", "bar"),
    )
    latest = deduplicate_by_version(exploded, ["symbol", "local_time"], ["poll_seq"])

    price_columns = ["open_value", "high_value", "low_value", "close_value"]
    raw_bars = latest.select(
        "*",
        F.json_tuple("bar", OPEN, HIGH, LOW, CLOSE, VOLUME).alias(
            *price_columns, "volume"
        ),
    )
    timestamped_bars = with_columns_evaluated_once(
        raw_bars, clock_time=parse_timestamp(F.col("local_time"))
    ).filter("clock_time is not null")
    typed_bars = timestamped_bars.select(
        "symbol",
        "local_time",
        parse_zoned_timestamp(F.col("local_time"), F.col("zone")).alias("utc_time"),
        *(parse_number(F.col(name)).alias(name) for name in price_columns),
        parse_integer(F.col("volume")).alias("volume"),
    )
    validity_sql = """low_value > 0 and volume >= 0
        and open_value between low_value and high_value and close_value between low_value and high_value"""
    return typed_bars.withColumn("sound", F.expr(f"({validity_sql}) is true"))
