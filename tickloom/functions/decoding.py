"""Parse typed values from feed text. Invalid input becomes null, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp, number and time zone formats. Spark's casts are more lenient and accept e.g. "12f" or "2024".
TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ZONE_PATTERN = r"\A[A-Za-z][\w/+-]*\z"

# Fractional-seconds suffix that publishers append to the provider's second-precision timestamps.
WIRE_FRACTION = ".000"

# If the schema passed to parse_json has a string field with this name, it is populated on any parse error.
CORRUPT_RECORD_COLUMN = "_trouble"


def object_text(raw: Column) -> Column:
    """Cast a JSON object to string; null on invalid UTF-8 or trailing content, which Spark's JSON functions ignore."""
    text = raw.cast("string")

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # There is no trailing content if the only closing brace is the last character. Otherwise, wrap the text in an
    # array and check that it parses as a single element and does not close the array itself.
    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    is_single_value = (wrapped_array_length("]") == 1) & (
        ~text.contains("]") | (wrapped_array_length(",0]") == 2)
    )
    return F.when(F.is_valid_utf8(text) & (ends_at_first_brace | is_single_value), text)


def utc_time(text: Column) -> Column:
    """Cast a naive timestamp string as UTC. A zone suffix slows the cast, so it is omitted in UTC sessions."""
    utc_text = F.when(
        F.expr("current_timezone() in ('UTC', 'Etc/UTC')"), text
    ).otherwise(F.concat(text, F.lit("Z")))
    return utc_text.try_cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse a naive ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC. A ``T`` separator and fractional seconds are allowed."""
    return F.when(text.rlike(TIME_PATTERN), utc_time(text))


def parse_zoned_timestamp(text: Column, zone: Column) -> Column:
    """Parse a local timestamp in a named zone. DST overlaps use the earlier instant and DST gaps shift forward."""
    is_well_formed = text.rlike(TIME_PATTERN) & zone.rlike(ZONE_PATTERN)
    return F.when(is_well_formed, F.concat_ws(" ", text, zone).try_cast("timestamp"))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; null if it overflows ``data_type``."""
    return text.try_cast(data_type)


def json_string_or_null(text: Column, document: Column, *keys: str) -> Column:
    """Return ``text``, extracted from ``document`` at the path ``keys``, if it was a JSON string; otherwise null.

    Extraction also converts numbers, booleans, arrays and objects to strings. The document is only reparsed when
    ``text`` could have come from one of those types.
    """
    needs_type_check = text.rlike(r"\A(?:[-\d\[{]|true\z|false\z)")
    value = F.try_variant_get(
        F.try_parse_json(document),
        "$" + "".join(f'["{key}"]' for key in keys),
        "variant",
    )
    # Keep the parse out of the first condition: if two columns shared it there, Spark would hoist it for every row.
    return F.when(text.isNull() | ~needs_type_check, text).when(
        F.schema_of_variant(value) == "STRING", text
    )


def parse_json(text: Column, schema: str) -> Column:
    """Call ``from_json`` with options that accept the same input as ``json_tuple`` and ``json_object_keys``."""
    options = {"allowUnquotedControlChars": "true", "allowNonNumericNumbers": "false"}
    return F.from_json(
        text, schema, {**options, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level fields, using variant values to preserve their JSON types."""
    return parse_json(text, "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .otherwise("number")
    )


def wire_time(text: Column) -> Column:
    """Convert a provider timestamp string to the wire format by appending ``WIRE_FRACTION``."""
    return F.concat(text, F.lit(WIRE_FRACTION))


def lossless_wire_time(text: Column) -> Column:
    """Like :func:`wire_time`, but leave timestamps with fractional seconds unchanged so they remain parseable."""
    return F.when(text.contains("."), text).otherwise(wire_time(text))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Convert a timestamp to the wire format in UTC, regardless of the session time zone."""
    since_epoch = F.unix_micros(timestamp) * F.expr("interval 1 microsecond")
    return lossless_wire_time(
        (F.expr("timestamp_ntz'1970-01-01'") + since_epoch).cast("string")
    )
