"""Extraction of declared fields from the JSON in ``msg_value``."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.decoding import (
    object_text,
    parse_integer,
    parse_number,
    json_string_or_null,
    parse_timestamp,
)
from tickloom.operators.projections import with_columns_evaluated_once

# Patterns for JSON values that a parser would return unchanged: no escapes, and no more digits than fit in 64 bits.
_PLAIN_TEXT = r"[ !#-\[\]-~]*+"
_PLAIN_NUMBERS = {
    **dict.fromkeys(("float", "double"), r"-?(?:0|[1-9]\d{0,6})\.\d{1,8}"),
    **dict.fromkeys(("int", "bigint"), r"-?(?:0|[1-9]\d{0,17})"),
}


class Field(NamedTuple):
    """A message's JSON key, the column it maps to, and whether that column is part of the table's key.

    ``data_type`` is a Spark type name, or ``raw`` for the text of any JSON value.
    """

    json_key: str
    name: str
    data_type: str
    in_key: bool = False


def expand_fields(
    messages: DataFrame, fields: Sequence[Field], only: Sequence[str] | None = None
) -> DataFrame:
    """Add a typed column per field of ``msg_value``, or per field named in ``only``; null if missing or unparseable."""
    selected_fields = [field for field in fields if only is None or field.name in only]
    document = F.col("msg_value").cast("string")
    text_columns = [f"_{field.name}_text" for field in selected_fields]
    tokens = F.col("_pieces")
    fallback_values = F.json_tuple(
        F.when(tokens.isNull(), object_text(document)),
        *(field.json_key for field in selected_fields),
    )
    parsed = messages.withColumn(
        "_pieces", _split_if_simple_json(document, fields)
    ).select("*", fallback_values.alias(*text_columns))
    fast_path_values = _extract_split_fields(tokens, fields)
    raw_values = (
        F.coalesce(fast_path_values[field], text)
        for field, text in zip(selected_fields, text_columns)
    )
    typed_columns = {
        field.name: _parse_field(field, text, document)
        for field, text in zip(selected_fields, raw_values)
    }
    return with_columns_evaluated_once(parsed, **typed_columns).drop(
        "_pieces", *text_columns
    )


def _split_if_simple_json(document: Column, fields: Sequence[Field]) -> Column:
    """Split a document on double quotes if it has exactly ``fields``, in order and with simple values; else return null.

    This is a fast path: initialising a JSON parser costs several times as much as reading such a short message.
    """
    simple_keys = {
        field.json_key for field in fields if re.fullmatch(_PLAIN_TEXT, field.json_key)
    }
    value_patterns = (
        _PLAIN_NUMBERS.get(field.data_type, f'"{_PLAIN_TEXT}"') for field in fields
    )
    members_pattern = ", ?".join(
        f'"{re.escape(field.json_key)}": ?{pattern}'
        for field, pattern in zip(fields, value_patterns)
    )
    return F.when(
        F.lit(len(simple_keys) == len(fields))
        & document.rlike(rf"\A\{{{members_pattern}\}}\z"),
        F.split(document, '"'),
    )


def _extract_split_fields(
    tokens: Column, fields: Sequence[Field]
) -> dict[Field, Column]:
    """Extract each field's raw text from the tokens returned by :func:`_split_if_simple_json`."""
    values, key_index = {}, 1
    for field in fields:
        if field.data_type in _PLAIN_NUMBERS:
            values[field], key_index = (
                F.btrim(tokens[key_index + 1], F.lit(":, }")),
                key_index + 2,
            )
        else:
            values[field], key_index = tokens[key_index + 2], key_index + 4
    return values


def _parse_field(field: Field, text: Column, document: Column) -> Column:
    """Parse a field's extracted text into its declared data type."""
    match field.data_type:
        case "timestamp":
            return parse_timestamp(text)
        case "float" | "double":
            return parse_number(text, field.data_type)
        case "int" | "bigint":
            return parse_integer(text, field.data_type)
        case "string":
            return json_string_or_null(text, document, field.json_key)
    return text
