"""Tests that message processing optimisations apply without changing results. All messages are synthetic."""

import re
from itertools import product

from tests.awkward_data import SYMBOLS
from tests.support import (
    at,
    create_df,
    collect_sorted_rows,
    stock_message,
    collect_stream_rows,
)
from tickloom.operators import json_fields
from tickloom.operators.messages import decode
from tickloom.operators.topics import subscription_filter
from tickloom.sources.archive import ARCHIVED_TICKS_SCHEMA, write_archive
from tickloom.sources.schemas import MESSAGES_SCHEMA
from tickloom.sources.store import Store


def test_only_fast_path_messages_skip_json_parser(spark, monkeypatch):
    monkeypatch.setattr(json_fields, "object_text", lambda text: text.substr(1, 0))
    messages = [
        stock_message("A", 0, at("10:00"), 1.5, 7),
        stock_message("A", 1, at("10:00"), "1.5", 7),
    ]
    decoded = decode(create_df(spark, messages, MESSAGES_SCHEMA), "stock").select(
        "msg_offset", "time", "value", "volume"
    )
    assert collect_sorted_rows(decoded) == [
        (0, at("10:00"), 1.5, 7),
        (1, None, None, None),
    ]


def test_fast_path_matches_json_parser_on_edge_cases(spark):
    strings = [
        '"USD"',
        '""',
        '" 7"',
        '"7"',
        '"true"',
        '":, }"',
        r'"a\"b"',
        r'"A"',
        '"é"',
        '"a"b"',
        "7",
        "null",
    ]
    numbers = [
        "0.1",
        "-0.0",
        "1.50",
        "9999999.99999999",
        "8388608.5",
        "0.00000001",
        "01.5",
        "1.",
        "1e3",
        "-0",
        '"1.5"',
    ]
    integers = ["0", "-0", "-12", "007", "2147483648", "9" * 18, "9" * 19, "1.0"]
    templates = [
        '{{"a":{0},"b":{1},"c":{2},"d":{1}}}',
        '{{"a": {0}, "b": {1}, "c": {2}, "d": {1}}}',
    ]
    documents = [
        template.format(*values)
        for template, *values in product(templates, strings, numbers, integers)
    ]
    fields = [
        json_fields.Field(key, key, dtype)
        for key, dtype in zip("abcd", ("string", "float", "int", "double"))
    ]

    def parse_documents(padding: str) -> str:
        rows = [
            (index, (padding + document).encode())
            for index, document in enumerate(documents)
        ]
        expanded = json_fields.expand_fields(
            create_df(spark, rows, "number int, msg_value binary"), fields
        )
        return repr(collect_sorted_rows(expanded.drop("msg_value")))

    assert parse_documents("") == parse_documents(" ")


def test_subscription_filter_matches_exactly_and_keeps_simple_names_verbatim(spark):
    names = {*SYMBOLS, "USD_and_EUR", "it's", "back\\slash", "${name}", "line\n", ""}
    topics = create_df(
        spark, [(name,) for name in {*names, "usd_and_eur", "line"}], "topic string"
    )
    assert collect_sorted_rows(
        topics.filter(subscription_filter(dict.fromkeys(names)))
    ) == collect_sorted_rows((name,) for name in names)
    assert "USD_and_EUR" in repr(subscription_filter({"USD_and_EUR": None}))


def test_log_stream_avoids_per_row_regex_on_full_file_path(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path / "segment" / "day"))
    log = store.log("log", "value int")
    log.append(create_df(spark, [(1,)], "value int"))
    log.stream().explain(extended=True)
    assert not re.search(r"regexp_extract\('?_metadata", capsys.readouterr().out)
    assert collect_stream_rows(log.stream(), store.progress("reader")) == [(1,)]


def test_archive_write_distributes_small_symbol_partitions_across_all_tasks(
    spark, tmp_path
):
    ticks = [(index, f"S{index}", at("10:00"), 1.0, 1) for index in range(40)]
    write_archive(create_df(spark, ticks, ARCHIVED_TICKS_SCHEMA), str(tmp_path))
    task_ids = {file.name.split("-")[1] for file in tmp_path.rglob("part-*.parquet")}
    assert len(task_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
