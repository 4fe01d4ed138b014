"""Tests for decoding and publishing messages. The malformed messages and payloads are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    fx_poll,
    intraday_poll,
    collect_sorted_rows,
    run_sql,
    write_datasets,
)
from tickloom.functions.decoding import (
    parse_json_object,
    json_type,
    parse_zoned_timestamp,
)
from tickloom.operators.messages import decode
from tickloom.plans import ingest, ingest_sql
from tickloom.session import scoped_settings
from tickloom.sources.datasets import DataFolder
from tickloom.sources.store import REJECTS_SCHEMA
from tickloom.streaming.publishers import FxPublisher, IntradayPublisher

TIMESTAMP_FIELD = '"Timestamp": "2024-01-01 10:00:00.000"'
NULL_ROW = (None, None, None)
STOCK_CASES = [
    (f'{{{TIMESTAMP_FIELD}, "Value": 1.5, "Volume": 12}}', (at("10:00"), 1.5, 12)),
    (
        f'{{"Volume": "12", "Value": "-15e-1", {TIMESTAMP_FIELD}, "More": {{"Value": 9}}}}\n',
        (at("10:00"), -1.5, 12),
    ),
    (
        f'{{{TIMESTAMP_FIELD}, "Value": 0.0, "Volume": 3000000000}}',
        (at("10:00"), 0.0, None),
    ),
    (
        f'{{{TIMESTAMP_FIELD}, "Value": "12,5", "Volume": "12.7"}}',
        (at("10:00"), None, None),
    ),
    (f'{{{TIMESTAMP_FIELD}, "value": 1.5, "Volume": null}}', (at("10:00"), None, None)),
    (
        '{"Timestamp": "2024-01-01T10:00:00.25", "Value": "12f"}',
        (at("10:00:00.25"), None, None),
    ),
    (
        '{"Timestamp": "2024-02-30 10:00:00.000", "Value": 1.5, "Volume": 12}',
        (None, 1.5, 12),
    ),
    ('{"Timestamp": "None.000"}', NULL_ROW),
    ('{"Timestamp": "2024"}', NULL_ROW),
    (f'{{{TIMESTAMP_FIELD}, "Value": 01.5, "Volume": 12}}', NULL_ROW),
    (f'{{{TIMESTAMP_FIELD}, "Value": 1.5, "Volume": 12', NULL_ROW),
    (f'{{{TIMESTAMP_FIELD}, "Value": 1.5, "Volume": 12}} and more', NULL_ROW),
    (f"{{{TIMESTAMP_FIELD}}} and more }}", NULL_ROW),
    (f"{{{TIMESTAMP_FIELD}}}{{{TIMESTAMP_FIELD}}}", NULL_ROW),
    (f"{{{TIMESTAMP_FIELD}}}] {{}}", NULL_ROW),
    (
        f'{{{TIMESTAMP_FIELD}, "Remark": "}}]", "More": [{{}}]}}',
        (at("10:00"), None, None),
    ),
    (f"[{{{TIMESTAMP_FIELD}}}]", NULL_ROW),
    (f'{{{TIMESTAMP_FIELD}, "Remark": "not UTF-8: \xe9"}}', NULL_ROW),
    ("", NULL_ROW),
]


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "UTC"}],
)
def test_stock_decoding_is_strict_and_never_raises(spark, settings):
    rows = [
        (index, "A", text.encode("latin-1"))
        for index, (text, _) in enumerate(STOCK_CASES)
    ]
    with scoped_settings(spark, settings):
        decoded = decode(
            create_df(spark, rows, "number int, topic string, msg_value binary"),
            "stock",
        )
        actual = collect_sorted_rows(
            decoded.select("number", "time", "value", "volume")
        )
    assert [row[1:] for row in actual] == [expected for _, expected in STOCK_CASES]


def test_currency_code_accepts_any_json_string_and_no_other_type(spark):
    codes = ["usd ", "", "7", "true", "{}", 7, True, {}, ["USD"], None]
    rows = [
        (index, json.dumps({"From Currency Code": code}).encode())
        for index, code in enumerate(codes)
    ]
    decoded = decode(create_df(spark, rows, "number int, msg_value binary"), "fx")
    assert collect_sorted_rows(decoded.select("number", "from_currency")) == list(
        enumerate(codes[:5] + [None] * 5)
    )


def test_payload_with_trailing_text_is_rejected_as_malformed(spark, store, tmp_path):
    *poll, payload = fx_poll(0, at("10:00"), 1.5)
    suffixes = [" \n", " junk }", payload, f",{payload}", "] junk }", "}"]
    data_dir = write_datasets(
        tmp_path,
        fx_polls=[
            (n, *poll[1:], payload + suffix) for n, suffix in enumerate(suffixes)
        ],
    )
    ingest.payload_rejects(spark, data_dir, store.path)
    rejects = (
        store.log("rejects/all", f"feed string, {REJECTS_SCHEMA}")
        .read()
        .select("poll_seq", "reason", "payload")
    )
    assert collect_sorted_rows(rejects) == [
        (n, "malformed", payload + suffix) for n, suffix in enumerate(suffixes) if n
    ]


def test_fx_publish_omits_non_string_codes_and_overflowing_rates(spark, tmp_path):
    cases = [((840, "7"), 1.5), (({"a": 1}, True), 1.5), (("USD", "EUR"), "1e999")]
    polls = [
        fx_poll(poll_seq, at("10:00"), rate, codes)
        for poll_seq, (codes, rate) in enumerate(cases)
    ]
    published = ingest.fx_publish(
        spark, write_datasets(tmp_path, fx_polls=polls)
    ).select("poll_seq", "message")
    time_field = {"Last Refreshed": "2024-01-01 10:00:00.000"}
    assert [json.loads(message) for _, message in collect_sorted_rows(published)] == [
        {"To Currency Code": "7", "Exchange Rate": 1.5, **time_field},
        {"Exchange Rate": 1.5, **time_field},
        {"From Currency Code": "USD", "To Currency Code": "EUR", **time_field},
    ]


def test_json_type_is_inferred_from_syntax(spark):
    text = '{"a": "1", "b": 1e999, "c": -0.5, "d": null, "e": [], "f": {"g": 1}, "h": false, "i": ""}'
    members = spark.range(1).select(F.explode(parse_json_object(F.lit(text))))
    actual = [
        type_name
        for _, type_name in collect_sorted_rows(
            members.select("key", json_type(members.value))
        )
    ]
    assert actual == [
        "string",
        "number",
        "number",
        "null",
        "array",
        "object",
        "boolean",
        "string",
    ]


def test_parse_zoned_timestamp_handles_dst_transitions_and_invalid_zones(spark):
    cases = [
        ("2024-03-10 02:30:00", "America/New_York", datetime(2024, 3, 10, 7, 30)),
        ("2024-11-03 01:30:00", "America/New_York", datetime(2024, 11, 3, 5, 30)),
        (
            "2024-11-03T01:30:00.5",
            "Asia/Kolkata",
            datetime(2024, 11, 2, 20, 0, 0, 500_000),
        ),
        ("2024-11-03 01:30:00", "Exchange/Local", None),
        ("2024-11-03 01:30:00", "", None),
        ("2024-11-03 01:30:00", None, None),
    ]
    times = create_df(spark, [case[:2] for case in cases], "text string, zone string")
    assert_same_rows(
        times.withColumn("instant", parse_zoned_timestamp(times.text, times.zone)),
        cases,
    )


def test_encode_decode_round_trip(spark, data_dir):
    decoded = decode(
        ingest.stock_publish(spark, data_dir).withColumnRenamed("value", "msg_value"),
        "stock",
    )
    finite_value = F.expr("if(abs(value) < double('inf'), value, null)")
    stored = DataFolder(spark, data_dir).stocks_table()
    assert_same_rows(
        decoded.select(*stored.columns), stored.withColumn("value", finite_value)
    )


def non_null_fields(keys, values):
    return {
        key: value for key, value in zip(keys, values, strict=True) if value is not None
    }


def test_published_bars_match_reference_sql(spark, store, data_dir):
    published = ingest.intraday_publish(spark, data_dir, store.path)
    assert_matches_sql(published.drop("message"), ingest_sql.PUBLISHED_BARS, data_dir)
    for *values, message in collect_sorted_rows(
        published.select("time_text", "value", "volume", "message")
    ):
        assert json.loads(message) == non_null_fields(
            ["Timestamp", "Value", "Volume"], values
        )

    publisher = IntradayPublisher(store)
    in_order = F.expr(
        "msg_offset + 1 = row_number() over (partition by topic order by poll_seq, position)"
    )
    assert (
        publisher.log.read()
        .withColumn("in_order", in_order)
        .filter("not in_order or msg_key is not null")
        .isEmpty()
    )
    expected_rejects = run_sql(
        f"SELECT * EXCLUDE (feed) FROM ({ingest_sql.PAYLOAD_REJECTS}) WHERE feed = 'stock'",
        data_dir,
    )
    assert_same_rows(publisher.rejects.read().drop("payload"), expected_rejects)
    assert_matches_sql(
        publisher.timeless_bars.read().drop("bar"), ingest_sql.TIMELESS_BARS, data_dir
    )


def test_published_quotes_match_reference_sql(spark, store, data_dir):
    published = ingest.fx_publish(spark, data_dir, store.path)
    assert_matches_sql(published.drop("message"), ingest_sql.PUBLISHED_QUOTES, data_dir)
    keys = ["From Currency Code", "To Currency Code", "Exchange Rate", "Last Refreshed"]
    for *values, message in collect_sorted_rows(published.drop("topic", "poll_seq")):
        assert json.loads(message) == non_null_fields(keys, values)

    expected_rejects = run_sql(
        f"SELECT * EXCLUDE (feed) FROM ({ingest_sql.PAYLOAD_REJECTS}) WHERE feed = 'fx'",
        data_dir,
    )
    assert_same_rows(
        FxPublisher(store).rejects.read().drop("payload"), expected_rejects
    )


@pytest.mark.parametrize("markers", ["ABC", "ABA", "AAB"])
def test_late_arriving_poll_produces_same_table_and_rejects_as_fresh_run(
    spark, store, tmp_path, markers
):
    first, late, last = (
        intraday_poll(10 * n, marker, {"10:00": n, f"11:0{n}": n})
        for n, marker in enumerate(markers, start=1)
    )
    for batch in ([first, last], [late, last]):
        data_dir = write_datasets(tmp_path, intraday_polls=batch)
        resumed = ingest.polls_to_stocks(spark, data_dir, store.path)
    assert_matches_sql(resumed, ingest_sql.POLLS_TO_STOCKS, data_dir)

    publisher = IntradayPublisher(store)
    expected_rejects = run_sql(
        f"SELECT * EXCLUDE (feed) FROM ({ingest_sql.PAYLOAD_REJECTS})", data_dir
    )
    assert_same_rows(publisher.rejects.read().drop("payload"), expected_rejects)
    assert collect_sorted_rows(publisher.log.read().select("msg_offset")) == [
        (n,) for n in range(2 * (3 - len(expected_rejects)))
    ]
