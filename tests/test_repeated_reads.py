"""Tests that streaming jobs and the daily report avoid redundant input scans. All messages are synthetic."""

from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    at,
    create_df,
    collect_sorted_rows,
    stock_message,
    write_datasets,
)
from tickloom.analytics.reports import daily_report
from tickloom.operators.messages import keyed_and_keyless
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import (
    MESSAGES_SCHEMA,
    STORED_CURRENCIES_SCHEMA,
    STORED_STOCKS_SCHEMA,
)
from tickloom.sources.store import Store
from tickloom.sources.tables import AppendLog
from tickloom.streaming.runner import StreamOptions, await_streams
from tickloom.streaming.writers import (
    FORWARDED_MESSAGES_SCHEMA,
    start_forwarder,
    upsert_messages,
)


def corrupt_parquet_files(folder: Path) -> None:
    """Overwrite a folder's Parquet files with zeros so that any later read fails."""
    files = list(folder.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented on every row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def record_read() -> bool:
        read_count.add(1)
        return True

    return df.filter(F.udf(record_read, "boolean").asNondeterministic()()), read_count


def forwarded(messages: DataFrame, store: Store, quarantine: AppendLog) -> list[tuple]:
    """Forward the available messages and return the source offset, key and value of every row in the target log."""
    target = store.log("forwarded", FORWARDED_MESSAGES_SCHEMA)
    await_streams(
        start_forwarder(
            messages,
            "copy",
            target,
            quarantine,
            store.progress("forwarder"),
            StreamOptions(),
        )
    )
    return collect_sorted_rows(target.read().select("source_offset", "key", "value"))


def test_decoded_batch_is_materialised_before_either_write(spark, tmp_path):
    messages = [
        stock_message("A", 0, at("10:00"), 1.0),
        ("A", 0, 1, at("12:00"), None, None),
    ]
    batch = DataFolder(spark, write_datasets(tmp_path, stock_messages=messages)).read(
        "stock_messages"
    )
    with keyed_and_keyless(batch, "stock") as (valid, invalid):
        corrupt_parquet_files(tmp_path / "stock_messages.parquet")
        assert collect_sorted_rows(valid.select("msg_offset", "value")) == [(0, 1.0)]
        assert collect_sorted_rows(invalid.select("msg_offset", "reason")) == [
            (1, "no_value")
        ]


def test_upsert_messages_handles_empty_batches_nulls_and_duplicates(spark, store):
    table = store.stocks()
    quarantine = store.quarantine("stock")
    upsert_messages("stock", table, quarantine, create_df(spark, [], MESSAGES_SCHEMA))
    assert not table.is_written() and not quarantine.is_written()

    null_value_message = ("A", 0, 2, at("12:00"), None, None)
    messages = [
        stock_message("A", 0, at("10:00"), 1.0),
        stock_message("A", 1, at("10:00"), None),
        null_value_message,
    ]
    upsert_messages(
        "stock", table, quarantine, create_df(spark, messages * 2, MESSAGES_SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [("A", at("10:00"), None, 1)]
    assert collect_sorted_rows(quarantine.read()) == [
        (*null_value_message, "no_value", "Timestamp,Value,Volume")
    ]


def test_daily_report_reads_quotes_once(spark, tmp_path):
    quotes = [("USD", "EUR", at("09:00"), 0.5), ("USD", "RUB", at("09:30"), 90.0)]
    data_dir = write_datasets(
        tmp_path, stored_stocks=[("A", at("10:00"), 4.0, 7)], stored_currencies=quotes
    )
    data = DataFolder(spark, data_dir)
    instrumented, read_count = with_read_counter(data.read("stored_currencies"))
    report = daily_report(data.read("stored_stocks"), instrumented, "EUR")
    assert collect_sorted_rows(report) == [
        ("A", at("10:00").date(), 1, 7, 4.0, None, 2.0)
    ]
    assert read_count.value == len(quotes)


def test_daily_report_preserves_rows_with_missing_null_or_duplicate_quotes(spark):
    bars = create_df(
        spark,
        [("A", at("10:00"), 4.0, 7), (None, at("10:00", 2), 2.0, None)],
        STORED_STOCKS_SCHEMA,
    )
    invalid = [
        ("USD", "EUR", at("09:30"), None),
        ("USD", "EUR", None, 3.0),
        ("USD", None, at("09:30"), 3.0),
    ]
    duplicates = [("USD", "EUR", at("09:00"), 0.5)] * 2
    for quotes, expected_close in [
        ([], None),
        (invalid, None),
        (invalid + duplicates, 2.0),
    ]:
        report = daily_report(
            bars, create_df(spark, quotes, STORED_CURRENCIES_SCHEMA), "EUR"
        )
        assert collect_sorted_rows(report.select("symbol", "volume", "close_eur")) == [
            (None, 0, None),
            ("A", 7, expected_close),
        ]


@pytest.mark.parametrize(
    "values", [[], [b"{}", b"", None]], ids=["empty", "text and nulls"]
)
def test_valid_batch_is_forwarded_in_one_pass(spark, store, tmp_path, values):
    messages = [
        ("A", 0, offset, at("12:00"), None, value)
        for offset, value in enumerate(values)
    ] * 2
    data = DataFolder(spark, write_datasets(tmp_path, stock_messages=messages))
    instrumented, read_count = with_read_counter(data.stream("stock_messages"))
    quarantine = store.quarantine("forwarder")
    expected = [
        (offset, None, None if value is None else value.decode())
        for offset, value in enumerate(values)
    ] * 2
    assert forwarded(instrumented, store, quarantine) == collect_sorted_rows(expected)
    assert not quarantine.is_written()
    assert read_count.value == len(messages)


@pytest.mark.parametrize("sound", [0, 1], ids=["all faulty", "some faulty"])
def test_invalid_messages_are_quarantined_on_restart_after_failed_write(
    spark, store, tmp_path, sound
):
    def fail_append(rows, label):
        raise RuntimeError("planned crash")

    # The invalid UTF-8 bytes are synthetic test data.
    invalid_message = ("A", 0, 1, at("12:00"), b"\xff", None)
    messages = [
        invalid_message,
        invalid_message,
        *[("A", 0, 0, at("12:00"), b"key", b"{}")] * sound,
    ]
    stream = DataFolder(
        spark, write_datasets(tmp_path, stock_messages=messages)
    ).stream("stock_messages")
    quarantine = store.quarantine("forwarder")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(quarantine, "append", fail_append)
        forwarded(stream, store, quarantine)
    assert forwarded(stream, store, quarantine) == [(0, "key", "{}")] * sound
    assert (
        collect_sorted_rows(quarantine.read())
        == [(*invalid_message, "not_utf8", "msg_key")] * 2
    )
