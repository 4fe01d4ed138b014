"""Multi-batch streaming tests covering restarts, mid-batch crashes and late data."""

import os
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_datasets
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    fx_message,
    collect_sorted_rows,
    stock_message,
    write_datasets,
)
from tickloom.plans import (
    ingest,
    ingest_sql,
    tables,
    tables_sql,
    windows,
    windows_sql,
)
from tickloom.sources.datasets import DataFolder
from tickloom.sources.files import Location
from tickloom.sources.store import Store
from tickloom.sources.tables import AppendLog, KeyedTable
from tickloom.streaming.app import MarketApp
from tickloom.streaming.runner import StreamOptions
from tickloom.streaming.sessions import FeedSessions


def poll_sort_key(row):
    return row[0]


def arrival_sort_key(row):
    return row[3], row[0], row[2]


def crash_after_write(
    patch: pytest.MonkeyPatch, write_number: int, name: str = ""
) -> None:
    """Simulate a crash after the ``write_number``-th completed write to the log or table ``name`` (any if empty)."""
    write_counter = count(1)

    def inject_crash(write):
        def wrapper(target, *args):
            result = write(target, *args)
            if target.path.endswith(name) and next(write_counter) == write_number:
                raise RuntimeError("planned crash")
            return result

        return wrapper

    patch.setattr(AppendLog, "append", inject_crash(AppendLog.append))
    patch.setattr(KeyedTable, "upsert", inject_crash(KeyedTable.upsert))


@pytest.mark.parametrize(
    ("job", "statement", "fatal"),
    [
        (windows.currencies_stats_stream, windows_sql.CURRENCIES_STATS_STREAM, 1),
        (windows.currencies_stats_stream, windows_sql.CURRENCIES_STATS_STREAM, 2),
        (windows.currencies_stats_late_data, windows_sql.CURRENCIES_STATS_LATE_DATA, 2),
    ],
    ids=["before windows close", "as windows close", "half-way through a replay"],
)
def test_window_state_and_watermark_recover_after_crash(
    spark, store, awkward_dir, job, statement, fatal
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        crash_after_write(patch, fatal, "currencies_stats")
        job(spark, awkward_dir, store.path)
    result = job(spark, awkward_dir, store.path)
    assert_matches_sql(result, statement, awkward_dir)
    assert (
        spark.read.parquet(store.folder("currencies_stats")).count() == result.count()
    )


def test_currency_pipeline_is_idempotent_across_crashes_and_duplicate_polls(
    spark, store, tmp_path
):
    polls = generate_edge_case_datasets()["fx_polls"]
    data_dir = write_datasets(tmp_path, fx_polls=polls)
    for name in ("fx_log", "currencies"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned crash"
        ):
            crash_after_write(patch, 1, name)
            ingest.polls_to_currency_tables(spark, data_dir, store.path)
    stats = ingest.polls_to_currency_tables(
        spark, write_datasets(tmp_path, fx_polls=polls[::3]), store.path
    )

    assert_matches_sql(stats, ingest_sql.POLLS_TO_CURRENCY_TABLES, data_dir)
    assert_matches_sql(
        store.currencies().read(), ingest_sql.POLLED_CURRENCIES, data_dir
    )
    quarantined = (
        store.quarantine("fx")
        .read()
        .join(store.published("fx").read(), ["topic", "msg_offset"])
    )
    assert_matches_sql(
        quarantined.select("poll_seq"), ingest_sql.KEYLESS_QUOTE_POLLS, data_dir
    )
    assert store.published("fx").read().count() + store.rejects(
        "fx"
    ).read().count() == len(set(polls))


def test_app_recovers_after_single_writer_crash(spark, store, awkward_dir):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        crash_after_write(patch, 1, "stocks")
        tables.market_stream_app(spark, awkward_dir, store.path)
    inventory = tables.market_stream_app(spark, awkward_dir, store.path)
    assert_matches_sql(inventory, tables_sql.MARKET_STREAM_APP, awkward_dir)


def test_written_but_uncommitted_windows_are_recovered_on_restart(
    spark, store, tmp_path
):
    def crash_on_commit(file, text, create_text=Location.create_text):
        if "segment=" in text:
            raise RuntimeError("planned crash")
        create_text(file, text)

    data_dir = write_datasets(
        tmp_path,
        fx_messages=[fx_message(0, at("10:00"), 2.0), fx_message(1, at("11:00"), 3.0)],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(Location, "create_text", crash_on_commit)
        windows.currencies_stats_stream(spark, data_dir, store.path)
    result = windows.currencies_stats_stream(spark, data_dir, store.path)
    assert collect_sorted_rows(result) == [
        ("USD", "EUR", at("10:00"), at("10:15"), 2.0, 2.0, 0.0)
    ]
    assert spark.read.parquet(store.folder("currencies_stats")).count() == 1


def test_resumed_replay_processes_new_messages(spark, store, tmp_path):
    quote_times = ["10:00", "11:00", "12:00", "10:01", "13:00"]
    messages = [
        fx_message(n, at(time_str), 1.0 + n, appended_at=at("12:00", n))
        for n, time_str in enumerate(quote_times)
    ]
    for batch in (messages[:2], messages[2:], []):
        result = windows.currencies_stats_late_data(
            spark, write_datasets(tmp_path, fx_messages=batch), store.path
        )
    assert collect_sorted_rows(result.select("start_time", "max_exchange_rate")) == [
        (at(f"1{n}:00"), 1.0 + n) for n in range(3)
    ]


def test_small_stream_handles_pre_epoch_quotes_and_uses_rocksdb_state_store(
    spark, store, tmp_path
):
    times = [datetime(1600, 1, 1, 0, 20), datetime(1969, 12, 31, 23, 59), at("10:00")]
    data_dir = write_datasets(
        tmp_path, fx_messages=[fx_message(n, time, 2.0) for n, time in enumerate(times)]
    )
    assert collect_sorted_rows(
        windows.currencies_stats_stream(spark, data_dir, store.path)
    ) == [
        (
            "USD",
            "EUR",
            datetime(1600, 1, 1, 0, 15),
            datetime(1600, 1, 1, 0, 30),
            2.0,
            2.0,
            0.0,
        ),
        (
            "USD",
            "EUR",
            datetime(1969, 12, 31, 23, 45),
            datetime(1970, 1, 1),
            2.0,
            2.0,
            0.0,
        ),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.progress("currencies_stats"), "offsets", "0").read_text()
    )


def test_stream_reads_new_file_with_old_modification_time(spark, store, tmp_path):
    data_dir = write_datasets(
        tmp_path, stock_messages=[stock_message("A", 0, at("10:00"), 1.0)]
    )
    tables.stocks_stream_upsert(spark, data_dir, store.path)
    folder = tmp_path / "stock_messages.parquet"
    existing_files = set(folder.iterdir())
    write_datasets(tmp_path, stock_messages=[stock_message("A", 1, at("10:05"), 2.0)])
    (backfill,) = set(folder.iterdir()) - existing_files
    os.utime(backfill, (1, 1))
    assert tables.stocks_stream_upsert(spark, data_dir, store.path).count() == 2


def test_late_quotes_are_always_stored_but_only_aggregated_into_open_windows(
    spark, tmp_path
):
    batches = [
        [("10:00", 1.0), ("10:10", 1.5), ("10:05", 2.0)],
        [("10:29", 4.0)],
        [("10:02", 0.5)],
        [("10:30", 5.0)],
        [("10:01", 9.0)],
    ]
    store = Store(spark, str(tmp_path / "work"))
    offsets = count()
    snapshots = []
    for batch in batches:
        messages = [
            fx_message(next(offsets), at(time_str), rate) for time_str, rate in batch
        ]
        data_dir = write_datasets(tmp_path, fx_messages=messages)
        MarketApp(
            store, fx_messages=DataFolder(spark, data_dir).stream("fx_messages")
        ).run()
        snapshots.append(collect_sorted_rows(store.currencies_stats().read()))

    window = [("USD", "EUR", at("10:00"), at("10:15"), 0.5, 2.0, -0.5)]
    assert snapshots == [[], [], [], window, window]
    assert store.currencies().read().count() == 7


def test_sliding_windows_stay_open_across_a_restart(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    messages = [
        fx_message(0, at("10:10"), 2.0),
        fx_message(1, at("10:05"), 1.0),
        fx_message(2, at("10:45"), 3.0),
    ]
    for batch in (messages[:1], messages[1:]):
        result = windows.fx_sliding_stats_stream(
            spark, write_datasets(tmp_path, fx_messages=batch), work_dir
        )
    assert collect_sorted_rows(result) == [
        ("USD", "EUR", at("09:15"), at("10:15"), 1.0, 2.0, 1.0),
        ("USD", "EUR", at("09:30"), at("10:30"), 1.0, 2.0, 1.0),
    ]


def test_app_resumes_from_checkpoint_instead_of_latest_offset(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    messages = [
        stock_message(topic, offset, at(f"10:0{offset}"), offset)
        for offset in range(4)
        for topic in "AB"
    ]
    write_datasets(
        tmp_path,
        feed_topics=[("A", "stock", True, 1, None), ("B", "stock", False, None, None)],
    )
    for batch in (messages[:4], messages[4:]):
        inventory = tables.market_stream_app(
            spark, write_datasets(tmp_path, stock_messages=batch), work_dir
        )
    assert collect_sorted_rows(inventory) == [
        ("stocks", "A", 3, at("10:01"), at("10:03"), 1.0, 3.0)
    ]


def test_running_app_processes_new_messages(spark, store, tmp_path):
    messages = DataFolder(spark, write_datasets(tmp_path)).stream("stock_messages")
    (query,) = MarketApp(
        store, messages, options=StreamOptions(interval=timedelta(milliseconds=200))
    ).start()
    try:
        for offset, value in enumerate([1.0, 2.0]):
            write_datasets(
                tmp_path,
                stock_messages=[stock_message("A", offset, at("10:00"), value)],
            )
            deadline = time.monotonic() + 60
            while collect_sorted_rows(store.stocks().read()) != [
                ("A", at("10:00"), value, 1)
            ]:
                assert time.monotonic() < deadline
                query.processAllAvailable()
    finally:
        query.stop()


def test_keyless_messages_are_quarantined_byte_for_byte(spark, store, tmp_path):
    # Synthetic invalid messages, created for this test.
    invalid = [
        ("A", 0, 1, at("12:00"), b"k", b"\xff{"),
        ("A", 0, 2, at("12:00"), None, b'{"Value": 1}'),
    ]
    data_dir = write_datasets(
        tmp_path, stock_messages=[stock_message("A", 0, at("10:00"), None), *invalid]
    )
    assert collect_sorted_rows(
        tables.stocks_stream_upsert(spark, data_dir, store.path)
    ) == [("A", at("10:00"), None, 1)]
    assert collect_sorted_rows(store.quarantine("stock").read()) == [
        (*invalid[0], "malformed", "Timestamp,Value,Volume"),
        (*invalid[1], "no_key", "Timestamp,Volume"),
    ]


def test_session_update_prunes_earlier_day_partitions(spark, store):
    sessions = FeedSessions(store)
    schema = "topic string, msg_offset bigint, appended_at timestamp"
    sessions.update(
        create_df(spark, [("A", 0, at("10:00")), ("A", 1, at("23:55", 5))], schema)
    )
    (old_file,) = Path(store.path, "sessions").glob(
        f"*/day={(at('00:00') - datetime(1970, 1, 1)).days}/*.parquet"
    )
    original_bytes = old_file.read_bytes()

    # Corrupt the file so that any attempt to read it fails.
    old_file.write_bytes(bytes(len(original_bytes)))
    sessions.update(create_df(spark, [("A", 2, at("00:05", 6))], schema))
    sessions.update(create_df(spark, [("A", 3, at("23:45", 5))], schema))
    old_file.write_bytes(original_bytes)
    assert collect_sorted_rows(sessions.read()) == [
        ("A", at("10:00"), at("10:00"), 1),
        ("A", at("23:45", 5), at("00:05", 6), 3),
    ]
