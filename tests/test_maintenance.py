"""Tests for the output and idempotency of merges, refreshes, retention and compaction."""

from datetime import UTC

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    stock_message,
    collect_stream_rows,
    write_datasets,
)
from tickloom.analytics.history import current_bars
from tickloom.analytics.indicators import bollinger_bands
from tickloom.plans import (
    archive,
    stocks,
    tables,
    tables_sql,
    topics,
    topics_sql,
    windows,
    windows_sql,
)
from tickloom.sources.archive import ARCHIVED_TICKS_SCHEMA
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import (
    MESSAGES_SCHEMA,
    TABLE_TO_STORED_COLUMNS,
    STORED_TO_TABLE_COLUMNS,
)
from tickloom.sources.tables import KeyedTable


@pytest.mark.parametrize(
    ("merge", "name", "feed"),
    [
        (tables.stocks_merge, "stocks", "stock"),
        (tables.currencies_merge, "currencies", "fx"),
    ],
)
def test_merge_is_idempotent(spark, store, awkward_dir, merge, name, feed):
    assert (
        merge(spark, awkward_dir, store.path).filter("action = 'updated'").count() > 0
    )
    table = KeyedTable.open(spark, store.folder(name))
    quarantine = store.quarantine(feed)
    rows = collect_sorted_rows(table.read())
    quarantined = collect_sorted_rows(quarantine.read())

    assert (
        merge(spark, awkward_dir, store.path).filter("action != 'unchanged'").isEmpty()
    )
    assert_same_rows(table.read(), rows)
    assert quarantined and collect_sorted_rows(quarantine.read()) == quarantined


def test_backfill_after_streaming_leaves_table_and_quarantine_unchanged(
    spark, store, awkward_dir
):
    streamed = collect_sorted_rows(
        tables.stocks_stream_upsert(spark, awkward_dir, store.path)
    )
    quarantined = collect_sorted_rows(store.quarantine("stock").read())
    assert (
        collect_sorted_rows(tables.stocks_upsert(spark, awkward_dir, store.path))
        == streamed
    )
    assert collect_sorted_rows(store.quarantine("stock").read()) == quarantined


def test_quarantine_replay_preserves_original_offset_order(spark, store, tmp_path):
    def uppercase_payload(message):
        return *message[:-1], message[-1].upper()

    first, second = (
        stock_message("A", offset, at("10:00"), offset) for offset in (1, 2)
    )
    third, fourth = (
        stock_message("A", offset, at("10:05"), offset) for offset in (3, 4)
    )
    data_dir = write_datasets(
        tmp_path,
        stock_messages=[
            uppercase_payload(first),
            second,
            third,
            uppercase_payload(fourth),
        ],
    )
    for _ in range(2):
        assert tables.quarantine_replay(spark, data_dir, store.path).count() == 2
        assert collect_sorted_rows(store.stocks().read()) == [
            ("A", at("10:00"), 2.0, 1),
            ("A", at("10:05"), 4.0, 1),
        ]


def test_archive_repair_restores_all_missing_bars(spark, store, awkward_dir):
    restored_count = tables.archive_repair(spark, awkward_dir, store.path).count()
    assert (
        restored_count > 0
        and tables.archive_repair(spark, awkward_dir, store.path).isEmpty()
    )
    stored_count = DataFolder(spark, awkward_dir).stocks_table().count()
    assert (
        KeyedTable.open(spark, store.folder("stocks")).read().count()
        == stored_count + restored_count
    )


def test_refresh_replaces_only_affected_windows(spark, store, awkward_dir):
    expected = {
        row[:4]: row
        for row in collect_sorted_rows(
            run_sql(windows_sql.CURRENCIES_STATS_BACKFILL, awkward_dir)
        )
    }
    expected |= {
        row[:4]: row[:-1]
        for row in collect_sorted_rows(
            run_sql(windows_sql.CURRENCIES_STATS_REFRESH, awkward_dir)
        )
    }
    for _ in range(2):
        windows.currencies_stats_refresh(spark, awkward_dir, store.path)
        assert_same_rows(store.currencies_stats().read(), expected.values())


def test_backfill_overwrites_all_existing_windows(spark, store, awkward_dir, empty_dir):
    assert windows.currencies_stats_backfill(spark, awkward_dir, store.path).count() > 0
    windows.currencies_stats_backfill(spark, empty_dir, store.path)
    assert store.currencies_stats().read().isEmpty()


def test_retention_keeps_message_exactly_at_cutoff(spark, store, tmp_path):
    append_times = ["09:59:59.999999", "10:00", "11:00"]
    messages = [
        stock_message("A", n, at("09:00"), 1.0, appended_at=at(time))
        for n, time in enumerate(append_times)
    ]
    data_dir = write_datasets(tmp_path, stock_messages=messages * 2)
    for _ in range(2):
        report = topics.log_retention(
            spark, data_dir, store.path, as_of=at("10:00", 1).replace(tzinfo=UTC)
        )
        assert collect_sorted_rows(report) == [("stock", "A", 2, 1, 1)]
        assert (
            collect_sorted_rows(store.log("stock_messages", MESSAGES_SCHEMA).read())
            == messages[1:]
        )


def test_subsequent_retention_rewrites_only_days_with_expired_messages(
    spark, store, tmp_path
):
    append_times = [at("09:00"), at("11:00"), at("08:00", 1)]
    messages = [
        stock_message("A", n, at("09:00"), 1.0, appended_at=time)
        for n, time in enumerate(append_times)
    ]
    data_dir = write_datasets(tmp_path, stock_messages=messages)
    log = store.log("stock_messages", MESSAGES_SCHEMA)
    files = []
    for run_time in ("08:00", "10:00"):
        topics.log_retention(
            spark, data_dir, store.path, as_of=at(run_time, 1).replace(tzinfo=UTC)
        )
        files.append(set(log.read().inputFiles()))
    assert (
        collect_stream_rows(log.stream(), store.progress("reader"))
        == collect_sorted_rows(log.read())
        == messages[1:]
    )
    assert len(files[0] & files[1]) == 1 and len(log.obsolete_folders()) == 1


def test_streams_merges_repairs_and_analyses_share_one_store(spark, store, awkward_dir):
    for job in (
        tables.stocks_stream_upsert,
        tables.currencies_stream_upsert,
        windows.currencies_stats_stream,
        tables.currencies_merge,
        tables.clustered_table_write,
    ):
        job(spark, awkward_dir, store.path)
    merged = tables.stocks_merge(spark, awkward_dir, store.path).drop("action")
    assert_same_rows(
        merged, run_sql(tables_sql.STOCKS_MERGE, awkward_dir).drop(["action"])
    )
    bars = merged.union(
        tables.archive_repair(spark, awkward_dir, store.path)
    ).withColumnsRenamed(TABLE_TO_STORED_COLUMNS)
    assert_same_rows(stocks.bollinger_bands(spark, store.path), bollinger_bands(bars))
    quarantined = topics.message_quarantine(spark, awkward_dir, store.path)
    assert_matches_sql(quarantined, topics_sql.MESSAGE_QUARANTINE, awkward_dir)


def test_compaction_reconciles_row_counts_and_is_idempotent(spark, store, awkward_dir):
    for _ in range(2):
        compacted = archive.archive_compaction(
            spark, awkward_dir, store.path
        ).withColumnsRenamed(STORED_TO_TABLE_COLUMNS)
    total_copies = compacted.selectExpr("sum(copies)").first()[0]
    null_time_count = store.log("timeless_ticks", ARCHIVED_TICKS_SCHEMA).read().count()
    assert (
        null_time_count > 0
        and total_copies + null_time_count
        == DataFolder(spark, awkward_dir).read("tick_archive").count()
    )
    assert_same_rows(current_bars(compacted).drop("copies"), compacted.drop("copies"))
