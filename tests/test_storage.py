"""Tests for append logs, keyed tables, the archive and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import SYMBOLS
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    collect_stream_rows,
)
from tickloom.plans import tables
from tickloom.session import scoped_settings
from tickloom.sources import tables as storage
from tickloom.sources.archive import read_archive, write_archive
from tickloom.sources.datasets import DataFolder
from tickloom.sources.store import CURRENCIES_SPEC, STOCKS_SPEC
from tickloom.sources.tables import KeyedTable, TableSpec
from tickloom.sources.workspace import materialize, scratch_scope, get_shared_folder

UNVERSIONED_SPEC = TableSpec(
    "key string, value int", ("key",), present_if="value is distinct from -1"
)
VERSIONED_SPEC = TableSpec("key string, value int, seq bigint", ("key",), ("seq",))


def create_failing_df(spark):
    """Return a DataFrame that raises an error in its last partition, to simulate a partial write."""
    value = F.when(F.col("id") == 7, F.raise_error("planned failure")).otherwise(9)
    return spark.range(8, numPartitions=8).select(
        F.col("id").cast("string").alias("key"), value.alias("value")
    )


def test_latest_upsert_wins_including_nulls_and_deletes(spark, store):
    table = store.table("t", UNVERSIONED_SPEC)
    assert collect_sorted_rows(table.read()) == []
    table.upsert(
        create_df(spark, [("a", 1), ("b", 1), ("c", 1)], UNVERSIONED_SPEC.schema)
    )
    table.upsert(
        create_df(spark, [("b", None), ("c", -1), ("d", 2)], UNVERSIONED_SPEC.schema)
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("d", 2)]


def test_highest_version_wins_regardless_of_write_order_or_compaction(spark, store):
    table = store.table("t", VERSIONED_SPEC)
    table.upsert(
        create_df(
            spark, [("a", 1, 5), ("a", None, 9), ("b", 1, 1)], VERSIONED_SPEC.schema
        )
    )
    table.upsert(create_df(spark, [("a", 2, 7), ("b", 2, 2)], VERSIONED_SPEC.schema))
    pre_compaction_df = table.read()
    KeyedTable.open(spark, table.path).compact()
    table.upsert(create_df(spark, [("a", 3, 8)], VERSIONED_SPEC.schema))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(pre_compaction_df)
        == [("a", None), ("b", 2)]
    )

    obsolete = table.obsolete_folders()
    assert len(obsolete) == 2
    assert not any(
        folder in file for folder in obsolete for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table("t", UNVERSIONED_SPEC)
    table.upsert(create_df(spark, [("0", 1)], UNVERSIONED_SPEC.schema))
    with pytest.raises(Exception, match="planned failure"):
        write(table, create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [("0", 1)]
    write(table, create_df(spark, [("0", 2)], UNVERSIONED_SPEC.schema))
    assert collect_sorted_rows(table.read()) == [("0", 2)]


def test_append_is_skipped_only_if_label_is_already_committed(spark, store):
    log = store.log("log", UNVERSIONED_SPEC.schema)
    with pytest.raises(Exception, match="planned failure"):
        log.append(create_failing_df(spark), "batch-1")
    for value, label in enumerate(["batch-1", "batch-1", "batch-2", None, None]):
        log.append(create_df(spark, [("a", value)], UNVERSIONED_SPEC.schema), label)
    assert [value for _, value in collect_sorted_rows(log.read())] == [0, 2, 3, 4]


def test_auto_compaction_limits_part_count_without_rewriting_other_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(storage, "FOLD_PARTS", 3)
    table = store.table("t", replace(STOCKS_SPEC, present_if="volume > 0"))
    expected = {}
    table.upsert(
        create_df(spark, [("old", at("10:00", -1), 0.0, 1)], STOCKS_SPEC.schema)
    )
    (previous_day_file,) = table.read().inputFiles()
    for batch in range(29):
        expected[batch % 7] = row = (
            f"S{batch % 7}",
            at("10:00"),
            float(batch),
            batch % 4,
        )
        table.upsert(create_df(spark, [row], STOCKS_SPEC.schema))
        assert (
            len({Path(file).parent for file in table.read().inputFiles()}) <= 1 + 2 * 3
        )

    assert_same_rows(
        table.read(table.days()[1:]), [row for row in expected.values() if row[3]]
    )
    assert table.read(table.days()[:1]).inputFiles() == [previous_day_file]
    assert not any(
        folder in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )


def test_auto_compaction_limits_log_part_count(spark, store):
    log = store.log("log", "id bigint")
    for batch in range(100):
        log.append(spark.range(batch, batch + 1, numPartitions=1), f"batch.{batch}")
    assert (
        len({Path(file).parent for file in log.read().inputFiles()})
        < storage.FOLD_PARTS
    )
    assert_same_rows(log.read(), [(batch,) for batch in range(100)])


def test_empty_batch_leaves_no_segments(spark, store):
    table = store.table("t", STOCKS_SPEC)
    assert table.upsert(create_df(spark, [], STOCKS_SPEC.schema), "batch-1").isEmpty()
    assert not list(Path(table.path).glob("segment*"))


def test_streams_read_retained_rows_exactly_once_across_log_rewrites(
    spark, store, monkeypatch
):
    monkeypatch.setattr(storage, "FOLD_PARTS", 2)
    schema = "time timestamp, value int"
    log = store.log("log", schema, time="time")
    rows = [(at("10:00", value // 3), value) for value in range(5)]
    log.append(create_df(spark, rows[:2], schema))
    assert collect_stream_rows(log.stream("early"), store.progress("early")) == rows[:2]

    log.append(create_df(spark, rows[2:4], schema))
    log.remove(lambda df: df.withColumn("old", F.col("value") < 1), "old")
    assert (
        collect_stream_rows(log.stream("late"), store.progress("late"))
        == collect_sorted_rows(log.read())
        == rows[1:4]
    )

    log.append(create_df(spark, rows[4:], schema))
    assert collect_stream_rows(log.stream("early"), store.progress("early")) == rows[2:]
    assert collect_stream_rows(log.stream("late"), store.progress("late")) == rows[4:]


def test_reopening_table_with_different_schema_raises(store):
    store.table("t", UNVERSIONED_SPEC)
    with pytest.raises(ValueError, match="another schema"):
        store.table("t", VERSIONED_SPEC)


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 1)], [(None, 1)]])
def test_load_rejects_duplicate_and_null_keys(spark, store, rows):
    table = store.table("t", UNVERSIONED_SPEC)
    with pytest.raises(ValueError, match="filled and unique"):
        table.load(create_df(spark, rows, UNVERSIONED_SPEC.schema))
    assert not table.is_written()


def test_clustered_write_is_idempotent_and_sorted_by_key(spark, store, awkward_dir):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for _ in range(2):
            tables.clustered_table_write(spark, awkward_dir, store.path)
    data = DataFolder(spark, awkward_dir)
    inputs = [
        ("stocks", STOCKS_SPEC, data.stocks_table()),
        ("currencies", CURRENCIES_SPEC, data.currencies_table()),
    ]
    for name, spec, source in inputs:
        written = store.table(f"clustered/{name}", spec).read()
        assert_same_rows(written, source)
        files = [
            pq.ParquetFile(urlparse(file).path).read(list(spec.keys)).to_pylist()
            for file in written.inputFiles()
        ]
        keys = [
            key
            for file in sorted([tuple(row.values()) for row in file] for file in files)
            for key in file
        ]
        assert len(files) > 1 and keys == sorted(keys)


def test_archive_round_trips_symbols_and_prunes_files_by_symbol(spark, tmp_path):
    schema = "symbol string, value int"
    path = str(tmp_path / "archive")
    ticks = [
        (symbol, index)
        for index, symbol in enumerate([*SYMBOLS, "7", "NULL", "..", "X" * 300])
    ]
    write_archive(create_df(spark, ticks, schema), path)
    assert_same_rows(read_archive(spark, path, schema=schema), ticks)
    for tick in ticks:
        result = read_archive(spark, path, tick[0], schema)
        assert collect_sorted_rows(result) == [tick] and len(result.inputFiles()) == 1
    assert collect_sorted_rows(read_archive(spark, path, "ABSENT", schema)) == []


def test_archive_stays_readable_until_overwrite_commits(spark, tmp_path):
    schema = "symbol string, value int"
    path = str(tmp_path / "archive")
    write_archive(create_df(spark, [("A", 1)], schema), path)
    with pytest.raises(Exception, match="planned failure"):
        write_archive(create_failing_df(spark).withColumnRenamed("key", "symbol"), path)
    assert collect_sorted_rows(read_archive(spark, path, schema=schema)) == [("A", 1)]
    write_archive(
        read_archive(spark, path, schema=schema).withColumn(
            "value", F.col("value") + 1
        ),
        path,
    )
    assert collect_sorted_rows(read_archive(spark, path, schema=schema)) == [("A", 2)]


def test_scratch_tables_use_shared_storage_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not file.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overlapping_scopes_restore_session_config(spark):
    name = "spark.sql.files.maxRecordsPerFile"
    first = scoped_settings(spark, {name: "1"})
    second = scoped_settings(spark, {name: "2"})
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(name) == "2"
    second.__exit__(None, None, None)
    assert spark.conf.get(name, None) is None
