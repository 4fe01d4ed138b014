"""Test the CLI, settings files, connectors and serialization of code sent to executors."""

import re
import subprocess
import sys
import tomllib
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests.support import (
    at,
    create_df,
    fx_message,
    fx_poll,
    intraday_poll,
    collect_sorted_rows,
    stock_message,
    write_datasets,
)
from tickloom import cli
from tickloom.functions.recurrences import decayed_sums
from tickloom.plans import catalog
from tickloom.sources.connectors import ConnectorLog, from_kafka
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import MESSAGES_SCHEMA
from tickloom.streaming import settings
from tickloom.streaming.runner import StreamOptions, await_streams
from tickloom.streaming.writers import start_forwarder

ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert set(catalog.JOBS) <= set(capsys.readouterr().out.split())


def test_documentation_lists_all_jobs():
    documented_jobs = re.findall(
        r"^\| `(\w+)` ", (ROOT / "docs" / "jobs.md").read_text(), re.MULTILINE
    )
    assert documented_jobs == list(catalog.JOBS)


def test_pickled_task_functions_run_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(lambda: decayed_sums([1, 1], 0.5).tolist())
    script = "import pickle, sys; sys.modules['tickloom'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
        )
        == b"[1.0, 1.5]\n"
    )


def test_run_forwards_options_and_writes_output(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path,
        tick_archive=[(1, "A", at("10:00"), 1.0, 1), (2, "B", None, None, None)],
    )
    cli.main(
        [
            "run",
            "archive_symbol_read",
            data_dir,
            "--symbol",
            "B",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, "B", None, None, None)
    ]


def test_archive_reads_single_symbol_from_streamed_archive(spark, store, tmp_path):
    data_dir = write_datasets(
        tmp_path,
        stock_messages=[stock_message(topic, 3, at("10:00"), 1.0) for topic in "Aa"],
    )
    cli.main(["run", "stock_archive_stream", data_dir, "--work-dir", store.path])
    cli.main(
        ["archive", store.folder("archive"), "a", "--output", str(tmp_path / "out")]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (3, "a", at("10:00"), 1.0, 1)
    ]


def test_run_rejects_unsupported_job_option(empty_dir):
    with pytest.raises(SystemExit, match="does not take --symbol"):
        cli.main(["run", "daily_returns", empty_dir, "--symbol", "B"])


def test_stream_applies_settings_and_compact_lists_replaced_paths(
    spark, store, tmp_path, capsys
):
    (tmp_path / "app.toml").write_text(f"""
        store = "{store.path}"
        window_minutes = {{ length = 5, delay = 0 }}
        sources.stock.folder = "{tmp_path}/stock_messages.parquet"
        sources.fx.folder = "{tmp_path}/fx_messages.parquet"
        sinks.stocks = {{ format = "parquet", options = {{ path = "{tmp_path}/outside" }} }}
    """)
    write_datasets(
        tmp_path,
        stock_messages=[
            stock_message("A", offset, at("10:00"), offset) for offset in (2, 1)
        ],
    )
    for offset, time_of_day in enumerate(["10:00", "10:05"]):
        write_datasets(tmp_path, fx_messages=[fx_message(offset, at(time_of_day), 2.0)])
        cli.main(["stream", str(tmp_path / "app.toml")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "outside"))) == [
        ("A", at("10:00"), 2.0, 1)
    ]
    assert collect_sorted_rows(store.currencies_stats().read()) == [
        ("USD", "EUR", at("10:00"), at("10:05"), 2.0, 2.0, 0.0)
    ]

    cli.main(["compact", store.folder("currencies")])
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert store.currencies().read().count() == 2


def test_example_settings_are_valid_and_configure_kafka_subscription(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        settings, "connector_messages", lambda spark, data_source, options: options
    )
    fx_topics = [
        ("X", "fx", True, 7, None),
        ("Y", "fx", True, None, None),
        ("Z", "fx", False, 1, None),
    ]
    data_dir = write_datasets(
        tmp_path, feed_topics=[*fx_topics, ("A", "stock", True, 1, None)]
    )
    example = (
        (ROOT / "examples" / "market_app.toml")
        .read_text()
        .replace("hdfs:///market/store", store.path)
    )
    service = settings.service_from_settings(
        spark, tomllib.loads(example.replace("hdfs:///market/data", data_dir))
    )
    assert (
        service.polls["fx"].isStreaming
        and service.sources["stock"]("tables").isStreaming
    )
    assert service.sources["fx"]("tables") == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "X,Y",
        "startingOffsets": '{"X": {"0": 7}, "Y": {"0": -2}}',
    }


def test_settings_file_routes_polls_through_connector_to_all_sinks(
    spark, store, tmp_path
):
    connector_config = (
        f'{{ format = "parquet", options = {{ path = "{tmp_path}/topics" }} }}'
    )
    (tmp_path / "app.toml").write_text(f"""
        store = "{store.path}"
        archive = true
        polls.stock.folder = "{tmp_path}/intraday_polls.parquet"
        publish.stock = {connector_config}
        sources.stock = {connector_config}
        forward = {{ topic = "copy", format = "parquet", options = {{ path = "{tmp_path}/copy" }} }}
    """)
    for poll in (
        intraday_poll(20, "B", {"10:00": 2}),
        intraday_poll(10, "A", {"10:00": 1}),
    ):
        write_datasets(tmp_path, intraday_polls=[poll])
        cli.main(["stream", str(tmp_path / "app.toml")])
    output_folder = DataFolder(spark, store.path)
    assert collect_sorted_rows(output_folder.read("stored_stocks")) == [
        ("A", at("10:00"), 2.0, None)
    ]
    assert collect_sorted_rows(
        output_folder.read("tick_archive").select("archive_seq", "bar_value")
    ) == [(0, 2.0), (1, 1.0)]
    forwarded_df = spark.read.parquet(f"{tmp_path}/copy").select(
        "topic", "source_offset"
    )
    assert collect_sorted_rows(forwarded_df) == [("copy", 0), ("copy", 1)]


def test_running_service_keeps_publishing_and_consuming_after_expiry(
    spark, store, tmp_path
):
    polls = {"fx": {"folder": f"{write_datasets(tmp_path)}/fx_polls.parquet"}}
    config = {
        "polls": polls,
        "sources": {"fx": {"published": True}},
        "interval_seconds": 0.2,
        "expire_minutes": 60,
    }
    service = settings.service_from_settings(spark, {"store": store.path, **config})
    queries = service.start()
    try:
        for poll_seq, polled_at in enumerate(
            [at("09:00"), at("11:00"), at("10:00", 1)]
        ):
            write_datasets(
                tmp_path,
                fx_polls=[fx_poll(poll_seq, polled_at, 1.5, polled_at=polled_at)],
            )
            for query in queries:
                query.processAllAvailable()
            service.expire()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(
        store.published("fx").read().select("poll_seq", "msg_offset")
    ) == [(1, 1), (2, 2)]
    assert store.currencies().read().count() == 3


def test_unknown_setting_raises_error(spark):
    with pytest.raises(ValueError, match="stocks"):
        settings.service_from_settings(
            spark, {"store": "unused", "sources": {"stocks": {}}}
        )


def test_forwards_messages_through_connector(spark, store, tmp_path):
    # The non-UTF-8 key is synthetic test data.
    messages = [
        ("A", 0, 1, at("12:00"), b"key", b"{"),
        ("A", 0, 2, at("12:00"), b"\xff", b"{}"),
    ]
    source_df = DataFolder(
        spark, write_datasets(tmp_path, stock_messages=messages)
    ).stream("stock_messages")
    sink = ConnectorLog("parquet", {"path": str(tmp_path / "outside")})
    quarantine = store.quarantine("stock")
    await_streams(
        start_forwarder(
            source_df,
            "copy",
            sink,
            quarantine,
            store.progress("forwarder"),
            StreamOptions(),
        )
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "outside"))) == [
        ("copy", "A", 1, "key", "{")
    ]
    assert collect_sorted_rows(quarantine.read()) == [
        (*messages[1], "not_utf8", "msg_key")
    ]


def test_from_kafka_converts_records_to_message_schema(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint,
                timestamp timestamp, timestampType int"""
    messages_df = from_kafka(
        create_df(spark, [(None, b"{}", "A", 0, 7, at("10:00"), 0)], schema)
    )
    assert messages_df.dtypes == create_df(spark, [], MESSAGES_SCHEMA).dtypes
    assert collect_sorted_rows(messages_df) == [("A", 0, 7, at("10:00"), None, b"{}")]
