"""Ingestion jobs that turn raw provider responses into topic messages, as individual stages and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.decoding import (
    format_utc_timestamp,
    lossless_wire_time,
    parse_timestamp,
    wire_time,
)
from tickloom.monitoring.polls import union_polls, poll_outcomes, reject_reasons
from tickloom.operators import payloads
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import (
    FX_FIELDS,
    STOCK_FIELDS,
    with_published_fields,
    encode,
)
from tickloom.plans.context import JobContext
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import PAIR_COLUMNS
from tickloom.sources.store import REJECTS_SCHEMA
from tickloom.sources.workspace import materialize
from tickloom.streaming.app import MarketApp
from tickloom.streaming.publishers import (
    FxPublisher,
    IntradayPublisher,
    SnapshotChangeFilter,
)


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw responses from both feeds, with their payload size and top-level JSON keys."""
    data = DataFolder(spark, data_dir)
    json_keys = F.array_join(
        F.sort_array(payloads.top_level_keys(F.col("payload"))), ","
    )
    responses = union_polls(data.read("intraday_polls"), data.read("fx_polls"))
    size = F.octet_length("payload").alias("payload_bytes")
    return responses.select(
        "feed",
        "poll_seq",
        "instrument",
        "polled_at",
        size,
        json_keys.alias("json_keys"),
    ).distinct()


def intraday_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday responses that contain a refresh marker and a time series of bars."""
    return (
        _valid_snapshots(spark, data_dir)
        .select("poll_seq", "symbol", "polled_at", "marker", "zone")
        .distinct()
    )


def fx_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FX responses that contain a quote, with the requested currency pair."""
    return (
        _valid_quotes(spark, data_dir)
        .select("poll_seq", *PAIR_COLUMNS, "polled_at")
        .distinct()
    )


def snapshot_change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid snapshot with its symbol's previous refresh marker and a change flag."""
    flagged = payloads.detect_snapshot_changes(
        _valid_snapshots(spark, data_dir)
        .select("symbol", "poll_seq", "marker")
        .distinct()
    )
    return flagged.select("poll_seq", "symbol", "marker", "previous_marker", "changed")


def intraday_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid snapshots into one row per bar, with its close and volume."""
    return _snapshot_bars(spark, data_dir).select(
        "poll_seq", "symbol", "time", "value", "volume"
    )


def bars_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the bars in each snapshot chronologically, regardless of their order in the payload."""
    return _snapshot_bars(spark, data_dir).select(
        "poll_seq", "symbol", "position", "bar_key"
    )


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's raw and parsed close and volume, to show which strings fail to parse."""
    bars = _snapshot_bars(spark, data_dir)
    return bars.select(
        "poll_seq", "position", "value_text", "value", "volume_text", "volume"
    )


def fx_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the currency codes, exchange rate and refresh time from each valid FX response."""
    quotes = _valid_quotes(spark, data_dir).select("poll_seq", "quote.*")
    return quotes.select(
        "poll_seq", *PAIR_COLUMNS, "exchange_rate", "refreshed"
    ).distinct()


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's timestamp in raw form, in the published wire format and as parsed by a consumer."""
    raw_times = (
        _valid_quotes(spark, data_dir).select("poll_seq", "quote.refreshed").distinct()
    )
    published = raw_times.withColumn("time_text", wire_time(F.col("refreshed")))
    return published.withColumn("time", parse_timestamp(F.col("time_text")))


def intraday_ohlcv_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest polled version of each OHLCV bar, with a UTC timestamp and a validity flag.

    Includes the open, high and low, which published messages omit.
    """
    return payloads.latest_ohlcv_bars(
        DataFolder(spark, data_dir).read("intraday_polls")
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write responses that yield no message to the rejects log, with their payloads, and return the reject reasons."""
    ctx = JobContext(spark, data_dir, work_dir, "payload_rejects")
    outcomes = poll_outcomes(ctx.data.read("intraday_polls"), ctx.data.read("fx_polls"))
    responses = union_polls(ctx.data.read("intraday_polls"), ctx.data.read("fx_polls"))
    rejects = lookup_join(
        responses,
        reject_reasons(materialize(outcomes)),
        ["feed", "poll_seq"],
        fine_keys=True,
    )
    rejects_log = ctx.store.log(
        "rejects/all", f"feed string, {REJECTS_SCHEMA}", ("feed", "poll_seq")
    )
    return rejects_log.replace(rejects.dropDuplicates(["feed", "poll_seq"])).drop(
        "payload"
    )


def snapshot_change_gate_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the intraday responses and log those whose refresh marker changed."""
    ctx = JobContext(spark, data_dir, work_dir, "snapshot_gate")
    change_filter = SnapshotChangeFilter(ctx.store)
    ctx.drain("intraday_polls", change_filter.write_passing)
    return change_filter.passed.read()


def intraday_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish bars from changed snapshots to a log with one topic per symbol, and read the messages back."""
    ctx = JobContext(spark, data_dir, work_dir, "stock_publisher")
    publisher = IntradayPublisher(ctx.store)
    ctx.drain("intraday_polls", publisher.publish)
    published = with_published_fields(publisher.log.read(), STOCK_FIELDS)
    return published.select(
        "topic", "poll_seq", "position", "time_text", "value", "volume", "message"
    )


def fx_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every quote to a log with one topic per currency pair, and read the messages back."""
    ctx = JobContext(spark, data_dir, work_dir, "fx_publisher")
    publisher = FxPublisher(ctx.store)
    ctx.drain("fx_polls", publisher.publish)
    published = with_published_fields(publisher.log.read(), FX_FIELDS)
    return published.select(
        "topic", "poll_seq", *PAIR_COLUMNS, "exchange_rate", "time_text", "message"
    )


def stock_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored bars as ``topic`` and ``value`` records for backfilling topics through Spark's Kafka sink."""
    message = encode(
        STOCK_FIELDS,
        time=format_utc_timestamp(F.col("time")),
        value=F.col("value"),
        volume=F.col("volume"),
    )
    return (
        DataFolder(spark, data_dir)
        .stocks_table()
        .select(F.col("symbol").alias("topic"), message.alias("value"))
    )


def polls_to_stocks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest intraday responses into the stocks table via the topic log, and return the table."""
    ctx = JobContext(spark, data_dir, work_dir, "stock_publisher")
    publisher = IntradayPublisher(ctx.store, lossless_wire_time)
    ctx.drain("intraday_polls", publisher.publish)
    MarketApp(ctx.store, stock_messages=publisher.log.stream("tables")).run()
    return ctx.store.stocks().read()


def polls_to_currency_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest FX responses into both currency tables via the topic log, and return the statistics table."""
    ctx = JobContext(spark, data_dir, work_dir, "fx_publisher")
    publisher = FxPublisher(ctx.store, lossless_wire_time)
    ctx.drain("fx_polls", publisher.publish)
    MarketApp(ctx.store, fx_messages=publisher.log.stream("tables")).run()
    return ctx.store.currencies_stats().read()


def _valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = DataFolder(spark, data_dir).read("intraday_polls")
    return payloads.validate_intraday(polls).filter("reason is null")


def _valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.validate_fx(DataFolder(spark, data_dir).read("fx_polls")).filter(
        "reason is null"
    )


def _snapshot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = (
        DataFolder(spark, data_dir)
        .read("intraday_polls")
        .select("poll_seq", "symbol", "payload")
        .distinct()
    )
    return payloads.explode_bars(
        payloads.parse_snapshots(polls).filter("reason is null")
    )
