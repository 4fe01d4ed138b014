"""Batch and streaming jobs that compute windowed exchange-rate statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR, QUARTER_HOUR
from tickloom.maintenance.merges import refresh_stats
from tickloom.monitoring.lateness import dropped_quotes
from tickloom.operators import window_stats
from tickloom.operators.messages import quotes
from tickloom.operators.upserts import deduplicate_by_version
from tickloom.operators.window_stats import EVENT_ORDER
from tickloom.plans.context import JobContext
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import ARRIVAL_ORDER
from tickloom.sources.store import CURRENCIES_SPEC
from tickloom.streaming.replay import replay_arrivals
from tickloom.streaming.runner import StreamOptions, await_streams
from tickloom.streaming.writers import (
    WindowConfig,
    start_quarantine_writer,
    start_stats_writer,
    start_table_writer,
)

BATCH_PERIOD = 6 * HOUR


def fx_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min rate, max rate and arrival-order change per pair and 15-minute window, including open windows."""
    return window_stats.window_stats(_read_logged_quotes(spark, data_dir))


def fx_window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max rate per currency pair and 15-minute window in the quote log."""
    return window_stats.aggregate_by_window(
        _read_logged_quotes(spark, data_dir), *window_stats.min_max_rates()
    )


def fx_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate change in event-time order per currency pair and 15-minute window in the quote log."""
    return window_stats.aggregate_by_window(
        _read_logged_quotes(spark, data_dir), window_stats.rate_change(EVENT_ORDER)
    )


def fx_window_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's first and last rate by arrival and event time to show where late quotes distort the change."""
    return window_stats.compare_arrival_and_event_order(
        _read_logged_quotes(spark, data_dir)
    )


def stats_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert statistics for the full log to correct streamed windows for late quotes, and return the table."""
    table = JobContext(
        spark, data_dir, work_dir, "currencies_stats"
    ).store.currencies_stats()
    table.upsert(fx_window_stats(spark, data_dir))
    return table.read()


def currencies_stats_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the statistics table from all stored quotes, and return it."""
    job = JobContext(spark, data_dir, work_dir, "currencies_stats")
    return job.store.currencies_stats().replace(
        window_stats.table_stats(job.data.currencies_table())
    )


def currencies_stats_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored quotes' statistics from the quote log, and return the affected windows."""
    job = JobContext(spark, data_dir, work_dir, "currencies_stats")
    stats_table = job.store.currencies_stats()
    stored_df = job.data.currencies_table()
    if not stats_table.is_written():
        stats_table.upsert(window_stats.table_stats(stored_df))
    updates_df = deduplicate_by_version(
        _read_logged_quotes(spark, data_dir), CURRENCIES_SPEC.keys, ARRIVAL_ORDER
    )
    return refresh_stats(stats_table, stored_df, updates_df.drop(*ARRIVAL_ORDER))


def currencies_stats_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream 15-minute statistics in arrival order, writing each window when the watermark closes it."""
    return _run_stats_stream(
        JobContext(spark, data_dir, work_dir, "currencies_stats"), WindowConfig()
    )


def stream_tumbling_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream 15-minute statistics in event-time order, so a late quote is not mistaken for a window's last quote."""
    return _run_stats_stream(
        JobContext(spark, data_dir, work_dir, "event_stats"),
        WindowConfig(order=EVENT_ORDER),
    )


def fx_sliding_stats_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream statistics in event-time order over one-hour windows that slide every 15 minutes."""
    windowing = WindowConfig(length=HOUR, slide=QUARTER_HOUR, order=EVENT_ORDER)
    return _run_stats_stream(
        JobContext(spark, data_dir, work_dir, "sliding_stats"), windowing
    )


def currencies_stats_late_data(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_period: timedelta = BATCH_PERIOD,
) -> DataFrame:
    """Replay the quote log in one batch per period, so late quotes reach the currencies table but not the statistics."""
    job = JobContext(spark, data_dir, work_dir, "replayed_stats")
    store, options = job.store, StreamOptions()
    stats_table = store.currencies_stats()

    def start_stats_query(
        quotes_df: DataFrame, period_options: StreamOptions
    ) -> StreamingQuery:
        return start_stats_writer(quotes_df, stats_table, job.progress, period_options)

    messages_df = job.data.stream("fx_messages")
    table_query = start_table_writer(
        messages_df,
        "fx",
        store.currencies(),
        store.quarantine("fx"),
        store.progress("currencies"),
        options,
    )
    try:
        replay_arrivals(
            quotes(messages_df),
            store.folder("arrivals"),
            batch_period,
            start_stats_query,
        )
    finally:
        await_streams(table_query)
    return stats_table.read()


def stream_late_data(
    spark: SparkSession, data_dir: str, batch_period: timedelta = BATCH_PERIOD
) -> DataFrame:
    """Return the quotes that the watermark drops from the statistics when the log is replayed in one batch per period."""
    return dropped_quotes(_read_logged_quotes(spark, data_dir), batch_period)


def _read_logged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes(DataFolder(spark, data_dir).read("fx_messages"))


def _run_stats_stream(job: JobContext, windowing: WindowConfig) -> DataFrame:
    messages_df = job.data.stream("fx_messages")
    store = job.store
    options = StreamOptions()
    table = store.currencies_stats(job.name)
    await_streams(
        start_stats_writer(
            quotes(messages_df), table, job.progress, options, windowing
        ),
        start_quarantine_writer(
            messages_df,
            "fx",
            store.quarantine("fx"),
            store.progress("fx_quarantine"),
            options,
        ),
    )
    return table.read()
