"""Jobs that load, upsert and merge data into the keyed stocks and currencies tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.maintenance.merges import (
    seed_table,
    merge_messages,
    replay_quarantine,
    restore_from_archive,
)
from tickloom.monitoring.stores import key_ranges, table_inventory
from tickloom.plans.context import JobContext
from tickloom.session import run_concurrently
from tickloom.sources.store import CURRENCIES_SPEC, STOCKS_SPEC
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.app import MarketApp
from tickloom.streaming.runner import StreamOptions, await_streams
from tickloom.streaming.writers import start_table_writer, upsert_messages


def market_stream_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full application on the subscribed topics, and return per-instrument statistics for its three tables."""
    job = JobContext(spark, data_dir, work_dir, "market_app")
    return _run_market_app(job, job.data.read("feed_topics"))


def stream_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the application's three writers on all topics from the earliest offsets, and report each table's size."""
    return (
        _run_market_app(JobContext(spark, data_dir, work_dir, "market_app"), None)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("instruments"),
            F.sum("row_count").alias("row_count"),
            F.max("last_time").alias("last_time"),
        )
    )


def stocks_stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the stock stream into the stocks table, keeping each bar's highest offset, and return the table."""
    job = JobContext(spark, data_dir, work_dir, "stocks")
    return _stream_to_table(job, "stock", job.store.stocks())


def currencies_stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the quote stream into the currencies table, keeping each quote's latest arrival, and return the table."""
    job = JobContext(spark, data_dir, work_dir, "currencies")
    return _stream_to_table(job, "fx", job.store.currencies())


def stocks_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the streamed stocks table from a stored log in one batch, preserving bars with a higher offset."""
    job = JobContext(spark, data_dir, work_dir, "stocks")
    return _backfill(job, "stock", job.store.stocks())


def currencies_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the streamed currencies table from a stored log in one batch, preserving quotes that arrived later."""
    job = JobContext(spark, data_dir, work_dir, "currencies")
    return _backfill(job, "fx", job.store.currencies())


def quarantine_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the streamed stocks table, replay recoverable quarantined messages, and return the recovered rows."""
    job = JobContext(spark, data_dir, work_dir, "stocks")
    table = job.store.stocks()
    _stream_to_table(job, "stock", table)
    return replay_quarantine(table, job.store.quarantine("stock"), "stock")


def stocks_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the stock log into a copy of the stored bars, and return the table with each row's merge action."""
    job = JobContext(spark, data_dir, work_dir, "stocks_merge")
    table = seed_table(job.store.stocks(), job.data.stocks_table())
    messages = job.data.read("stock_messages")
    return merge_messages(
        table, messages, "stock", job.store.quarantine("stock"), whole_table=True
    ).drop("old")


def currencies_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the quote log into a copy of the stored quotes, and return the inserted and updated rows."""
    job = JobContext(spark, data_dir, work_dir, "currencies_merge")
    table = seed_table(job.store.currencies(), job.data.currencies_table())
    messages = job.data.read("fx_messages")
    changes = merge_messages(table, messages, "fx", job.store.quarantine("fx")).filter(
        "action != 'unchanged'"
    )
    return changes.selectExpr(
        *CURRENCIES_SPEC.keys,
        "action",
        "old.exchange_rate as old_rate",
        "exchange_rate",
    )


def archive_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill gaps in a copy of the stored bars from the archive, and return the restored bars."""
    job = JobContext(spark, data_dir, work_dir, "archive_repair")
    return restore_from_archive(
        seed_table(job.store.stocks(), job.data.stocks_table()),
        job.data.archived_ticks(),
    )


def clustered_table_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the stored bars and quotes sorted by key for fast range scans, and report each group's key range.

    The copies are written to the store's ``clustered`` directory, so overwriting them never discards streaming writes.
    """
    job = JobContext(spark, data_dir, work_dir, "clustered_tables")
    stocks, currencies = run_concurrently(
        spark,
        lambda: job.store.table("clustered/stocks", STOCKS_SPEC).load(
            job.data.stocks_table()
        ),
        lambda: job.store.table("clustered/currencies", CURRENCIES_SPEC).load(
            job.data.currencies_table()
        ),
    )
    return key_ranges(stocks, currencies)


def _run_market_app(job: JobContext, topics: DataFrame | None) -> DataFrame:
    log_names = ("stock_messages", "fx_messages")
    store = job.store
    MarketApp(store, *map(job.data.stream, log_names), topics).run()
    return table_inventory(
        store.stocks().read(),
        store.currencies().read(),
        store.currencies_stats().read(),
    )


def _stream_to_table(job: JobContext, feed: str, table: KeyedTable) -> DataFrame:
    log_name = f"{feed}_messages"
    quarantine = job.store.quarantine(feed)
    messages = job.data.stream(log_name)
    await_streams(
        start_table_writer(
            messages, feed, table, quarantine, job.progress, StreamOptions()
        )
    )
    return table.read()


def _backfill(job: JobContext, feed: str, table: KeyedTable) -> DataFrame:
    upsert_messages(
        feed, table, job.store.quarantine(feed), job.data.read(f"{feed}_messages")
    )
    return table.read()
