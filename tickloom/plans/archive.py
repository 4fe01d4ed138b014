"""Jobs that write, read and reconcile the tick archive, and report bar revision history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import history
from tickloom.analytics.candles import merged_daily_candles
from tickloom.maintenance.compaction import compact_archive
from tickloom.monitoring.stores import archive_disagreements
from tickloom.operators.messages import ticks
from tickloom.plans.context import DEFAULT_SYMBOL, JobContext
from tickloom.sources.archive import ARCHIVED_TICKS_SCHEMA, read_archive, write_archive
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import TABLE_TO_STORED_COLUMNS
from tickloom.sources.tables import TableSpec
from tickloom.streaming.runner import StreamOptions, await_streams
from tickloom.streaming.writers import start_archive_writer

_DAILY_CANDLES = TableSpec(
    "symbol string, trade_date date, open_value float, high_value float, low_value float, close_value float, "
    "volume bigint, bars bigint, live_bars bigint",
    ("symbol", "trade_date"),
)


def stock_archive_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream every stock message into an archive partitioned by symbol, and read the archive back."""
    return _streamed_ticks(spark, data_dir, work_dir, None)


def archive_scan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Bring the streamed archive up to date, then read one symbol from it in batch."""
    return _streamed_ticks(spark, data_dir, work_dir, symbol)


def archive_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the archived ticks partitioned by symbol, and return each partition's tick count and time range."""
    archive = read_archive(spark, _write_partitioned_archive(spark, data_dir, work_dir))
    return archive.groupBy("symbol").agg(
        F.count("*").alias("ticks"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def archive_symbol_read(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Write the archived ticks partitioned by symbol, and read back only the partition for ``symbol``."""
    return read_archive(
        spark, _write_partitioned_archive(spark, data_dir, work_dir), symbol
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a compacted archive with the latest row for each bar, and read it back."""
    job = JobContext(spark, data_dir, work_dir, "archive_compaction")
    path = job.store.folder("compacted_archive")
    missing_time_log = job.store.log("timeless_ticks", ARCHIVED_TICKS_SCHEMA)
    return compact_archive(
        job.data.archived_ticks(), path, missing_time_log
    ).withColumnsRenamed(TABLE_TO_STORED_COLUMNS)


def archive_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that differ between the archive and the stocks table, such as those lost in a writer outage."""
    data = DataFolder(spark, data_dir)
    mismatches = archive_disagreements(
        history.current_bars(data.archived_ticks()), data.stocks_table()
    )
    return mismatches.withColumnsRenamed(TABLE_TO_STORED_COLUMNS)


def lambda_daily_candles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily candles that combine the archive and the live log, and return the table."""
    job = JobContext(spark, data_dir, work_dir, "daily_candles")
    candles = merged_daily_candles(
        job.data.archived_ticks(), ticks(job.data.read("stock_messages"))
    )
    return job.store.table("daily_candles", _DAILY_CANDLES).replace(candles)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar in the stock log, with its validity interval."""
    return history.revision_history(DataFolder(spark, data_dir).read("stock_messages"))


def market_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest point-in-time price per hour, so backtests avoid look-ahead bias from revisions."""
    return history.prices_as_known(DataFolder(spark, data_dir).read("stock_messages"))


def _streamed_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None, symbol: str | None
) -> DataFrame:
    job = JobContext(spark, data_dir, work_dir, "archive")
    path = job.store.folder("archive")
    messages = job.data.stream("stock_messages")
    await_streams(start_archive_writer(messages, path, job.progress, StreamOptions()))
    archive = read_archive(spark, path, symbol)
    return archive.selectExpr(
        "symbol", "archive_seq as msg_offset", "time", "value", "volume"
    )


def _write_partitioned_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> str:
    job = JobContext(spark, data_dir, work_dir, "tick_archive")
    path = job.store.folder("tick_archive")
    write_archive(job.data.archived_ticks(), path)
    return path
