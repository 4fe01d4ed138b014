"""Health reports for the provider, topics and stored bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.monitoring import lateness, logs, polls, stores
from tickloom.operators.messages import union_feeds, quotes
from tickloom.sources.datasets import DataFolder

_LOGS = ("stock_messages", "fx_messages")


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled and failed provider calls per credential slot and hour."""
    return polls.hourly_health(_poll_outcomes(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls per instrument, with their recovery times."""
    return polls.outages(_poll_outcomes(spark, data_dir))


def topic_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, missing offsets and subscription status per topic."""
    data = DataFolder(spark, data_dir)
    return logs.topic_audit(
        union_feeds(*map(data.read, _LOGS)), data.read("feed_topics")
    )


def start_offset_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages skipped by starting at the latest offsets, and the event times that are never resent."""
    data = DataFolder(spark, data_dir)
    return logs.start_offset_loss(*map(data.read, _LOGS), data.read("feed_topics"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the JSON keys and types that producers send against the declared schemas."""
    return logs.schema_drift(*map(DataFolder(spark, data_dir).read, _LOGS))


def fx_misrouted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quotes published to another pair's topic, or whose currency codes are padded or in the wrong case."""
    return logs.misrouted_quotes(
        quotes(DataFolder(spark, data_dir).read("fx_messages"))
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bar counts in the stock log by topic, day and overall, to measure resend overhead."""
    return logs.distinct_bar_estimates(
        DataFolder(spark, data_dir).read("stock_messages")
    )


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from a quote's event time to its arrival, per topic and overall."""
    return lateness.delay_quantiles(DataFolder(spark, data_dir).read("fx_messages"))


def fx_watermark_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case number of quotes dropped per pair for each candidate watermark delay."""
    return lateness.watermark_losses(
        quotes(DataFolder(spark, data_dir).read("fx_messages"))
    )


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stocks table that affect many symbols at once, as opposed to single-symbol trading halts."""
    return stores.coverage_dips(DataFolder(spark, data_dir).stocks_table())


def _poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return polls.poll_outcomes(data.read("intraday_polls"), data.read("fx_polls"))
