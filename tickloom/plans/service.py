"""End-to-end jobs that run the full service against one store, using the settings file format."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.reports import daily_report
from tickloom.maintenance.merges import seed_table, restore_from_archive
from tickloom.monitoring.stores import sink_totals
from tickloom.operators.messages import (
    FEED_FIELDS,
    union_feeds,
    decode,
    pair_topic,
    with_event_time,
)
from tickloom.plans.context import JobContext
from tickloom.session import run_concurrently
from tickloom.sources.archive import read_archive
from tickloom.sources.datasets import DataFolder
from tickloom.streaming.settings import service_from_settings
from tickloom.streaming.writers import FORWARDED_MESSAGES_SCHEMA


def market_service_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream poll responses to topics, tables, the archive and a forwarding topic, and return totals for each sink."""
    job = JobContext(spark, data_dir, work_dir, "market_service")
    sources = dict.fromkeys(FEED_FIELDS, {"published": True})
    _run_service(
        job,
        polls=_poll_source_settings(job),
        sources=sources,
        archive=True,
        forward={"topic": "stocks_copy"},
    )

    store = job.store
    forwarded = (
        store.log("forwarded", FORWARDED_MESSAGES_SCHEMA)
        .read()
        .selectExpr("source_topic as topic", "value as msg_value")
    )
    return sink_totals(
        stock_log=decode(store.published("stock").read(), "stock").select(
            "topic", "time", "value"
        ),
        fx_log=decode(store.published("fx").read(), "fx").select(
            "topic", "time", "exchange_rate"
        ),
        archive=read_archive(spark, store.folder("archive")).select(
            "symbol", "time", "value"
        ),
        forward=decode(forwarded, "stock").select("topic", "time", "value"),
        stocks=store.stocks().read().select("symbol", "time", "value"),
        currencies=store.currencies()
        .read()
        .select(pair_topic(), "time", "exchange_rate"),
    )


def published_topics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish both feeds to topics with retention enabled, and return the retained messages."""
    job = JobContext(spark, data_dir, work_dir, "published_topics")
    _run_service(job, polls=_poll_source_settings(job), expire_minutes=60)
    retained = union_feeds(
        *(
            with_event_time(job.store.published(feed).read(), feed)
            for feed in FEED_FIELDS
        )
    )
    return retained.select(
        "feed", "topic", "msg_offset", "poll_seq", "appended_at", "time"
    )


def live_store_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream both logs into the seeded tables, backfill bars from the archive, and return a daily report per symbol."""
    job = JobContext(spark, data_dir, work_dir, "live_store")
    stocks, _ = run_concurrently(
        spark,
        lambda: seed_table(job.store.stocks(), job.data.stocks_table()),
        lambda: seed_table(job.store.currencies(), job.data.currencies_table()),
    )
    _run_service(
        job,
        sources={
            feed: {"folder": job.data.pattern(f"{feed}_messages")}
            for feed in FEED_FIELDS
        },
    )
    restore_from_archive(stocks, job.data.archived_ticks())
    store_data = DataFolder(spark, job.store.path)
    return daily_report(
        store_data.read("stored_stocks"), store_data.read("stored_currencies"), "EUR"
    )


def _poll_source_settings(job: JobContext) -> dict[str, dict[str, str]]:
    return {
        "stock": {"folder": job.data.pattern("intraday_polls")},
        "fx": {"folder": job.data.pattern("fx_polls")},
    }


def _run_service(job: JobContext, **settings: Any) -> None:
    settings = {
        "store": job.store.path,
        "topics": job.data.pattern("feed_topics"),
        **settings,
    }
    service_from_settings(job.store.spark, settings).run()
