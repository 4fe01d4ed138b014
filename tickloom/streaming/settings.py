"""Setting the service up from a settings file; see ``examples/market_app.toml``."""

from collections.abc import Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.topics import (
    consumed_messages,
    start_offsets,
    subscription_filter,
)
from tickloom.sources.connectors import (
    ConnectorLog,
    ConnectorTable,
    ConnectorTopics,
    connector_messages,
    build_kafka_subscription_options,
)
from tickloom.sources.files import read_file_stream
from tickloom.sources.schemas import (
    FEED_TOPICS_SCHEMA,
    FX_POLLS_SCHEMA,
    INTRADAY_POLLS_SCHEMA,
    MESSAGES_SCHEMA,
)
from tickloom.sources.store import (
    CURRENCIES_STATS_SPEC,
    LIVE_CURRENCIES_SPEC,
    LIVE_STOCKS_SPEC,
    Store,
)
from tickloom.sources.tables import create_empty_df
from tickloom.streaming.runner import StreamOptions
from tickloom.streaming.service import (
    RetentionConfig,
    ForwardingConfig,
    MarketService,
    MessageSource,
)
from tickloom.streaming.writers import FORWARDED_MESSAGES_SCHEMA, WindowConfig

_SECTIONS = ("polls", "publish", "sources", "sinks", "window_minutes", "forward")
_POLL_SCHEMAS = {"stock": INTRADAY_POLLS_SCHEMA, "fx": FX_POLLS_SCHEMA}
_SINK_SPECS = {
    "stocks": LIVE_STOCKS_SPEC,
    "currencies": LIVE_CURRENCIES_SPEC,
    "currencies_stats": CURRENCIES_STATS_SPEC,
}


def service_from_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> MarketService:
    """Build the service from parsed settings. Unknown keys raise ``ValueError``."""

    def get_section(name: str, *allowed_keys: str) -> Mapping[str, Any]:
        return _validate_keys(settings.get(name, {}), *allowed_keys)

    _validate_keys(
        settings,
        "store",
        "topics",
        "interval_seconds",
        "expire_minutes",
        "archive",
        *_SECTIONS,
    )
    polls, publish, sources = (
        get_section(name, *_POLL_SCHEMAS) for name in ("polls", "publish", "sources")
    )
    sinks = get_section("sinks", *_SINK_SPECS)
    window_minutes = get_section("window_minutes", "length", "slide", "delay")
    forward = get_section("forward", "topic", "format", "options")
    if (forward or settings.get("archive")) and "stock" not in sources:
        raise ValueError("Archiving and forwarding need sources.stock.")

    store = Store(spark, settings["store"])
    topics = (
        spark.read.schema(FEED_TOPICS_SCHEMA).parquet(settings["topics"])
        if "topics" in settings
        else None
    )
    retention_df = (
        create_empty_df(spark, FEED_TOPICS_SCHEMA) if topics is None else topics
    )
    expire_minutes = settings.get("expire_minutes")
    interval_seconds = settings.get("interval_seconds")
    return MarketService(
        store,
        polls={
            feed: _read_folder_stream(spark, source, _POLL_SCHEMAS[feed])
            for feed, source in polls.items()
        },
        targets={
            feed: ConnectorTopics(*_parse_connector_config(config))
            for feed, config in publish.items()
        },
        sources={
            feed: _build_message_source(store, feed, source, topics)
            for feed, source in sources.items()
        },
        sinks={
            name: ConnectorTable(*_parse_connector_config(config), _SINK_SPECS[name])
            for name, config in sinks.items()
        },
        windowing=WindowConfig(
            **{name: timedelta(minutes=value) for name, value in window_minutes.items()}
        ),
        archive=settings.get("archive", False),
        forwarding=_build_forwarding_config(store, **forward) if forward else None,
        expiry=(
            None
            if expire_minutes is None
            else RetentionConfig(retention_df, timedelta(minutes=expire_minutes))
        ),
        options=StreamOptions(
            None if interval_seconds is None else timedelta(seconds=interval_seconds)
        ),
    )


def _build_message_source(
    store: Store, feed: str, source: Mapping[str, Any], topics: DataFrame | None
) -> MessageSource:
    """Build a feed's message source, pushing down a filter on the feed's subscribed topics."""
    spark, source = store.spark, dict(source)
    use_published_log = source.pop("published", False)
    # Configured start offsets refer to an external log; the store's internal log assigns its own offsets.
    use_start_offsets = source.pop("start_offsets", not use_published_log)
    if topics is not None:
        topics = topics.filter(F.col("feed") == feed)
        topics = (
            topics
            if use_start_offsets
            else topics.withColumn("start_offset", F.lit(None).cast("bigint"))
        )
    offsets = None if topics is None else start_offsets(topics)
    is_subscribed = None if offsets is None else subscription_filter(offsets)

    def open_stream(consumer_name: str) -> DataFrame:
        if use_published_log:
            messages = store.published(feed).stream(consumer_name)
        elif "folder" in source:
            messages = _read_folder_stream(spark, source, MESSAGES_SCHEMA)
        else:
            data_source, options = _parse_connector_config(source)
            if data_source == "kafka" and offsets is not None:
                return connector_messages(
                    spark,
                    data_source,
                    {**build_kafka_subscription_options(offsets), **options},
                )
            messages = connector_messages(spark, data_source, options)
        return (
            messages
            if offsets is None
            else consumed_messages(messages.filter(is_subscribed), topics)
        )

    return open_stream


def _build_forwarding_config(
    store: Store, topic: str, **config: Any
) -> ForwardingConfig:
    return ForwardingConfig(
        topic,
        (
            ConnectorLog(*_parse_connector_config(config))
            if config
            else store.log("forwarded", FORWARDED_MESSAGES_SCHEMA)
        ),
    )


def _read_folder_stream(
    spark: SparkSession, source: Mapping[str, Any], schema: str
) -> DataFrame:
    return read_file_stream(
        spark,
        source["folder"],
        schema,
        _validate_keys(source, "folder", "options").get("options"),
    )


def _parse_connector_config(
    section: Mapping[str, Any],
) -> tuple[str, Mapping[str, str]]:
    """Return the data source format and options. A ``kafka`` table is shorthand for that format and its options."""
    if "kafka" in _validate_keys(section, "format", "options", "kafka"):
        return "kafka", section["kafka"]
    return section["format"], section.get("options", {})


def _validate_keys(section: Mapping[str, Any], *allowed_keys: str) -> Mapping[str, Any]:
    if unknown_keys := section.keys() - set(allowed_keys):
        raise ValueError(
            f"Unknown settings {sorted(unknown_keys)}; expected some of {list(allowed_keys)}."
        )
    return section
