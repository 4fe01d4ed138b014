"""Single-process service that runs the publishers, table writers, archive writer, forwarder and retention cleanup."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.decoding import lossless_wire_time
from tickloom.maintenance.retention import expire, max_time_literal
from tickloom.sources.store import Store
from tickloom.sources.workspace import scratch_scope
from tickloom.streaming.app import MarketApp
from tickloom.streaming.publishers import FxPublisher, IntradayPublisher, Publisher
from tickloom.streaming.runner import (
    StreamOptions,
    start_streams,
    start_foreach_batch,
    await_streams,
)
from tickloom.streaming.writers import (
    AppendSink,
    UpsertSink,
    WindowConfig,
    start_archive_writer,
    start_forwarder,
)

# Takes a consumer name and returns a streaming DataFrame of a feed's subscribed messages.
MessageSource = Callable[[str], DataFrame]

_PUBLISHERS = {"stock": IntradayPublisher, "fx": FxPublisher}


class ForwardingConfig(NamedTuple):
    """Destination topic and sink for forwarding subscribed stock messages."""

    topic: str
    target: AppendSink


class RetentionConfig(NamedTuple):
    """The ``topics`` with their ``retention_ms``, and how often a running service enforces retention."""

    topics: DataFrame
    interval: timedelta


@dataclass(frozen=True)
class MarketService:
    """Configures and runs the streaming service. Every component is optional.

    Attributes:
        store: Holds the topics, tables, archive and checkpoints. Reusing a store resumes from its checkpoints.
        polls: Per feed, a stream of landed poll responses to publish.
        targets: Per feed, a sink to publish to instead of the store's internal log.
        sources: Per feed, the message source for the table writers, archive writer and forwarder.
        sinks, windowing: See :class:`~tickloom.streaming.app.MarketApp`.
        archive: Whether to archive the stock messages.
        expiry: Retention for the store's internal logs, as of the latest poll. Brokers enforce their own retention.
    """

    store: Store
    polls: Mapping[str, DataFrame] = field(default_factory=dict)
    targets: Mapping[str, AppendSink] = field(default_factory=dict)
    sources: Mapping[str, MessageSource] = field(default_factory=dict)
    sinks: Mapping[str, UpsertSink] = field(default_factory=dict)
    windowing: WindowConfig = WindowConfig()
    archive: bool = False
    forwarding: ForwardingConfig | None = None
    expiry: RetentionConfig | None = None
    options: StreamOptions = field(default_factory=StreamOptions)

    def run(self) -> None:
        """Run until a query fails or, with no trigger interval, process the available data end to end and stop."""
        if self.options.interval:
            await_streams(*self.start(), meanwhile=self._expire_when_due())
        else:
            await_streams(*start_streams(self._start_publishers()))
            await_streams(*start_streams(self._start_consumers()))
            self.expire()

    def start(self) -> list[StreamingQuery]:
        """Start all queries to run concurrently, each with its own checkpoint."""
        return start_streams(chain(self._start_publishers(), self._start_consumers()))

    def expire(self) -> None:
        """Delete published messages that are past their retention period. Safe to call while publishing."""
        if self.expiry and self._publishers:
            publishers = self._publishers.values()
            as_of = max_time_literal(
                reduce(DataFrame.union, (pub.latest_polls() for pub in publishers)),
                "polled_at",
            )
            with scratch_scope(self.store.spark):
                for publisher in publishers:
                    expire(publisher.log, self.expiry.topics, as_of)

    @cached_property
    def _publishers(self) -> dict[str, Publisher]:
        return {
            feed: _PUBLISHERS[feed](
                self.store, lossless_wire_time, self.targets.get(feed)
            )
            for feed in self.polls
        }

    def _start_publishers(self) -> Iterator[StreamingQuery]:
        for feed, publisher in self._publishers.items():
            checkpoint = self.store.progress(f"{feed}_publisher")
            yield start_foreach_batch(
                self.polls[feed], publisher.publish, checkpoint, self.options
            )

    def _start_consumers(self) -> Iterator[StreamingQuery]:
        store, options = self.store, self.options
        messages = {
            f"{feed}_messages": source("tables")
            for feed, source in self.sources.items()
        }
        yield from MarketApp(
            store,
            **messages,
            sinks=self.sinks,
            windowing=self.windowing,
            options=options,
        ).start()
        if self.archive:
            stock_messages = self.sources["stock"]("archive")
            yield start_archive_writer(
                stock_messages,
                store.folder("archive"),
                store.progress("archive"),
                options,
            )
        if self.forwarding:
            stock_messages = self.sources["stock"]("forwarder")
            quarantine = store.quarantine("forwarder")
            yield start_forwarder(
                stock_messages,
                *self.forwarding,
                quarantine,
                store.progress("forwarder"),
                options,
            )

    def _expire_when_due(self) -> Callable[[], None]:
        last_run_time = time.monotonic()

        def expire_if_due() -> None:
            nonlocal last_run_time
            if (
                self.expiry
                and time.monotonic() - last_run_time
                >= self.expiry.interval.total_seconds()
            ):
                self.expire()
                last_run_time = time.monotonic()

        return expire_if_due
