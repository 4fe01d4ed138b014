"""The streaming application: two subscriptions feed the stocks, currencies and currencies_stats tables."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.messages import decode_keyed_messages
from tickloom.operators.topics import consumed_messages
from tickloom.sources.schemas import ARRIVAL_ORDER, PUBLISHED_ORDER
from tickloom.sources.store import Store
from tickloom.streaming.runner import StreamOptions, start_streams, await_streams
from tickloom.streaming.writers import (
    UpsertSink,
    WindowConfig,
    start_stats_writer,
    start_table_writer,
)


@dataclass(frozen=True)
class MarketApp:
    """Configures and runs the streaming application.

    Attributes:
        store: Holds the tables, the quarantine and each writer's checkpoint. Reuse a store to resume a previous run.
        stock_messages: A streaming message log of stock topics, from files or a broker; ``None`` disables stocks.
        fx_messages: The same for currency topics.
        topics: ``topic``, ``subscribed`` and ``start_offset`` of the topics to read; ``None`` reads everything.
        sinks: Sinks that override the store's default tables, keyed by table name.
        windowing: Window settings for ``currencies_stats``. Poll order replaces arrival order if ``poll_seq`` exists.
        options: Whether to run continuously or stop after processing the available messages.
    """

    store: Store
    stock_messages: DataFrame | None = None
    fx_messages: DataFrame | None = None
    topics: DataFrame | None = None
    sinks: Mapping[str, UpsertSink] = field(default_factory=dict)
    windowing: WindowConfig = WindowConfig()
    options: StreamOptions = field(default_factory=StreamOptions)

    def run(self) -> None:
        """Run the writers concurrently until all terminate or one fails."""
        await_streams(*self.start())

    def start(self) -> list[StreamingQuery]:
        """Create the tables and start their writers. Each has its own checkpoint, so none blocks another."""
        return start_streams(self._writers())

    def _writers(self) -> Iterator[StreamingQuery]:
        store = self.store
        if self.stock_messages is not None:
            stocks = self.sinks.get("stocks") or store.stocks()
            yield self._start_table(
                self._subscribe(self.stock_messages), "stock", "stocks", stocks
            )
        if self.fx_messages is not None:
            currencies = self.sinks.get("currencies") or store.currencies()
            stats = self.sinks.get("currencies_stats") or store.currencies_stats()
            messages = self._subscribe(self.fx_messages)
            checkpoint = store.progress("currencies_stats")
            use_poll_order = (
                self.windowing.order == ARRIVAL_ORDER and "poll_seq" in messages.columns
            )
            windowing = (
                replace(self.windowing, order=PUBLISHED_ORDER)
                if use_poll_order
                else self.windowing
            )
            yield start_stats_writer(
                decode_keyed_messages(messages, "fx"),
                stats,
                checkpoint,
                self.options,
                windowing,
            )
            yield self._start_table(messages, "fx", "currencies", currencies)

    def _subscribe(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.topics is None
            else consumed_messages(messages, self.topics)
        )

    def _start_table(
        self, messages: DataFrame, feed: str, name: str, sink: UpsertSink
    ) -> StreamingQuery:
        store = self.store
        return start_table_writer(
            messages,
            feed,
            sink,
            store.quarantine(feed),
            store.progress(name),
            self.options,
        )
