"""The market data store: the feed's three keyed tables and their associated logs and streaming checkpoints."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tickloom.sources.schemas import MESSAGES_SCHEMA, PAIR_COLUMNS, PUBLISHED_ORDER
from tickloom.sources.tables import AppendLog, KeyedTable, TableSpec
from tickloom.sources.workspace import generate_folder_path

STOCKS_SPEC = TableSpec(
    "symbol string, time timestamp, value float, volume int",
    ("symbol", "time"),
    time="time",
)
CURRENCIES_SPEC = TableSpec(
    "from_currency string, to_currency string, time timestamp, exchange_rate float",
    (*PAIR_COLUMNS, "time"),
    time="time",
)
CURRENCIES_STATS_SPEC = TableSpec(
    "from_currency string, to_currency string, start_time timestamp, end_time timestamp, "
    "min_exchange_rate float, max_exchange_rate float, change float",
    (*PAIR_COLUMNS, "start_time", "end_time"),
    time="start_time",
)

REJECTS_SCHEMA = "poll_seq bigint, instrument string, polled_at timestamp, reason string, payload string"

LOG_ORDER = ("topic", "msg_offset")

_VERSION_TYPES = {
    "poll_seq": "bigint",
    "appended_at": "timestamp",
    "topic": "string",
    "msg_offset": "bigint",
}


def _with_version_columns(
    spec: TableSpec, version_columns: tuple[str, ...]
) -> TableSpec:
    version_schema = ", ".join(
        f"{name} {_VERSION_TYPES[name]}" for name in version_columns
    )
    return replace(
        spec, schema=f"{spec.schema}, {version_schema}", version=version_columns
    )


# Version columns identify each row's source message, so batches can be applied in any order.
LIVE_STOCKS_SPEC = _with_version_columns(STOCKS_SPEC, ("poll_seq", "msg_offset"))
LIVE_CURRENCIES_SPEC = _with_version_columns(CURRENCIES_SPEC, PUBLISHED_ORDER)


class Store:
    """A folder with one subfolder per table or log. Streaming checkpoints are stored separately from the data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, path: str | None, purpose: str) -> "Store":
        """Open the store at ``path``, or a new store on the session's shared storage if no path is given."""
        return cls(spark, path or generate_folder_path(spark, purpose))

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.folder(f"progress/{stream_name}")

    def table(self, name: str, spec: TableSpec) -> KeyedTable:
        """Open a keyed table, creating it if it does not exist."""
        table = KeyedTable(self.spark, self.folder(name), spec)
        table.create()
        return table

    def log(
        self,
        name: str,
        schema: str,
        order_columns: tuple[str, ...] = (),
        time: str | None = None,
    ) -> AppendLog:
        return AppendLog(self.spark, self.folder(name), schema, order_columns, time)

    def published(self, feed: str) -> AppendLog:
        """Return a feed's published message log. Each message includes its ``poll_seq`` and position within the poll."""
        return self.log(
            f"{feed}_log",
            f"{MESSAGES_SCHEMA}, poll_seq bigint, position int",
            LOG_ORDER,
            "appended_at",
        )

    def stocks(self, name: str = "stocks") -> KeyedTable:
        """Open the stocks table. Upserts keep the latest poll, or the highest offset if ``poll_seq`` is missing."""
        return self.table(name, LIVE_STOCKS_SPEC)

    def currencies(self, name: str = "currencies") -> KeyedTable:
        """Open the currencies table. Upserts keep the latest poll, or the latest arrival if ``poll_seq`` is missing."""
        return self.table(name, LIVE_CURRENCIES_SPEC)

    def currencies_stats(self, name: str = "currencies_stats") -> KeyedTable:
        """Open the window statistics table, which uses last-write-wins upserts."""
        return self.table(name, CURRENCIES_STATS_SPEC)

    def quarantine(self, feed: str) -> AppendLog:
        """Return the log of a feed's invalid messages. All log columns are retained so any consumer can replay them."""
        return self.log(
            f"quarantine/{feed}",
            f"{MESSAGES_SCHEMA}, reason string, bad_fields string",
            LOG_ORDER,
            "appended_at",
        )

    def rejects(self, feed: str) -> AppendLog:
        """Return the log of a feed's rejected (unpublished) provider responses, including their payloads."""
        return self.log(f"rejects/{feed}", REJECTS_SCHEMA, ("poll_seq",), "polled_at")
