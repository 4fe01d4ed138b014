"""Explicit schemas and key columns. This library never infers a schema from data."""

PAIR_COLUMNS = ("from_currency", "to_currency")

# The currency of all stock prices.
PRICE_CURRENCY = "USD"

# Sort key that orders messages across topics by arrival in the log.
ARRIVAL_ORDER = ("appended_at", "topic", "msg_offset")
# Messages from this library's publishers also include poll_seq, which takes precedence because a poll may arrive late.
PUBLISHED_ORDER = ("poll_seq", *ARRIVAL_ORDER)

INTRADAY_POLLS_SCHEMA = (
    "poll_seq bigint, symbol string, polled_at timestamp, key_slot int, payload string"
)
FX_POLLS_SCHEMA = "poll_seq bigint, from_currency string, to_currency string, polled_at timestamp, key_slot int, payload string"
MESSAGES_SCHEMA = "topic string, msg_partition int, msg_offset bigint, appended_at timestamp, msg_key binary, msg_value binary"
MESSAGE_COLUMNS = tuple(column.split()[0] for column in MESSAGES_SCHEMA.split(","))
FEED_TOPICS_SCHEMA = "topic string, feed string, subscribed boolean, start_offset bigint, retention_ms bigint"
STORED_STOCKS_SCHEMA = "symbol string, bar_time timestamp, bar_value float, volume int"
STORED_CURRENCIES_SCHEMA = "from_currency string, to_currency string, quote_time timestamp, exchange_rate float"
TICK_ARCHIVE_SCHEMA = f"archive_seq bigint, {STORED_STOCKS_SCHEMA}"

# Stored datasets name a bar's time and value columns differently from messages, keyed tables and archive folders.
STORED_TO_TABLE_COLUMNS = {"bar_time": "time", "bar_value": "value"}
TABLE_TO_STORED_COLUMNS = {"time": "bar_time", "value": "bar_value"}

# Schemas by dataset name. Each dataset is a Parquet file or folder named "<dataset>.parquet" in the data folder.
DATASETS = {
    "intraday_polls": INTRADAY_POLLS_SCHEMA,
    "fx_polls": FX_POLLS_SCHEMA,
    "stock_messages": MESSAGES_SCHEMA,
    "fx_messages": MESSAGES_SCHEMA,
    "feed_topics": FEED_TOPICS_SCHEMA,
    "stored_stocks": STORED_STOCKS_SCHEMA,
    "stored_currencies": STORED_CURRENCIES_SCHEMA,
    "tick_archive": TICK_ARCHIVE_SCHEMA,
}
