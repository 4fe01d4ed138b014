"""DuckDB expressions and CTEs shared by the ``*_sql`` modules.

These queries deliberately use simple window functions and self-joins, favouring ease of verification over scalability.
All timestamps are timezone-naive UTC.
"""


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def bucket(interval: str, time_col: str) -> str:
    return f"time_bucket(INTERVAL '{interval}', {time_col}, TIMESTAMP '1970-01-01')"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def json_field(*keys: str, of: str = "doc") -> str:
    return f"json_extract_string({of}, {_path(keys)})"


def json_field_type(*keys: str) -> str:
    return f"json_type(doc, {_path(keys)})"


def _path(keys: tuple[str, ...]) -> str:
    return "'$" + "".join(f'."{key}"' for key in keys) + "'"


def as_time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def as_number(expr: str, data_type: str = "DOUBLE") -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def as_integer(expr: str, data_type: str = "BIGINT") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS {data_type}) END"


def as_string(*keys: str) -> str:
    return (
        f"CASE WHEN {json_field_type(*keys)} = 'VARCHAR' THEN {json_field(*keys)} END"
    )


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def as_float32(expr: str) -> str:
    """Cast a double to a 32-bit float, overflowing to infinity where DuckDB's built-in cast would fail."""
    return f"coalesce(try_cast({expr} AS FLOAT), sign({expr}) * 'inf'::FLOAT)"


def change(order_by: str) -> str:
    """Build an aggregate for the relative change, last rate / first rate - 1, ordered by ``order_by``."""
    return f"last(exchange_rate ORDER BY {order_by})::DOUBLE / nullif(first(exchange_rate ORDER BY {order_by}), 0) - 1"


def window_stats(source: str, order_by: str) -> str:
    """Build a query that aggregates the quotes in ``source`` over 15-minute tumbling windows."""
    return f"""
    SELECT from_currency, to_currency, {bucket("15 minutes", "time")} AS start_time,
           {bucket("15 minutes", "time")} + INTERVAL 15 MINUTE AS end_time,
           min(exchange_rate) AS min_exchange_rate, max(exchange_rate) AS max_exchange_rate,
           {as_float32(change(order_by))} AS change
    FROM {source} GROUP BY ALL"""


def closed_windows(windows_query: str, source: str) -> str:
    """Select windows ending at or before the watermark: the latest quote time in ``source`` minus 15 minutes."""
    return f"SELECT * FROM ({windows_query}) WHERE end_time <= (SELECT max(time) FROM {source}) - INTERVAL 15 MINUTE"


def ohlc_aggregates(time_col: str, value_col: str) -> str:
    """Build the aggregates for a candle's open, high, low and close prices."""
    return f"""arg_min({value_col}, {time_col}) AS open_value, max({value_col}) AS high_value,
               min({value_col}) AS low_value, arg_max({value_col}, {time_col}) AS close_value"""


ARRIVAL_ORDER = "appended_at, topic, msg_offset"
TRADED_VOLUME = "greatest(coalesce(volume, 0), 0)"
QUOTE = "Realtime Currency Exchange Rate"

MESSAGES = f"""
messages AS (
    SELECT feed, topic, msg_offset, {utc("appended_at")} AS appended_at, msg_key, msg_value,
           {json_object("try(decode(msg_value))")} AS doc
    FROM (SELECT 'stock' AS feed, * FROM stock_messages UNION ALL SELECT 'fx', * FROM fx_messages))"""

TICKS = f"""
all_ticks AS (
    SELECT *, topic AS symbol, {as_time(json_field("Timestamp"))} AS time, {as_number(json_field("Value"), "FLOAT")} AS value,
           {as_integer(json_field("Volume"), "INT")} AS volume
    FROM messages WHERE feed = 'stock'),
ticks AS (SELECT symbol, time, value, volume, msg_offset, appended_at FROM all_ticks WHERE time IS NOT NULL),
stocks AS (
    SELECT symbol, time, value, volume FROM ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY msg_offset DESC) = 1)"""

QUOTES = f"""
all_quotes AS (
    SELECT *, {as_string("From Currency Code")} AS from_currency, {as_string("To Currency Code")} AS to_currency,
           {as_number(json_field("Exchange Rate"), "FLOAT")} AS exchange_rate, {as_time(json_field("Last Refreshed"))} AS time
    FROM messages WHERE feed = 'fx'),
quotes AS (
    SELECT from_currency, to_currency, time, exchange_rate, {ARRIVAL_ORDER} FROM all_quotes
    WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL AND time IS NOT NULL),
currencies AS (
    SELECT from_currency, to_currency, time, last(exchange_rate ORDER BY {ARRIVAL_ORDER}) AS exchange_rate
    FROM quotes GROUP BY ALL)"""

POLLS = rf"""
stock_polls AS (
    SELECT poll_seq, symbol, {utc("polled_at")} AS polled_at, key_slot, payload, doc,
           {json_field("Meta Data", "3. Last Refreshed")} AS marker, {json_field("Meta Data", "6. Time Zone")} AS zone,
           coalesce({json_field_type("Time Series (5min)")} = 'OBJECT', false) AS has_series,
           has_series AND marker IS NOT NULL AS is_valid
    FROM (SELECT DISTINCT *, {json_object("payload")} AS doc FROM intraday_polls)),
quote_polls AS (
    SELECT poll_seq, from_currency, to_currency, {utc("polled_at")} AS polled_at, key_slot, payload, doc,
           coalesce({json_field_type(QUOTE)} = 'OBJECT', false) AS is_valid
    FROM (SELECT DISTINCT *, {json_object("payload")} AS doc FROM fx_polls)),
polls AS (
    SELECT 'stock' AS feed, poll_seq, symbol AS instrument, polled_at, key_slot, payload, doc, is_valid
    FROM stock_polls
    UNION ALL
    SELECT 'fx', poll_seq, from_currency || '_and_' || to_currency, polled_at, key_slot, payload, doc, is_valid
    FROM quote_polls),
gated AS (
    SELECT poll_seq, symbol, marker, lag(marker, 1, '') OVER (PARTITION BY symbol ORDER BY poll_seq) AS previous_marker
    FROM stock_polls WHERE is_valid)"""

BARS = f"""
stored_bars AS (SELECT symbol, {utc("bar_time")} AS bar_time, bar_value, volume FROM stored_stocks),
bars AS (SELECT *, bar_value::DOUBLE AS price FROM stored_bars WHERE isfinite(bar_value) AND bar_value > 0),
returns AS (
    SELECT b.symbol, b.bar_time, ln(b.price / a.price) AS r
    FROM bars b JOIN bars a ON a.symbol = b.symbol AND a.bar_time = b.bar_time - INTERVAL 5 MINUTE),
days AS (
    SELECT symbol, bar_time::DATE AS trade_date, arg_min(price, bar_time) AS day_open,
           arg_max(price, bar_time) AS day_close, sum({TRADED_VOLUME}) AS day_volume
    FROM bars GROUP BY ALL)"""

RATES = f"""
stored_quotes AS (
    SELECT from_currency, to_currency, {utc("quote_time")} AS quote_time, exchange_rate FROM stored_currencies),
rates AS (
    SELECT *, exchange_rate::DOUBLE AS rate FROM stored_quotes WHERE isfinite(exchange_rate) AND exchange_rate > 0)"""
