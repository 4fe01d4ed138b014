"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.ingest`."""

from tickloom.plans.shared_sql import (
    POLLS,
    QUOTE,
    as_integer,
    as_number,
    as_string,
    as_time,
    closed_windows,
    finite,
    json_field,
    as_float32,
    utc,
    window_stats,
)

PARSED_POLLS = f"""{POLLS},
sent_bars AS (
    SELECT poll_seq, symbol, zone, is_valid, entry.key AS bar_key, entry.value AS bar, {as_time("entry.key")} AS time,
           {json_field("4. close", of="entry.value")} AS value_text, {json_field("5. volume", of="entry.value")} AS volume_text
    FROM (SELECT * FROM stock_polls WHERE has_series), json_each(doc, '$."Time Series (5min)"') AS entry),
snapshot_bars AS (
    SELECT *, (row_number() OVER (PARTITION BY poll_seq ORDER BY time, bar_key))::INT AS position,
           {as_number("value_text")} AS value, {as_integer("volume_text")} AS volume
    FROM sent_bars WHERE is_valid AND time IS NOT NULL),
sent_quotes AS (
    SELECT poll_seq, {as_string(QUOTE, "1. From_Currency Code")} AS from_currency,
           {as_string(QUOTE, "3. To_Currency Code")} AS to_currency,
           {as_number(json_field(QUOTE, "5. Exchange Rate"))} AS exchange_rate,
           {json_field(QUOTE, "6. Last Refreshed")} AS refreshed
    FROM quote_polls WHERE is_valid)"""

PAYLOAD_SCAN = f"""WITH {POLLS}
SELECT feed, poll_seq, instrument, polled_at, strlen(payload)::INT AS payload_bytes,
       array_to_string(list_sort(json_keys(doc)), ',') AS json_keys
FROM polls"""

INTRADAY_VALID = f"WITH {POLLS} SELECT poll_seq, symbol, polled_at, marker, zone FROM stock_polls WHERE is_valid"

FX_VALID = f"WITH {POLLS} SELECT poll_seq, from_currency, to_currency, polled_at FROM quote_polls WHERE is_valid"

SNAPSHOT_CHANGE_GATE = (
    f"WITH {POLLS} SELECT *, marker != previous_marker AS changed FROM gated"
)

SNAPSHOT_CHANGE_GATE_STREAM = (
    f"WITH {POLLS} SELECT * FROM gated WHERE marker != previous_marker"
)

INTRADAY_EXPLODE = f"WITH {PARSED_POLLS} SELECT poll_seq, symbol, time, value, volume FROM snapshot_bars"

BARS_CHRONOLOGICAL = (
    f"WITH {PARSED_POLLS} SELECT poll_seq, symbol, position, bar_key FROM snapshot_bars"
)

NUMERIC_COERCE = f"WITH {PARSED_POLLS} SELECT poll_seq, position, value_text, value, volume_text, volume FROM snapshot_bars"

FX_EXTRACT = f"WITH {PARSED_POLLS} SELECT * FROM sent_quotes"

TIMESTAMP_NORMALIZE = f"""WITH {PARSED_POLLS}
SELECT poll_seq, refreshed, refreshed || '.000' AS time_text, {as_time("time_text")} AS time FROM sent_quotes"""

# To handle DST, convert each local time using the zone's UTC offsets from the previous and the next day. The
# previous day's offset applies unless the time falls after a transition.
INTRADAY_OHLCV_UTC = f"""WITH {PARSED_POLLS},
latest AS (
    SELECT *, {utc("timezone(known_zone, time - INTERVAL 1 DAY)")} + INTERVAL 1 DAY AS at_old_offset,
           {utc("timezone(known_zone, time + INTERVAL 1 DAY)")} - INTERVAL 1 DAY AS at_new_offset
    FROM sent_bars LEFT JOIN (SELECT name AS known_zone FROM pg_timezone_names()) ON known_zone = zone
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_key ORDER BY poll_seq DESC) = 1)
SELECT symbol, bar_key AS local_time,
       CASE WHEN timezone(known_zone, timezone('UTC', at_old_offset)) != time
                 AND timezone(known_zone, timezone('UTC', at_new_offset)) = time
            THEN at_new_offset ELSE at_old_offset END AS utc_time,
       {as_number(json_field("1. open", of="bar"))} AS open_value, {as_number(json_field("2. high", of="bar"))} AS high_value,
       {as_number(json_field("3. low", of="bar"))} AS low_value, {as_number("value_text")} AS close_value,
       {as_integer("volume_text")} AS volume,
       coalesce(low_value > 0 AND open_value BETWEEN low_value AND high_value
                AND close_value BETWEEN low_value AND high_value AND volume >= 0, false) AS sound
FROM latest"""

PAYLOAD_REJECTS = rf"""WITH {POLLS}
SELECT feed, poll_seq, instrument, polled_at,
       CASE WHEN is_valid THEN 'unchanged'
            WHEN payload IS NULL OR regexp_full_match(payload, '\s*') OR len(json_keys(doc)) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_contains(json_keys(doc), 'Note') THEN 'throttled'
            ELSE 'no_data' END AS reason
FROM polls
WHERE NOT is_valid OR (feed = 'stock' AND poll_seq IN (SELECT poll_seq FROM gated WHERE marker = previous_marker))"""

# The next two queries omit the "message" column because its whitespace and number formatting can vary.
PUBLISHED_BARS = f"""WITH {PARSED_POLLS}
SELECT symbol AS topic, poll_seq, position, bar_key || '.000' AS time_text, {finite("value")} AS value, volume
FROM snapshot_bars JOIN gated USING (poll_seq, symbol) WHERE marker != previous_marker"""

PUBLISHED_QUOTES = f"""WITH {PARSED_POLLS}
SELECT instrument AS topic, poll_seq, from_currency, to_currency, {finite("exchange_rate")} AS exchange_rate,
       refreshed || '.000' AS time_text
FROM sent_quotes JOIN polls USING (poll_seq) WHERE feed = 'fx'"""

TIMELESS_BARS = f"""WITH {PARSED_POLLS}
SELECT poll_seq, symbol, bar_key FROM sent_bars JOIN gated USING (poll_seq, symbol)
WHERE marker != previous_marker AND time IS NULL"""

POLLS_TO_STOCKS = f"""WITH {PARSED_POLLS}
SELECT symbol, time, {as_float32(finite("value"))} AS value, try_cast(volume AS INT) AS volume
FROM snapshot_bars JOIN gated USING (poll_seq, symbol) WHERE marker != previous_marker
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY poll_seq DESC, position DESC) = 1"""

_POLLED_QUOTES = f"""{PARSED_POLLS},
quotes AS (
    SELECT poll_seq, from_currency, to_currency, {as_float32(finite("exchange_rate"))} AS exchange_rate,
           {as_time("refreshed")} AS time
    FROM sent_quotes WHERE from_currency IS NOT NULL AND to_currency IS NOT NULL AND time IS NOT NULL)"""

POLLS_TO_CURRENCY_TABLES = f"""WITH {_POLLED_QUOTES} {closed_windows(window_stats("quotes", "poll_seq"), "quotes")}"""

POLLED_CURRENCIES = f"""WITH {_POLLED_QUOTES}
SELECT from_currency, to_currency, time, last(exchange_rate ORDER BY poll_seq) AS exchange_rate
FROM quotes GROUP BY ALL"""

KEYLESS_QUOTE_POLLS = f"WITH {_POLLED_QUOTES} SELECT poll_seq FROM sent_quotes ANTI JOIN quotes USING (poll_seq)"
