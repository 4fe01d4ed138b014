"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.tables`."""

from tickloom.plans.shared_sql import (
    ARRIVAL_ORDER,
    BARS,
    MESSAGES,
    QUOTES,
    RATES,
    TICKS,
    closed_windows,
    utc,
    window_stats,
)

_INVENTORY_CTES = f"""{TICKS}, {QUOTES},
entries AS (
    SELECT 'stocks' AS table_name, symbol AS instrument, time, value AS measure FROM stocks
    UNION ALL
    SELECT 'currencies', from_currency || '_and_' || to_currency, time, exchange_rate FROM currencies
    UNION ALL
    SELECT 'currencies_stats', from_currency || '_and_' || to_currency, start_time, change
    FROM ({closed_windows(window_stats("quotes", ARRIVAL_ORDER), "quotes")}))"""

MARKET_STREAM_APP = f"""WITH
messages AS (
    WITH {MESSAGES}
    SELECT m.* FROM messages m JOIN feed_topics USING (topic)
    WHERE subscribed AND (start_offset IS NULL OR msg_offset >= start_offset)),
{_INVENTORY_CTES}
SELECT table_name, instrument, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
       min(measure) AS lowest, max(measure) AS highest
FROM entries GROUP BY ALL"""

STREAM_FANOUT = f"""WITH {MESSAGES}, {_INVENTORY_CTES}
SELECT table_name, count(DISTINCT instrument) AS instruments, count(*) AS row_count, max(time) AS last_time
FROM entries GROUP BY ALL"""

STOCKS_TABLE = f"WITH {MESSAGES}, {TICKS} SELECT * FROM stocks"

CURRENCIES_TABLE = f"WITH {MESSAGES}, {QUOTES} SELECT * FROM currencies"

QUARANTINE_REPLAY = f"""WITH
messages AS (
    WITH {MESSAGES}, {TICKS}
    SELECT feed, {ARRIVAL_ORDER}, json_group_object(upper(entry.key[1]) || lower(entry.key[2:]), entry.value) AS doc
    FROM (SELECT DISTINCT * FROM all_ticks WHERE time IS NULL), json_each(doc) AS entry GROUP BY feed, {ARRIVAL_ORDER}),
{TICKS}
SELECT * EXCLUDE (appended_at) FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY msg_offset DESC) = 1"""

STOCKS_MERGE = f"""WITH {MESSAGES}, {TICKS}, {BARS}
SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.time, o.bar_time) AS time,
       if(n.symbol IS NULL, o.bar_value, n.value) AS value, if(n.symbol IS NULL, o.volume, n.volume) AS volume,
       CASE WHEN o.symbol IS NULL THEN 'inserted'
            WHEN n.symbol IS NOT NULL AND (n.value IS DISTINCT FROM o.bar_value OR n.volume IS DISTINCT FROM o.volume)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM stocks n FULL JOIN stored_bars o ON n.symbol = o.symbol AND n.time = o.bar_time"""

CURRENCIES_MERGE = f"""WITH {MESSAGES}, {QUOTES}, {RATES}
SELECT n.from_currency, n.to_currency, n.time, if(o.quote_time IS NULL, 'inserted', 'updated') AS action,
       o.exchange_rate AS old_rate, n.exchange_rate
FROM currencies n LEFT JOIN stored_quotes o
     ON n.from_currency = o.from_currency AND n.to_currency = o.to_currency AND n.time = o.quote_time
WHERE o.quote_time IS NULL OR n.exchange_rate IS DISTINCT FROM o.exchange_rate"""

ARCHIVE_REPAIR = f"""
SELECT symbol, {utc("bar_time")} AS time, bar_value AS value, volume
FROM tick_archive ANTI JOIN stored_stocks USING (symbol, bar_time) WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY archive_seq DESC) = 1"""

CLUSTERED_TABLE_WRITE = f"""WITH {BARS}, {RATES},
entries AS (
    SELECT 'stocks' AS table_name, symbol AS group_key, NULL AS to_currency, bar_time AS time FROM stored_bars
    UNION ALL
    SELECT 'currencies', from_currency, to_currency, quote_time FROM stored_quotes)
SELECT table_name, group_key, count(*) AS row_count,
       min(to_currency) AS first_to_currency, first(time ORDER BY to_currency, time) AS first_time,
       max(to_currency) AS last_to_currency, last(time ORDER BY to_currency, time) AS last_time
FROM entries GROUP BY ALL"""
