"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.live`."""

from tickloom.plans.shared_sql import (
    ARRIVAL_ORDER,
    MESSAGES,
    QUOTES,
    TICKS,
    TRADED_VOLUME,
    bucket,
    ohlc_aggregates,
)

LATEST_PRICE_STREAM = f"""WITH {MESSAGES}, {TICKS},
priced AS (
    SELECT * FROM ticks WHERE isfinite(value) AND value > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY msg_offset DESC) = 1)
SELECT symbol, time, value, volume, lag(time) OVER series AS previous_time,
       value::DOUBLE / lag(value) OVER series - 1 AS change
FROM priced WINDOW series AS (PARTITION BY symbol ORDER BY time) QUALIFY lead(time) OVER series IS NULL"""

STOCK_CANDLES_STREAM = f"""WITH {MESSAGES}, {TICKS}
SELECT symbol, {bucket("1 hour", "time")} AS hour_start, {ohlc_aggregates("time", "value")},
       sum({TRADED_VOLUME})::BIGINT AS volume, count(*) AS bars
FROM stocks WHERE isfinite(value) AND value > 0 GROUP BY ALL"""

FX_QUOTE_DEDUP_STREAM = f"""WITH {MESSAGES}, {QUOTES}
SELECT DISTINCT from_currency, to_currency, time, exchange_rate FROM quotes"""

FEED_SESSIONS_STREAM = f"""WITH {MESSAGES},
marked AS (
    SELECT *, lag(appended_at) OVER (PARTITION BY topic ORDER BY appended_at) AS before,
           appended_at > before + INTERVAL 10 MINUTE AS opens
    FROM (SELECT DISTINCT {ARRIVAL_ORDER} FROM messages WHERE feed = 'fx')),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic ORDER BY appended_at) AS number FROM marked)
SELECT topic, min(appended_at) AS first_at, max(appended_at) AS last_at, count(*) AS messages
FROM numbered GROUP BY topic, number"""

FX_MOVE_ALERTS_STREAM = f"""WITH RECURSIVE {MESSAGES}, {QUOTES},
advancing AS MATERIALIZED (
    SELECT * FROM quotes WHERE isfinite(exchange_rate) AND exchange_rate > 0
    QUALIFY coalesce(time > max(time) OVER (PARTITION BY from_currency, to_currency ORDER BY {ARRIVAL_ORDER}
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
anchors AS (
    SELECT from_currency, to_currency, min(time) AS time, arg_min(exchange_rate, time) AS exchange_rate,
           NULL::FLOAT AS anchor_rate
    FROM advancing GROUP BY from_currency, to_currency
    UNION ALL
    SELECT from_currency, to_currency, min(q.time), arg_min(q.exchange_rate, q.time), a.exchange_rate
    FROM anchors a JOIN advancing q USING (from_currency, to_currency)
    WHERE q.time > a.time AND abs(q.exchange_rate::DOUBLE / a.exchange_rate - 1) >= 0.005
    GROUP BY from_currency, to_currency, a.exchange_rate)
SELECT *, exchange_rate::DOUBLE / anchor_rate - 1 AS move FROM anchors WHERE anchor_rate IS NOT NULL"""

STOCK_FX_JOIN_STREAM = f"""WITH {MESSAGES}, {TICKS}, {QUOTES},
euro AS (
    SELECT time AS quote_time, last(exchange_rate ORDER BY {ARRIVAL_ORDER}) AS exchange_rate FROM quotes
    WHERE from_currency = 'USD' AND to_currency = 'EUR' AND isfinite(exchange_rate) AND exchange_rate > 0 GROUP BY ALL)
SELECT symbol, time, value, quote_time, exchange_rate, value::DOUBLE * exchange_rate AS value_eur
FROM stocks LEFT JOIN euro ON quote_time BETWEEN time - INTERVAL 15 MINUTE AND time
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY quote_time DESC) = 1"""
