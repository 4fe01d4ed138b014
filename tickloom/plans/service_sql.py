"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.service`."""

from tickloom.plans.ingest_sql import PARSED_POLLS
from tickloom.plans.shared_sql import (
    MESSAGES,
    QUOTES,
    TICKS,
    TRADED_VOLUME,
    as_time,
    finite,
    as_float32,
    utc,
)

_PUBLISHED = f"""{PARSED_POLLS},
published AS (
    SELECT 'stock' AS feed, symbol AS topic, poll_seq, position, polled_at, symbol AS table_key, time,
           {as_float32("value")} AS number
    FROM snapshot_bars JOIN gated USING (poll_seq, symbol)
         JOIN (SELECT poll_seq, polled_at FROM stock_polls) USING (poll_seq)
    WHERE marker != previous_marker
    UNION ALL
    SELECT feed, instrument, poll_seq, 1, polled_at, from_currency || '_and_' || to_currency, {as_time("refreshed")},
           {as_float32("exchange_rate")}
    FROM sent_quotes JOIN polls USING (poll_seq) WHERE feed = 'fx')"""

MARKET_SERVICE_APP = f"""WITH {_PUBLISHED},
consumed AS (SELECT published.* FROM published JOIN feed_topics USING (feed, topic) WHERE subscribed),
entries AS (
    SELECT feed || '_log' AS sink, topic AS instrument, time, number FROM published
    UNION ALL
    SELECT unnest(['archive', 'forward']), topic, time, number FROM consumed WHERE feed = 'stock'
    UNION ALL
    SELECT if(feed = 'stock', 'stocks', 'currencies'), table_key, time, last(number ORDER BY poll_seq, position)
    FROM consumed WHERE table_key IS NOT NULL AND time IS NOT NULL GROUP BY feed, table_key, time)
SELECT sink, instrument, count(*) AS row_count, max(time) AS last_time, sum({finite("number")}::DOUBLE) AS total
FROM entries GROUP BY ALL"""

PUBLISHED_TOPICS_STREAM = f"""WITH {_PUBLISHED},
numbered AS (
    SELECT feed, topic, row_number() OVER (PARTITION BY feed, topic ORDER BY poll_seq, position) - 1 AS msg_offset,
           poll_seq, polled_at AS appended_at, time
    FROM published)
SELECT numbered.* FROM numbered LEFT JOIN feed_topics USING (topic)
WHERE retention_ms < 0 OR epoch_us((SELECT max(polled_at) FROM polls)) - epoch_us(appended_at)
                          <= coalesce(retention_ms, 86400000)::HUGEINT * 1000"""

LIVE_STORE_REPORT = f"""WITH
messages AS (
    WITH {MESSAGES}
    SELECT m.* FROM messages m JOIN feed_topics USING (feed, topic)
    WHERE subscribed AND (start_offset IS NULL OR msg_offset >= start_offset)),
{TICKS}, {QUOTES},
live_bars AS (
    FROM (SELECT *, 2 AS priority, 0 AS seq FROM stocks
          UNION ALL SELECT symbol, {utc("bar_time")}, bar_value, volume, 1, 0 FROM stored_stocks
          UNION ALL SELECT symbol, {utc("bar_time")}, bar_value, volume, 0, archive_seq FROM tick_archive)
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY priority DESC, seq DESC) = 1),
live_rates AS (
    SELECT time AS quote_time, last(exchange_rate ORDER BY priority) AS rate
    FROM (SELECT *, 2 AS priority FROM currencies
          UNION ALL SELECT from_currency, to_currency, {utc("quote_time")}, exchange_rate, 1 FROM stored_currencies)
    WHERE from_currency = 'USD' AND to_currency = 'EUR' GROUP BY ALL HAVING isfinite(rate) AND rate > 0),
closes AS (
    SELECT symbol, time, value, count(*) OVER day AS bars, sum({TRADED_VOLUME}) OVER day AS day_volume,
           if(count(*) OVER span = 20, avg(value::DOUBLE) OVER span, NULL) AS middle_band
    FROM live_bars WHERE isfinite(value) AND value > 0
    WINDOW day AS (PARTITION BY symbol, time::DATE), span AS (PARTITION BY symbol ORDER BY time ROWS 19 PRECEDING)
    QUALIFY time = max(time) OVER day)
SELECT symbol, time::DATE AS trade_date, bars, day_volume::BIGINT AS volume, value AS close_value, middle_band,
       if(quote_time >= time - INTERVAL 24 HOUR, value::DOUBLE * rate, NULL) AS close_eur
FROM closes ASOF LEFT JOIN live_rates ON time >= quote_time"""
