"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.health`."""

from tickloom.plans.shared_sql import BARS, MESSAGES, POLLS, QUOTES, TICKS, bucket

POLL_HEALTH_HOURLY = f"""WITH {POLLS},
noted AS (SELECT *, coalesce(list_contains(json_keys(doc), 'Note'), false) AS has_note FROM polls)
SELECT feed, key_slot, {bucket("1 hour", "polled_at")} AS hour_start, count(*) AS polls,
       count(*) FILTER (is_valid) AS valid, count(*) FILTER (NOT is_valid AND has_note) AS throttled,
       count(*) FILTER (NOT is_valid AND NOT has_note) AS failed, avg(is_valid::INT) AS valid_share
FROM noted GROUP BY ALL"""

POLL_OUTAGES = f"""WITH {POLLS},
numbered AS (
    SELECT *, count(*) FILTER (is_valid) OVER (PARTITION BY feed, instrument ORDER BY poll_seq DESC) AS valid_from_here
    FROM polls)
SELECT feed, instrument, min(poll_seq) AS first_seq, arg_min(polled_at, poll_seq) AS started_at,
       count(*) FILTER (NOT is_valid) AS failures, max(polled_at) FILTER (is_valid) AS recovered_at
FROM numbered GROUP BY feed, instrument, valid_from_here HAVING failures >= 2"""

TOPIC_LOG_AUDIT = f"""WITH {MESSAGES},
offsets AS (
    SELECT feed, topic, msg_offset, count(*) AS deliveries,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY feed, topic ORDER BY msg_offset) - 1, 0) AS hole
    FROM messages GROUP BY feed, topic, msg_offset)
SELECT o.feed, topic,
       CASE subscribed WHEN true THEN 'subscribed' WHEN false THEN 'ignored' ELSE 'unlisted' END AS status,
       count(*) AS messages, sum(deliveries - 1)::BIGINT AS repeats, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, sum(hole)::BIGINT AS missing_offsets, count(*) FILTER (hole > 0) AS holes,
       max(hole) AS longest_hole
FROM offsets o LEFT JOIN feed_topics USING (topic) GROUP BY ALL"""

START_OFFSET_LOSS = f"""WITH {MESSAGES}, {TICKS}, {QUOTES},
timed AS (
    SELECT feed, topic, msg_offset, time FROM all_ticks UNION SELECT feed, topic, msg_offset, time FROM all_quotes),
placed AS (
    SELECT topic, msg_offset, time, coalesce(msg_offset < start_offset, false) AS is_skipped,
           bool_and(coalesce(msg_offset < start_offset, false)) OVER (PARTITION BY topic, time) AS is_lost
    FROM feed_topics LEFT JOIN timed USING (feed, topic) WHERE subscribed AND feed IN ('stock', 'fx'))
SELECT topic, count(msg_offset) FILTER (is_skipped) AS skipped, count(msg_offset) FILTER (NOT is_skipped) AS consumed,
       count(DISTINCT time) FILTER (is_lost) AS lost_times,
       min(time) FILTER (is_lost) AS first_lost, max(time) FILTER (is_lost) AS last_lost
FROM placed GROUP BY ALL"""

MESSAGE_SCHEMA_DRIFT = f"""WITH {MESSAGES}
SELECT feed, entry.key AS json_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
            ELSE 'number' END AS json_type,
       if(feed = 'stock', entry.key IN ('Timestamp', 'Value', 'Volume'),
          entry.key IN ('From Currency Code', 'To Currency Code', 'Exchange Rate', 'Last Refreshed')) AS declared,
       count(*) AS messages, count(DISTINCT topic) AS topics,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM (SELECT DISTINCT * FROM messages WHERE doc IS NOT NULL), json_each(doc) AS entry GROUP BY ALL"""

FX_WATERMARK_TUNING = f"""WITH {MESSAGES}, {QUOTES},
fronted AS (
    SELECT *, max(time) OVER (ORDER BY appended_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS front
    FROM (SELECT DISTINCT * FROM quotes)),
assessed AS (
    SELECT *, coalesce({bucket("15 minutes", "time")} + to_minutes(15 + delay_minutes) <= front, false) AS too_late
    FROM fronted, (VALUES (0), (5), (15), (30), (60), (240)) AS delays(delay_minutes))
SELECT from_currency, to_currency, delay_minutes, count(*) AS quotes, count(*) FILTER (too_late) AS dropped,
       avg(too_late::INT) AS dropped_share
FROM assessed GROUP BY ALL"""

FX_MISROUTED_QUOTES = f"""WITH {MESSAGES}, {QUOTES},
routed AS (SELECT DISTINCT *, from_currency || '_and_' || to_currency AS own_topic FROM quotes)
SELECT topic, from_currency, to_currency,
       upper(replace(topic, ' ', '')) = upper(replace(own_topic, ' ', '')) AS misspelt,
       count(*) AS messages, max(appended_at) AS last_seen
FROM routed WHERE topic != own_topic GROUP BY ALL"""

STORE_OUTAGES = f"""WITH {BARS},
covered AS (
    SELECT {bucket("5 minutes", "bar_time")} AS mark, count(DISTINCT symbol) AS n FROM stored_bars GROUP BY ALL),
spans AS (SELECT min(mark) AS opens, max(mark) AS closes, median(n) AS usual FROM covered GROUP BY mark::DATE),
marks AS (SELECT unnest(generate_series(opens, closes, INTERVAL 5 MINUTE)) AS mark, usual FROM spans),
assessed AS (
    SELECT mark, usual, coalesce(n, 0) AS symbols, count(*) FILTER (n >= 0.75 * usual) OVER (ORDER BY mark) AS stretch
    FROM marks LEFT JOIN covered USING (mark))
SELECT min(mark) AS start_time, count(*) AS periods, min(symbols) AS fewest_symbols, usual AS usual_symbols
FROM assessed WHERE symbols < 0.75 * usual GROUP BY mark::DATE, stretch, usual HAVING periods >= 3"""

# Exact baselines for the two jobs that use approximate (sketch-based) aggregations.
EXACT_DISTINCT_BARS = f"""WITH {MESSAGES}, {TICKS}
SELECT symbol AS topic, appended_at::DATE AS append_date, count(*) AS row_count,
       count(DISTINCT (symbol, time)) AS distinct_bars
FROM ticks GROUP BY CUBE (topic, append_date) HAVING row_count > 0"""

SORTED_INGEST_DELAYS = f"""WITH {MESSAGES}, {QUOTES},
delays AS (
    SELECT DISTINCT topic, msg_offset, (epoch_us(appended_at) - epoch_us(time)) / 1e6 AS delay
    FROM all_quotes WHERE time IS NOT NULL)
SELECT topic, list(delay ORDER BY delay) FROM delays GROUP BY ROLLUP (topic) HAVING count(*) > 0"""
