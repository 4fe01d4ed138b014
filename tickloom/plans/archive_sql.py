"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.archive`."""

from tickloom.plans.context import DEFAULT_SYMBOL
from tickloom.plans.shared_sql import (
    BARS,
    MESSAGES,
    TICKS,
    TRADED_VOLUME,
    bucket,
    ohlc_aggregates,
    utc,
)

_TICKS = f"{MESSAGES}, {TICKS}"

_ARCHIVE = f"""
archive AS (SELECT archive_seq, symbol, {utc("bar_time")} AS time, bar_value AS value, volume FROM tick_archive),
compacted AS (
    SELECT symbol, time AS bar_time, value AS bar_value, volume, archive_seq,
           count(*) OVER (PARTITION BY symbol, time) AS copies
    FROM archive WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY archive_seq DESC) = 1)"""

STOCK_ARCHIVE_STREAM = (
    f"WITH {_TICKS} SELECT symbol, msg_offset, time, value, volume FROM all_ticks"
)

ARCHIVE_SCAN = f"{STOCK_ARCHIVE_STREAM} WHERE symbol = '{DEFAULT_SYMBOL}'"

ARCHIVE_WRITE = f"""WITH {_ARCHIVE}
SELECT symbol, count(*) AS ticks, min(time) AS first_time, max(time) AS last_time FROM archive GROUP BY ALL"""

ARCHIVE_SYMBOL_READ = (
    f"WITH {_ARCHIVE} SELECT * FROM archive WHERE symbol = '{DEFAULT_SYMBOL}'"
)

ARCHIVE_COMPACTION = f"WITH {_ARCHIVE} SELECT * FROM compacted"

ARCHIVE_STORE_RECONCILE = f"""WITH {_ARCHIVE}, {BARS},
in_span AS (
    SELECT * FROM stored_bars s
    WHERE bar_time BETWEEN (SELECT min(c.bar_time) FROM compacted c WHERE c.symbol = s.symbol)
                       AND (SELECT max(c.bar_time) FROM compacted c WHERE c.symbol = s.symbol))
SELECT symbol, bar_time,
       CASE WHEN s.symbol IS NULL THEN 'missing_in_store' WHEN a.symbol IS NULL THEN 'missing_in_archive'
            ELSE 'different' END AS status,
       a.bar_value AS archive_value, a.volume AS archive_volume, s.bar_value AS stored_value, s.volume AS stored_volume
FROM compacted a FULL JOIN in_span s USING (symbol, bar_time)
WHERE status != 'different' OR a.bar_value IS DISTINCT FROM s.bar_value OR a.volume IS DISTINCT FROM s.volume"""

LAMBDA_DAILY_CANDLES = f"""WITH {_ARCHIVE}, {_TICKS},
merged AS (
    SELECT *, true AS live FROM stocks
    UNION ALL
    SELECT c.symbol, bar_time, bar_value, c.volume, false
    FROM compacted c ANTI JOIN stocks s ON s.symbol = c.symbol AND s.time = c.bar_time)
SELECT symbol, time::DATE AS trade_date, {ohlc_aggregates("time", "value")}, sum({TRADED_VOLUME})::BIGINT AS volume,
       count(*) AS bars, count(*) FILTER (live) AS live_bars
FROM merged WHERE isfinite(value) AND value > 0 GROUP BY ALL"""

BAR_REVISION_HISTORY = f"""WITH {_TICKS},
marked AS (
    SELECT *, row_number() OVER bar = 1 OR value IS DISTINCT FROM lag(value) OVER bar
              OR volume IS DISTINCT FROM lag(volume) OVER bar AS starts
    FROM (SELECT DISTINCT * FROM ticks) WINDOW bar AS (PARTITION BY symbol, time ORDER BY msg_offset)),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY symbol, time ORDER BY msg_offset))::INT AS version FROM marked),
versions AS (
    SELECT symbol, time, version, value, volume, min(msg_offset) AS first_offset,
           arg_min(appended_at, msg_offset) AS valid_from, count(*) AS sends
    FROM numbered GROUP BY ALL)
SELECT * EXCLUDE (sends), lead(valid_from) OVER (PARTITION BY symbol, time ORDER BY version) AS valid_to, sends
FROM versions"""

MARKET_AS_KNOWN_AT = f"""WITH {_TICKS},
hours AS (SELECT DISTINCT {bucket("1 hour", "appended_at")} + INTERVAL 1 HOUR AS as_of FROM all_ticks),
known AS (
    SELECT as_of, symbol, max(time) AS time, last(value ORDER BY time, msg_offset) AS known_value
    FROM hours JOIN ticks ON appended_at < as_of GROUP BY ALL)
SELECT known.*, value AS final_value FROM known JOIN stocks USING (symbol, time)"""
