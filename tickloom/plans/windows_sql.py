"""DuckDB SQL equivalents of the jobs in :mod:`tickloom.plans.windows`."""

from tickloom.plans.shared_sql import (
    ARRIVAL_ORDER,
    MESSAGES,
    QUOTES,
    RATES,
    bucket,
    change,
    closed_windows,
    as_float32,
    window_stats,
)

_EVENT_TIME_ORDER = f"time, {ARRIVAL_ORDER}"
_QUOTE_CTES = f"{MESSAGES}, {QUOTES}"
_FINITE_RATE = "if(isfinite(exchange_rate), exchange_rate, NULL) AS exchange_rate"

_REPLAY_CTES = f"""{_QUOTE_CTES},
batches AS (SELECT {bucket("6 hours", "appended_at")} AS batch, max(time) AS newest FROM quotes GROUP BY ALL),
replayed AS (
    SELECT *, coalesce(
        {bucket("15 minutes", "time")} + INTERVAL 15 MINUTE
        <= (SELECT max(newest) FROM batches WHERE batch < {bucket("6 hours", "appended_at")}) - INTERVAL 15 MINUTE,
        false) AS too_late
    FROM quotes)"""

FX_WINDOW_STATS = f"WITH {_QUOTE_CTES} {window_stats('quotes', ARRIVAL_ORDER)}"

FX_WINDOW_MIN_MAX = f"WITH {_QUOTE_CTES} SELECT * EXCLUDE (change) FROM ({window_stats('quotes', ARRIVAL_ORDER)})"

FX_WINDOW_CHANGE = f"""WITH {_QUOTE_CTES}
SELECT * EXCLUDE (min_exchange_rate, max_exchange_rate) FROM ({window_stats("quotes", _EVENT_TIME_ORDER)})"""

FX_WINDOW_FIRST_LAST = f"""WITH {_QUOTE_CTES}
SELECT from_currency, to_currency, {bucket("15 minutes", "time")} AS start_time, count(*) AS quotes,
       first(exchange_rate ORDER BY {ARRIVAL_ORDER}) AS first_arrived, last(exchange_rate ORDER BY {ARRIVAL_ORDER}) AS last_arrived,
       first(exchange_rate ORDER BY {_EVENT_TIME_ORDER}) AS first_quoted,
       last(exchange_rate ORDER BY {_EVENT_TIME_ORDER}) AS last_quoted,
       {change(ARRIVAL_ORDER)} AS arrival_change, {change(_EVENT_TIME_ORDER)} AS event_change
FROM (SELECT DISTINCT * FROM quotes) GROUP BY ALL"""

CURRENCIES_STATS_BACKFILL = f"""WITH {RATES},
finite AS (SELECT from_currency, to_currency, quote_time AS time, {_FINITE_RATE} FROM stored_quotes)
{window_stats("finite", "time")}"""

CURRENCIES_STATS_REFRESH = f"""WITH {_QUOTE_CTES}, {RATES},
before AS (SELECT from_currency, to_currency, quote_time AS time, exchange_rate FROM stored_quotes),
merged AS (
    SELECT from_currency, to_currency, time, {_FINITE_RATE}
    FROM (FROM currencies UNION ALL FROM before ANTI JOIN currencies USING (from_currency, to_currency, time)))
SELECT s.*, if(old.end_time IS NULL, 'inserted', 'updated') AS action
FROM ({window_stats("merged", "time")}) s
SEMI JOIN ({window_stats("currencies", "time")}) USING (from_currency, to_currency, start_time)
LEFT JOIN ({window_stats("before", "time")}) old USING (from_currency, to_currency, start_time)"""

CURRENCIES_STATS_STREAM = f"WITH {_QUOTE_CTES} {closed_windows(window_stats('quotes', ARRIVAL_ORDER), 'quotes')}"

STREAM_TUMBLING_STATS = f"WITH {_QUOTE_CTES} {closed_windows(window_stats('quotes', _EVENT_TIME_ORDER), 'quotes')}"

FX_SLIDING_STATS_STREAM = f"""WITH {_QUOTE_CTES},
placed AS (SELECT *, {bucket("15 minutes", "time")} - to_minutes(unnest([0, 15, 30, 45])) AS start_time FROM quotes),
windows AS (
    SELECT from_currency, to_currency, start_time, start_time + INTERVAL 1 HOUR AS end_time,
           min(exchange_rate) AS min_exchange_rate, max(exchange_rate) AS max_exchange_rate,
           {as_float32(change(_EVENT_TIME_ORDER))} AS change
    FROM placed GROUP BY ALL)
{closed_windows("FROM windows", "quotes")}"""

CURRENCIES_STATS_LATE_DATA = f"""WITH {_REPLAY_CTES}
{closed_windows(window_stats("replayed WHERE NOT too_late", ARRIVAL_ORDER), "quotes")}"""

STREAM_LATE_DATA = f"WITH {_REPLAY_CTES} SELECT DISTINCT * EXCLUDE (too_late) FROM replayed WHERE too_late"
