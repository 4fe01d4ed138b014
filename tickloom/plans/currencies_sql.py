"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.currencies`."""

from tickloom.plans.context import DEFAULT_CURRENCIES
from tickloom.plans.shared_sql import (
    BARS,
    POLLS,
    QUOTE,
    RATES,
    as_number,
    bucket,
    json_field,
)

_SERIES = "PARTITION BY from_currency, to_currency ORDER BY quote_time"
_CURRENCIES = repr(list(DEFAULT_CURRENCIES))


def _conversions_sql(length: str) -> str:
    """Build CTEs for each period's closes and conversion rates, falling back to the reverse pair's inverted close."""
    return f"""{RATES},
closes AS (
    SELECT {bucket(length, "quote_time")} AS start_time, from_currency AS x, to_currency AS y,
           arg_max(rate, quote_time) AS rate
    FROM rates GROUP BY ALL),
conversions AS MATERIALIZED (
    SELECT * FROM closes WHERE x != y
    UNION ALL
    SELECT c.start_time, c.y, c.x, 1 / c.rate
    FROM closes c ANTI JOIN closes r ON r.start_time = c.start_time AND r.x = c.y AND r.y = c.x)"""


FX_FROZEN_RATES = f"""WITH {RATES},
marked AS (
    SELECT *, rate != lag(rate) OVER ({_SERIES}) AS moved, lead(exchange_rate) OVER ({_SERIES}) AS next_rate
    FROM rates),
numbered AS (SELECT *, count(*) FILTER (moved) OVER ({_SERIES}) AS number FROM marked)
SELECT from_currency, to_currency, min(quote_time) AS first_time, max(quote_time) AS last_time, exchange_rate,
       count(*) AS quotes, last(next_rate ORDER BY quote_time) AS next_rate
FROM numbered GROUP BY from_currency, to_currency, number, exchange_rate
HAVING quotes >= 5 AND last_time >= first_time + INTERVAL 15 MINUTE"""

FX_TIME_WEIGHTED_RATE = f"""WITH {RATES},
held AS (
    SELECT *, epoch_us(least(lead(quote_time) OVER ({_SERIES}), quote_time + INTERVAL 15 MINUTE,
                             quote_time::DATE + INTERVAL 1 DAY)) - epoch_us(quote_time) AS weight
    FROM rates)
SELECT from_currency, to_currency, quote_time::DATE AS quote_date, arg_min(exchange_rate, quote_time) AS open_rate,
       max(exchange_rate) AS high_rate, min(exchange_rate) AS low_rate,
       arg_max(exchange_rate, quote_time) AS close_rate,
       sum(weight) / 1e6 AS covered_seconds, sum(rate * weight) / sum(weight) AS average_rate
FROM held GROUP BY ALL"""

FX_TRAILING_RANGE = f"""WITH {RATES}
SELECT from_currency, to_currency, quote_time, count(*) OVER past AS quotes,
       min(exchange_rate) OVER past AS min_exchange_rate, max(exchange_rate) OVER past AS max_exchange_rate,
       rate / first_value(rate) OVER past - 1 AS change
FROM rates WINDOW past AS ({_SERIES} RANGE (INTERVAL 24 HOUR - INTERVAL 1 MICROSECOND) PRECEDING)"""

FX_BID_ASK_SPREADS = f"""WITH {POLLS},
priced AS (
    SELECT *, {as_number(json_field(QUOTE, "8. Bid Price"))} AS bid, {as_number(json_field(QUOTE, "9. Ask Price"))} AS ask,
           if(bid <= ask, 10000 * (ask - bid) / ((bid + ask) / 2), NULL) AS spread
    FROM quote_polls WHERE is_valid)
SELECT from_currency, to_currency, date_trunc('hour', polled_at) AS hour_start, count(*) AS quotes,
       count(*) FILTER (bid > ask) AS crossed, median(spread) AS median_spread, max(spread) AS max_spread
FROM priced WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0 GROUP BY ALL"""

FX_CROSS_RATES = f"""WITH {_conversions_sql("15 minutes")}
SELECT a.start_time, a.y AS from_currency, b.y AS to_currency, b.rate / a.rate AS cross_rate,
       d.rate::FLOAT AS direct_rate
FROM closes a JOIN closes b ON b.start_time = a.start_time AND b.y != a.y
LEFT JOIN closes d ON d.start_time = a.start_time AND d.x = a.y AND d.y = b.y
WHERE a.x = 'USD' AND b.x = 'USD' AND b.y != 'USD' AND a.y IN {_CURRENCIES}"""

FX_TRIANGULAR_ARBITRAGE = f"""WITH {_conversions_sql("15 minutes")}
SELECT a.start_time, a.x AS currency_a, b.x AS currency_b, c.x AS currency_c, a.rate * b.rate * c.rate AS product
FROM conversions a JOIN conversions b ON b.start_time = a.start_time AND b.x = a.y
JOIN conversions c ON c.start_time = a.start_time AND c.x = b.y AND c.y = a.x
WHERE a.x < b.x AND a.x < c.x AND product > 1.001"""

FX_CONVERSION_ROUTES = f"""WITH RECURSIVE {_conversions_sql("1 day")},
walks AS (
    SELECT start_time, 'USD' AS currency, 0 AS hops, 1::DOUBLE AS best_rate, count(DISTINCT x) AS currencies
    FROM conversions GROUP BY start_time
    UNION ALL
    SELECT w.start_time, c.y, hops + 1, max(best_rate * c.rate), currencies
    FROM walks w JOIN conversions c ON c.start_time = w.start_time AND c.x = w.currency
    WHERE hops < currencies GROUP BY ALL),
shortest AS (SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY start_time, currency ORDER BY hops) = 1)
SELECT s.start_time::DATE AS quote_date, s.currency, s.hops, s.best_rate, min(c.x) AS via
FROM shortest s JOIN conversions c ON c.start_time = s.start_time AND c.y = s.currency
JOIN shortest p ON p.start_time = s.start_time AND p.currency = c.x AND p.hops = s.hops - 1
WHERE p.best_rate * c.rate >= s.best_rate * (1 - 1e-12) GROUP BY ALL"""

STOCK_PRICES_IN_CURRENCIES = f"""WITH {BARS}, {RATES},
wanted AS (SELECT *, unnest({_CURRENCIES}) AS currency FROM bars),
joined AS (
    SELECT *, quote_time >= bar_time - INTERVAL 24 HOUR AS in_force
    FROM wanted ASOF LEFT JOIN (FROM rates WHERE from_currency = 'USD')
         ON currency = to_currency AND bar_time >= quote_time)
SELECT symbol, bar_time, currency, if(in_force, quote_time, NULL) AS quote_time,
       if(in_force, exchange_rate, NULL) AS exchange_rate, if(in_force, price * rate, NULL) AS converted_value
FROM joined"""

STOCK_FX_SENSITIVITY = f"""WITH {BARS}, {RATES},
hourly AS (
    SELECT 'stock' AS kind, symbol AS name, date_trunc('hour', bar_time) AS hour, arg_max(price, bar_time) AS p
    FROM bars GROUP BY ALL
    UNION ALL
    SELECT 'fx', to_currency, date_trunc('hour', quote_time), arg_max(rate, quote_time)
    FROM rates WHERE from_currency = 'USD' AND to_currency IN {_CURRENCIES} GROUP BY ALL),
moves AS (
    SELECT b.kind, b.name, b.hour, ln(b.p / a.p) AS r
    FROM hourly b JOIN hourly a ON a.kind = b.kind AND a.name = b.name AND a.hour = b.hour - INTERVAL 1 HOUR)
SELECT s.name AS symbol, c.name AS currency, count(*) AS observations,
       if(min(c.r) < max(c.r), regr_slope(s.r, c.r), NULL) AS slope,
       if(min(c.r) < max(c.r) AND min(s.r) < max(s.r), corr(s.r, c.r), NULL) AS correlation
FROM moves s JOIN moves c ON c.hour = s.hour AND s.kind = 'stock' AND c.kind = 'fx'
GROUP BY s.name, c.name HAVING count(*) >= 5"""
