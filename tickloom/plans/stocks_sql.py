"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.stocks`."""

from tickloom.plans.context import DEFAULT_SYMBOL
from tickloom.plans.shared_sql import BARS, TRADED_VOLUME, bucket, ohlc_aggregates

_BAR_WINDOW = "PARTITION BY symbol ORDER BY bar_time"
_DAILY_WINDOW = "PARTITION BY symbol ORDER BY trade_date"

_GRID = f"""{BARS},
spans AS (SELECT symbol, min(bar_time) AS opens, max(bar_time) AS closes FROM bars GROUP BY symbol, bar_time::DATE),
marks AS (
    SELECT symbol, opens,
           unnest(generate_series({bucket("5 minutes", "opens")}, closes, INTERVAL 5 MINUTE)) AS grid_time
    FROM spans)"""

_SPLITS = f"""{BARS},
jumps AS (
    SELECT *, lag(day_open) OVER ({_DAILY_WINDOW}) AS last_open, lag(day_close) OVER ({_DAILY_WINDOW}) AS last_close,
           round(exp(abs(ln(day_open / last_close)))) ** sign(day_open - last_close) AS price_factor
    FROM days),
splits AS (
    SELECT symbol, trade_date, last_close::FLOAT AS previous_close, day_open::FLOAT AS open_value, price_factor
    FROM jumps
    WHERE price_factor != 1 AND abs(ln(day_open / last_close / price_factor)) <= 0.05
      AND abs(ln(day_open / last_open / price_factor)) <= 0.2
      AND abs(ln(day_close / last_close / price_factor)) <= 0.2)"""

STOCK_BAR_GAPS = f"""WITH {_GRID},
steps AS (
    SELECT symbol, bar_time AS last_before,
           lead(bar_time) OVER (PARTITION BY symbol, bar_time::DATE ORDER BY bar_time) AS first_after
    FROM bars)
SELECT symbol, last_before, first_after, count(*)::INT AS missing_bars
FROM steps JOIN marks USING (symbol)
WHERE first_after > last_before + INTERVAL 5 MINUTE AND grid_time > last_before AND grid_time < first_after
GROUP BY ALL"""

STOCK_GRID_FILL = f"""WITH {_GRID}
SELECT m.symbol, grid_time, bar_time AS source_time, bar_value, if(bar_time < grid_time, 0, volume) AS volume,
       bar_time < grid_time AS filled
FROM marks m ASOF JOIN bars b ON b.symbol = m.symbol AND grid_time >= bar_time WHERE grid_time >= opens"""

PRICE_SPIKES = f"""WITH {BARS},
framed AS (SELECT *, list(price) OVER ({_BAR_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around FROM bars),
centred AS (SELECT *, list_median(around) AS median_value FROM framed WHERE len(around) = 11)
SELECT symbol, bar_time, bar_value, median_value,
       list_median([abs(other - median_value) FOR other IN around]) AS median_deviation
FROM centred WHERE abs(price - median_value) > greatest(5 * median_deviation, 0.01 * median_value)"""

STOCK_SPLITS = f"WITH {_SPLITS} SELECT * FROM splits"

SPLIT_ADJUSTED_BARS = f"""WITH {_SPLITS}
SELECT b.symbol, bar_time, bar_value, bar_value * coalesce(product(price_factor), 1) AS adjusted_value
FROM bars b LEFT JOIN splits s ON s.symbol = b.symbol AND trade_date > bar_time::DATE
GROUP BY b.symbol, bar_time, bar_value"""

STOCK_CANDLE_ROLLUP = f"""WITH {BARS},
placed AS (
    SELECT *, unnest(['15m', '1h', '1d', '1w']) AS resolution,
           unnest([{bucket("15 minutes", "bar_time")}, date_trunc('hour', bar_time), date_trunc('day', bar_time),
                   date_trunc('week', bar_time)]) AS period_start
    FROM bars)
SELECT symbol, resolution, period_start, {ohlc_aggregates("bar_time", "bar_value")}, count(*) AS bars,
       sum({TRADED_VOLUME})::BIGINT AS volume, sum(price * {TRADED_VOLUME}) / nullif(sum({TRADED_VOLUME}), 0) AS vwap
FROM placed GROUP BY ALL"""

DAILY_RETURNS = f"""WITH {BARS}
SELECT symbol, trade_date, lag(trade_date) OVER dates AS previous_date, day_close::FLOAT AS close_value,
       day_close / lag(day_close) OVER dates - 1 AS daily_return,
       day_open / lag(day_close) OVER dates - 1 AS overnight_return, day_close / day_open - 1 AS intraday_return,
       day_close / first_value(day_close) OVER dates - 1 AS cumulative_return
FROM days WINDOW dates AS ({_DAILY_WINDOW})"""

RUNNING_VWAP = f"""WITH {BARS}
SELECT symbol, bar_time, (sum({TRADED_VOLUME}) OVER so_far)::BIGINT AS day_volume,
       sum(price * {TRADED_VOLUME}) OVER so_far / nullif(day_volume, 0) AS vwap,
       max(bar_value) OVER so_far AS day_high, min(bar_value) OVER so_far AS day_low
FROM bars WINDOW so_far AS (PARTITION BY symbol, bar_time::DATE ORDER BY bar_time)"""

BOLLINGER_BANDS = f"""WITH {BARS}
SELECT symbol, bar_time, bar_value, avg(price) OVER latest AS middle_band,
       middle_band + 2 * stddev_pop(price) OVER latest AS upper_band,
       middle_band - 2 * stddev_pop(price) OVER latest AS lower_band
FROM bars WINDOW latest AS ({_BAR_WINDOW} ROWS 19 PRECEDING) QUALIFY count(*) OVER latest = 20"""

UNUSUAL_VOLUME = f"""WITH {BARS}
SELECT symbol, bar_time, volume, avg(volume) OVER history AS usual_volume, volume / usual_volume AS ratio
FROM stored_bars WHERE volume > 0
WINDOW history AS (PARTITION BY symbol, bar_time::TIME ORDER BY bar_time ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 3 AND volume * count(*) OVER history >= 5 * sum(volume) OVER history"""

REALIZED_VOLATILITY = f"""WITH {BARS},
daily AS (
    SELECT symbol, bar_time::DATE AS trade_date, count(*) AS observations, sqrt(sum(r * r)) AS volatility
    FROM returns GROUP BY ALL)
SELECT *, if(count(*) OVER latest = 5, sqrt(252 * avg(volatility * volatility) OVER latest), NULL) AS annualized_5d
FROM daily WINDOW latest AS ({_DAILY_WINDOW} ROWS 4 PRECEDING)"""

MAX_DRAWDOWN = f"""WITH {BARS},
peaks AS (SELECT *, max(price) OVER ({_BAR_WINDOW}) AS peak, 1 - price / peak AS drawdown FROM bars),
worst AS (SELECT * FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, bar_time) = 1)
SELECT symbol, drawdown AS max_drawdown,
       (SELECT min(b.bar_time) FROM bars b WHERE b.symbol = w.symbol AND b.price = peak AND drawdown > 0) AS peak_time,
       if(drawdown > 0, bar_time, NULL) AS trough_time,
       (SELECT min(b.bar_time) FROM bars b
        WHERE b.symbol = w.symbol AND b.price >= peak AND b.bar_time > w.bar_time AND drawdown > 0) AS recovery_time
FROM worst w"""

VALUE_AT_RISK = f"""WITH {BARS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY r) AS place,
           count(*) OVER (PARTITION BY symbol) AS observations
    FROM returns)
SELECT symbol, confidence, observations, -max(r) AS value_at_risk, -avg(r) AS expected_shortfall
FROM ranked, (VALUES (95), (99)) AS levels(confidence)
WHERE observations >= 100 AND place <= ceil(observations * (100 - confidence) / 100) GROUP BY ALL"""

CROSSOVER_TRADES = f"""WITH {BARS},
signals AS (
    SELECT *, lead(bar_time) OVER ({_BAR_WINDOW}) AS deal_time, lead(bar_value) OVER ({_BAR_WINDOW}) AS deal_value,
           row_number() OVER ({_BAR_WINDOW}) >= 48
           AND avg(price) OVER ({_BAR_WINDOW} ROWS 11 PRECEDING) > avg(price) OVER ({_BAR_WINDOW} ROWS 47 PRECEDING) AS is_on
    FROM bars),
turns AS (SELECT * FROM signals QUALIFY is_on != lag(is_on, 1, false) OVER ({_BAR_WINDOW}))
SELECT symbol, deal_time AS entry_time, deal_value AS entry_value, lead(deal_time) OVER ({_BAR_WINDOW}) AS exit_time,
       lead(deal_value) OVER ({_BAR_WINDOW}) AS exit_value, exit_value::DOUBLE / deal_value - 1 AS trade_return
FROM turns QUALIFY is_on AND deal_time IS NOT NULL"""

PRICE_PATTERN_SEARCH = f"""WITH {BARS},
stretches AS (
    SELECT symbol, min(bar_time) OVER stretch AS first_time, bar_time AS last_time, list(price) OVER stretch AS prices
    FROM bars WINDOW stretch AS ({_BAR_WINDOW} ROWS 23 PRECEDING) QUALIFY len(prices) = 24),
scaled AS (SELECT *, list_avg(prices) AS mean, nullif(list_stddev_pop(prices), 0) AS deviation FROM stretches),
shapes AS (SELECT *, [(price - mean) / deviation FOR price IN prices] AS shape FROM scaled),
pattern AS (SELECT * FROM shapes WHERE symbol = '{DEFAULT_SYMBOL}' ORDER BY last_time DESC LIMIT 1),
candidates AS (
    SELECT s.symbol, s.first_time, s.last_time,
           sqrt(list_sum([(s.shape[i] - p.shape[i]) ** 2 FOR i IN range(1, 25)])) AS distance
    FROM shapes s JOIN pattern p ON s.symbol != p.symbol OR s.last_time < p.first_time)
SELECT * FROM candidates WHERE distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(distance, 10), first_time) = 1"""
