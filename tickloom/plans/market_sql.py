"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.market`."""

from tickloom.plans.shared_sql import BARS

_DAILY_WINDOW = "PARTITION BY symbol ORDER BY trade_date"

_CORRELATIONS = f"""{BARS},
correlations AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS observations
    FROM returns a JOIN returns b ON a.bar_time = b.bar_time AND a.symbol != b.symbol
    GROUP BY ALL HAVING count(*) >= 100 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))"""

DAILY_TOP_MOVERS = f"""WITH {BARS},
moves AS (SELECT *, day_close / lag(day_close) OVER ({_DAILY_WINDOW}) - 1 AS move FROM days),
entries AS (
    SELECT trade_date, 'gain' AS board, symbol, move AS score, -move AS standing FROM moves WHERE move > 0
    UNION ALL SELECT trade_date, 'loss', symbol, move, move FROM moves WHERE move < 0
    UNION ALL SELECT trade_date, 'volume', symbol, day_volume, -day_volume FROM moves WHERE day_volume > 0)
SELECT trade_date, board, (row_number() OVER (PARTITION BY trade_date, board ORDER BY standing, symbol))::INT AS place,
       symbol, score
FROM entries QUALIFY place <= 10"""

MARKET_INDEX_BREADTH = f"""WITH {BARS},
moments AS (
    SELECT bar_time, count(*) AS symbols, count(*) FILTER (r > 0) AS advancers, count(*) FILTER (r < 0) AS decliners,
           avg(r) AS mean_return
    FROM returns GROUP BY ALL)
SELECT *, 100 * exp(sum(mean_return) OVER (ORDER BY bar_time)) AS index_level,
       (sum(advancers - decliners) OVER (ORDER BY bar_time))::BIGINT AS advance_decline_line
FROM moments"""

MARKET_BETA = f"""WITH {BARS},
paired AS (
    SELECT a.symbol, a.bar_time, a.r, avg(b.r) AS market
    FROM returns a JOIN returns b ON a.bar_time = b.bar_time AND a.symbol != b.symbol GROUP BY ALL)
SELECT symbol, count(*) AS observations, if(min(market) < max(market), regr_slope(r, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(r, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(r) < max(r), corr(r, market) ** 2, NULL) AS r_squared
FROM paired GROUP BY symbol HAVING count(*) >= 30"""

MOMENTUM_QUINTILES = f"""WITH {BARS},
scored AS (
    SELECT *, day_close / lag(day_close, 5) OVER ({_DAILY_WINDOW}) - 1 AS momentum,
           lead(day_close) OVER ({_DAILY_WINDOW}) / day_close - 1 AS next_return
    FROM days),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY momentum, symbol) AS place,
           count(*) OVER (PARTITION BY trade_date) AS n
    FROM scored WHERE momentum IS NOT NULL)
SELECT trade_date, (5 * (place - 1) // n + 1)::INT AS quintile, count(*) AS symbols, avg(momentum) AS mean_momentum,
       avg(next_return) AS mean_next_return
FROM ranked GROUP BY ALL"""

CORRELATED_PEERS = f"""WITH {_CORRELATIONS}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer))::INT AS place,
       peer, correlation, observations
FROM correlations QUALIFY place <= 5"""

CORRELATION_CLUSTERS = f"""WITH RECURSIVE {_CORRELATIONS},
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM bars
    UNION
    SELECT r.symbol, c.peer FROM reach r JOIN correlations c ON c.symbol = r.reached AND correlation >= 0.5)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM correlations c WHERE c.symbol = reach.symbol AND correlation >= 0.5) AS links
FROM reach GROUP BY symbol"""

COINTEGRATED_PAIRS = f"""WITH {BARS},
hourly AS (
    SELECT symbol, date_trunc('hour', bar_time) AS hour, ln(arg_max(price, bar_time)) AS p FROM bars GROUP BY ALL),
paired AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.hour, a.p AS y, b.p AS x
    FROM hourly a JOIN hourly b ON a.hour = b.hour AND a.symbol < b.symbol),
lines AS (
    SELECT symbol_a, symbol_b, count(*) AS observations, regr_slope(y, x) AS hedge_ratio, regr_intercept(y, x) AS level
    FROM paired GROUP BY ALL HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y)),
residuals AS (
    SELECT *, y - level - hedge_ratio * x AS e, lag(e) OVER (PARTITION BY symbol_a, symbol_b ORDER BY hour) AS before
    FROM paired JOIN lines USING (symbol_a, symbol_b)),
fitted AS (
    SELECT *, sum(before * (e - before)) OVER pair / sum(before * before) OVER pair AS reversion
    FROM residuals WINDOW pair AS (PARTITION BY symbol_a, symbol_b) QUALIFY sum(e * e) OVER pair >= 1e-12),
tested AS (
    SELECT symbol_a, symbol_b, observations, hedge_ratio, reversion, sum(before * before) AS spread,
           sum((e - before - reversion * before) ** 2) AS errors
    FROM fitted GROUP BY ALL)
SELECT * EXCLUDE (spread, errors), reversion / sqrt(errors / (observations - 2) / spread) AS t_statistic
FROM tested WHERE errors >= 1e-12 AND t_statistic < -3.9"""

# Exact return distributions, used as the baseline for the approximate (sketch-based) job.
SORTED_RETURNS = f"""WITH {BARS}
SELECT bar_time::DATE AS trade_date, list(r ORDER BY r) FROM returns GROUP BY ROLLUP (trade_date) HAVING count(*) > 0"""
