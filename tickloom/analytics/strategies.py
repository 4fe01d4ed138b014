"""Strategy backtesting and pattern search on historical bars."""

from math import gcd

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import chunk_bars, chunk_window, priced_bars
from tickloom.functions.numbers import relative_change
from tickloom.functions.times import WEEK, period_number
from tickloom.operators.sequences import CHUNK_ROWS, with_next

# Distances are compared at this precision, so identical patterns tie despite floating-point error.
_DISTANCE_TIE_TOLERANCE = 1e-10


def crossover_trades(
    bars: DataFrame, fast: int = 12, slow: int = 48, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the trades of a strategy that is long while the ``fast`` moving average is above the ``slow`` one.

    Entries and exits occur one bar after the signal changes. Open trades have null exit columns.
    """
    # Spark recomputes a sliding frame for every row, so build both averages from lags of one short rolling sum.
    window, stride = chunk_window(), gcd(fast, slow)
    chunks = chunk_bars(priced_bars(bars).drop("volume"), slow + 1, chunk_rows)
    rolling_sums = chunks.withColumn(
        "short_sum", F.sum("bar_value").over(window.rowsBetween(-stride, -1))
    )
    fast_mean, slow_mean = (
        sum(
            F.lag("short_sum", offset).over(window) for offset in range(0, span, stride)
        )
        / span
        for span in (fast, slow)
    )
    positions = rolling_sums.withColumn(
        "holding", (F.row_number().over(window) > slow) & (fast_mean > slow_mean)
    )
    crossovers = positions.withColumn(
        "held", F.lag("holding", 1, False).over(window)
    ).filter("own and holding != held")

    fills = crossovers.select("symbol", "bar_time", "bar_value", "holding")
    entries = with_next(
        fills, ["symbol"], "bar_time", period_number("bar_time", WEEK)
    ).filter("holding")
    return entries.select(
        "symbol",
        F.col("bar_time").alias("entry_time"),
        F.col("bar_value").alias("entry_value"),
        F.col("following.bar_time").alias("exit_time"),
        F.col("following.bar_value").alias("exit_value"),
        relative_change("bar_value", "following.bar_value").alias("trade_return"),
    )


def pattern_search(
    bars: DataFrame, symbol: str, length: int = 24, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Find each symbol's subsequence that best matches the latest ``length`` bars of ``symbol``.

    Uses Euclidean distance between z-normalised prices, so level and scale don't matter. Subsequences that overlap
    the pattern are excluded, and ties go to the earliest match. Returns no rows if the pattern is too short or constant.
    """
    prices = priced_bars(bars).drop("volume")
    is_query_symbol = F.col("symbol") == symbol
    latest_bars = (
        prices.filter(is_query_symbol).orderBy(F.desc("bar_time")).limit(length)
    )
    pattern_bars = latest_bars.select(F.unix_micros("bar_time"), "bar_value").collect()
    pattern = np.array([value for _, value in pattern_bars])
    if len(pattern) == length and np.ptp(pattern) > 0:
        z_scores = (pattern - pattern.mean()) / pattern.std()
        candidates = prices.filter(
            ~is_query_symbol | (F.unix_micros("bar_time") < pattern_bars[-1][0])
        )
    else:
        z_scores, candidates = np.zeros(length), prices.limit(0)

    # Both the pattern and the lag columns below are ordered newest first.
    window = chunk_window()
    value_cols = [f"value_{offset}" for offset in range(length)]
    subsequences = chunk_bars(candidates, length - 1, chunk_rows).select(
        "symbol",
        "own",
        F.lag("bar_time", length - 1).over(window).alias("first_time"),
        F.col("bar_time").alias("last_time"),
        *(
            F.lag("bar_value", offset).over(window).cast("double").alias(name)
            for offset, name in enumerate(value_cols)
        ),
    )
    sum_of_squares = " + ".join(
        f"({name} - mean) * ({name} - mean)" for name in value_cols
    )
    diffs = [
        f"(({name} - mean) * scale - {target!r}d)"
        for name, target in zip(value_cols, z_scores.tolist())
    ]
    return (
        subsequences.filter("own and first_time is not null")
        .withColumn("mean", F.expr(f"({' + '.join(value_cols)}) / {length}"))
        .withColumn("scale", F.expr(f"sqrt(try_divide({length}, {sum_of_squares}))"))
        .withColumn(
            "distance",
            F.expr(f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"),
        )
        .withColumn(
            "match",
            F.expr(
                f"struct(rint(distance / {_DISTANCE_TIE_TOLERANCE}), first_time, last_time, distance)"
            ),
        )
        .groupBy("symbol")
        .agg(F.expr("min(match) filter (where distance is not null) as best"))
        .filter("best is not null")
        .select("symbol", "best.first_time", "best.last_time", "best.distance")
    )
