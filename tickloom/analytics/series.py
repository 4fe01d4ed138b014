"""Base time series for the analytics: valid bars and quotes, returns and closing prices.

Bars have the columns ``symbol``, ``bar_time``, ``bar_value`` and ``volume``, and quotes have ``from_currency``,
``to_currency``, ``quote_time`` and ``exchange_rate``. Both are keyed by instrument and time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite_positive, log_return
from tickloom.functions.times import (
    BAR_LENGTH,
    DAY,
    micros_into_period,
    period_number,
    period_start,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.candles import candle_aggregates
from tickloom.operators.sequences import (
    assign_overlapping_chunks,
    assign_overlapping_periods,
)
from tickloom.sources.schemas import PAIR_COLUMNS


def priced_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars with a finite positive price."""
    return bars.filter(is_finite_positive("bar_value"))


def traded_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive volume, regardless of price."""
    return bars.filter("volume > 0").select("symbol", "bar_time", "volume")


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to quotes with a finite positive rate."""
    return quotes.filter(is_finite_positive("exchange_rate"))


def bar_returns(bars: DataFrame, lags: int = 0) -> DataFrame:
    """Compute the ``log_return`` between priced bars exactly one bar length apart, skipping overnight and other gaps.

    ``lag_1``, ``lag_2``, etc. hold the preceding returns and are null from the first gap onwards. Each window partition
    holds one day of a symbol's bars with the same grid offset, so it has at most 300 rows.
    """
    prices = priced_bars(bars).select("symbol", "bar_time", "bar_value")
    window = Window.partitionBy(
        "symbol", "period", micros_into_period("bar_time", BAR_LENGTH)
    ).orderBy("bar_time")
    values = [F.col("bar_value")]
    for offset in range(1, lags + 2):
        is_contiguous = F.lag("bar_time", offset).over(window) == shift_timestamp(
            "bar_time", -offset * BAR_LENGTH
        )
        values.append(F.when(is_contiguous, F.lag("bar_value", offset).over(window)))

    names = ["log_return", *(f"lag_{lag}" for lag in range(1, lags + 1))]
    returns = [
        log_return(old, new).alias(name)
        for name, new, old in zip(names, values, values[1:])
    ]
    periods = assign_overlapping_periods(
        prices, "bar_time", DAY, (lags + 1) * BAR_LENGTH
    )
    return (
        periods.select("symbol", "bar_time", "own", *returns)
        .filter("own and log_return is not null")
        .drop("own")
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one candle per symbol and UTC ``trade_date``.

    At one row per day, a symbol's history fits in a single window partition.
    """
    grouped = priced_bars(bars).groupBy(
        "symbol", utc_date("bar_time").alias("trade_date")
    )
    return grouped.agg(*candle_aggregates("bar_time", "bar_value"))


def daily_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def bar_closes(bars: DataFrame, interval: timedelta) -> DataFrame:
    """Return each symbol's last price as ``close`` per epoch-aligned period beginning at ``start_time``."""
    grouped = priced_bars(bars).groupBy(
        "symbol", period_start("bar_time", interval).alias("start_time")
    )
    return grouped.agg(F.max_by("bar_value", "bar_time").alias("close"))


def quote_closes(quotes: DataFrame, interval: timedelta) -> DataFrame:
    """Return each pair's last rate as ``close`` per epoch-aligned period beginning at ``start_time``."""
    grouped = valid_quotes(quotes).groupBy(
        *PAIR_COLUMNS, period_start("quote_time", interval).alias("start_time")
    )
    return grouped.agg(F.max_by("exchange_rate", "quote_time").alias("close"))


def chunk_bars(bars: DataFrame, lookback: int, chunk_rows: int) -> DataFrame:
    """Split each symbol's history into overlapping chunks that include the preceding ``lookback`` bars."""
    return assign_overlapping_chunks(
        bars, ["symbol"], period_number("bar_time", DAY), lookback, chunk_rows
    )


def chunk_window() -> WindowSpec:
    """Return a window over each chunk from :func:`chunk_bars`, ordered by bar time."""
    return Window.partitionBy("symbol", "chunk").orderBy("bar_time")
