"""OHLCV candles, daily returns and cumulative intraday metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import daily_window, daily_bars, priced_bars
from tickloom.functions.numbers import is_finite_positive, relative_change
from tickloom.functions.times import (
    DAY,
    FIRST_MONDAY,
    HOUR,
    QUARTER_HOUR,
    WEEK,
    period_start,
    utc_date,
)
from tickloom.operators.candles import candle_aggregates, volume_weighted_mean
from tickloom.operators.upserts import deduplicate_by_version


def candle_rollup(bars: DataFrame) -> DataFrame:
    """Aggregate bars into 15-minute, hourly, daily and weekly candles with VWAP, in one scan and one shuffle."""
    starts = {
        "15m": period_start("bar_time", QUARTER_HOUR),
        "1h": period_start("bar_time", HOUR),
        "1d": period_start("bar_time", DAY),
        "1w": period_start("bar_time", WEEK, FIRST_MONDAY),
    }
    periods = (
        F.struct(F.lit(name).alias("resolution"), start.alias("period_start"))
        for name, start in starts.items()
    )
    vwap = F.try_divide(*volume_weighted_mean("bar_value")).alias("vwap")
    return (
        priced_bars(bars)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "resolution", "period_start")
        .agg(*candle_aggregates("bar_time", "bar_value"), vwap)
        .selectExpr("* except (volume, vwap)", "volume", "vwap")
    )


def merged_daily_candles(archive: DataFrame, live_ticks: DataFrame) -> DataFrame:
    """Build daily candles from archived and live bars, preferring the live record when a bar is in both."""
    archived = archive.selectExpr(
        "symbol", "time", "value", "volume", "false", "archive_seq"
    )
    live = live_ticks.selectExpr(
        "symbol", "time", "value", "volume", "true as live", "msg_offset as place"
    )
    latest = deduplicate_by_version(
        live.union(archived).filter("time is not null"),
        ["symbol", "time"],
        ["live", "place"],
    )
    by_day = latest.filter(is_finite_positive("value")).groupBy(
        "symbol", utc_date("time").alias("trade_date")
    )
    return by_day.agg(
        *candle_aggregates("time", "value"), F.count_if("live").alias("live_bars")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily, overnight and intraday returns, plus the cumulative return since each symbol's first close."""
    window = daily_window()
    previous_close = F.lag("close_value").over(window)
    return daily_bars(bars).select(
        "symbol",
        "trade_date",
        F.lag("trade_date").over(window).alias("previous_date"),
        "close_value",
        relative_change(previous_close, "close_value").alias("daily_return"),
        relative_change(previous_close, "open_value").alias("overnight_return"),
        relative_change("open_value", "close_value").alias("intraday_return"),
        relative_change(F.first("close_value").over(window), "close_value").alias(
            "cumulative_return"
        ),
    )


def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute the running intraday volume, VWAP, high and low at each bar."""
    day_window = Window.partitionBy("symbol", utc_date("bar_time")).orderBy("bar_time")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    turnover, volume = (
        total.over(running_window) for total in volume_weighted_mean("bar_value")
    )
    return priced_bars(bars).select(
        "symbol",
        "bar_time",
        volume.alias("day_volume"),
        F.try_divide(turnover, volume).alias("vwap"),
        F.max("bar_value").over(running_window).alias("day_high"),
        F.min("bar_value").over(running_window).alias("day_low"),
    )
