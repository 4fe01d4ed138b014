"""Analytics on each symbol's stored bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import candles, indicators, quality, risk, splits, strategies
from tickloom.plans.context import DEFAULT_SYMBOL
from tickloom.sources.datasets import DataFolder


def stock_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps where a symbol has no valid bars, so they can be refetched."""
    return quality.bar_gaps(_bars(spark, data_dir))


def stock_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol to a five-minute grid, forward-filling prices for missing bars."""
    return quality.grid_fill(_bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers relative to a centred rolling median."""
    return quality.price_spikes(_bars(spark, data_dir))


def stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and reverse splits from the stored prices."""
    return splits.find_splits(_bars(spark, data_dir))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust bar prices so that returns can be computed across splits."""
    return splits.adjust_for_splits(
        _bars(spark, data_dir), stock_splits(spark, data_dir)
    )


def stock_candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars into 15-minute, hourly, daily and weekly candles."""
    return candles.candle_rollup(_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, overnight, intraday and cumulative returns per symbol."""
    return candles.daily_returns(_bars(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday volume-weighted average price, volume, high and low at each bar."""
    return candles.running_vwap(_bars(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average with bands two standard deviations above and below it."""
    return indicators.bollinger_bands(_bars(spark, data_dir))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs, their difference (MACD) and its 9-bar signal line."""
    return indicators.macd(_bars(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed 14-bar relative strength index (RSI)."""
    return indicators.relative_strength(_bars(spark, data_dir))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with at least five times the symbol's trailing average volume for that time of day."""
    return indicators.unusual_volume(_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily and annualised five-day volatility from five-minute returns."""
    return risk.realized_volatility(_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and its recovery time."""
    return risk.max_drawdown(_bars(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's historical five-minute value at risk and expected shortfall at 95% and 99%."""
    return risk.value_at_risk(_bars(spark, data_dir))


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trades from going long while its 12-bar moving average is above its 48-bar average."""
    return strategies.crossover_trades(_bars(spark, data_dir))


def price_pattern_search(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """For each symbol, find the price window most similar to the latest two hours of ``symbol``."""
    return strategies.pattern_search(_bars(spark, data_dir), symbol)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("stored_stocks")
