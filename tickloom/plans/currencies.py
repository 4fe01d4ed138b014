"""Exchange rate analytics, including stock price conversion and FX sensitivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import conversion, currency_graph, quality, rates
from tickloom.plans.context import DEFAULT_CURRENCIES
from tickloom.sources.datasets import DataFolder


def fx_frozen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which consecutive quotes for a currency pair have exactly the same rate."""
    return quality.frozen_rates(_quotes(spark, data_dir))


def fx_time_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily OHLC and time-weighted average rate per currency pair."""
    return rates.time_weighted_rates(_quotes(spark, data_dir))


def fx_trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's rolling 24-hour minimum, maximum and relative change at every quote."""
    return rates.trailing_range(_quotes(spark, data_dir))


def fx_bid_ask_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly bid-ask spreads per pair from raw responses, since messages omit the bid and ask."""
    return rates.bid_ask_spreads(DataFolder(spark, data_dir).read("fx_polls"))


def fx_cross_rates(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = DEFAULT_CURRENCIES
) -> DataFrame:
    """Compute cross rates via USD from each of ``currencies`` to all others, alongside the direct quotes."""
    return currency_graph.cross_rates(_quotes(spark, data_dir), currencies)


def fx_triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangular arbitrage opportunities: three-currency cycles whose rate product implies a profit."""
    return currency_graph.triangular_arbitrage(_quotes(spark, data_dir))


def fx_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's shortest conversion path from USD to every reachable currency, with its best rate."""
    return currency_graph.conversion_routes(_quotes(spark, data_dir))


def fx_consistent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily USD rate per currency that best fits all quoted pairs jointly."""
    return currency_graph.consistent_values(_quotes(spark, data_dir))


def stock_prices_in_currencies(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = DEFAULT_CURRENCIES
) -> DataFrame:
    """Convert every stock bar's price to each of ``currencies`` using the exchange rate as of the bar time."""
    return conversion.prices_in_currencies(
        _bars(spark, data_dir), _quotes(spark, data_dir), currencies
    )


def stock_fx_sensitivity(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = DEFAULT_CURRENCIES
) -> DataFrame:
    """Regress each symbol's hourly returns on the returns of USD against each of ``currencies``."""
    return conversion.fx_sensitivity(
        _bars(spark, data_dir), _quotes(spark, data_dir), currencies
    )


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("stored_stocks")


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("stored_currencies")
