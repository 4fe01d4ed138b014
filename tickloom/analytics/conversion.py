"""Currency conversion and FX sensitivity of stock prices."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import (
    bar_closes,
    priced_bars,
    quote_closes,
    valid_quotes,
)
from tickloom.functions.numbers import correlation, log_return, slope
from tickloom.functions.times import DAY, HOUR, shift_timestamp
from tickloom.operators.as_of import join_rates_as_of
from tickloom.operators.joins import lookup_join
from tickloom.sources.schemas import PRICE_CURRENCY


def prices_in_currencies(
    bars: DataFrame,
    quotes: DataFrame,
    currencies: Sequence[str],
    max_age: timedelta = DAY,
) -> DataFrame:
    """Convert bar prices to each of ``currencies`` with an as-of join; null if no quote is within ``max_age``."""
    rates = dollar_rates(quotes, currencies)
    bars_with_rates = join_rates_as_of(
        priced_bars(bars).drop("volume"), "bar_time", rates, currencies, max_age
    )
    converted_expr = "double(bar_value) * exchange_rate as converted_value"
    return bars_with_rates.selectExpr(
        "symbol", "bar_time", "currency", "quote_time", "exchange_rate", converted_expr
    )


def fx_sensitivity(
    bars: DataFrame, quotes: DataFrame, currencies: Sequence[str], min_hours: int = 5
) -> DataFrame:
    """Regress each symbol's hourly returns on those of each USD exchange rate, returning slope and correlation."""
    rates = quote_closes(_dollar_quotes(quotes, currencies), HOUR).withColumnRenamed(
        "to_currency", "currency"
    )
    joined_returns = lookup_join(
        _hourly_returns(bar_closes(bars, HOUR), "symbol"),
        _hourly_returns(rates, "currency"),
        ["start_time"],
    )
    regression_stats = joined_returns.groupBy("symbol", "currency").agg(
        F.count("*").alias("observations"),
        slope("symbol_return", "currency_return").alias("slope"),
        correlation("symbol_return", "currency_return").alias("correlation"),
    )
    return regression_stats.filter(F.col("observations") >= min_hours)


def dollar_rates(quotes: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Return valid quotes from USD to ``currencies`` as ``currency``, ``quote_time`` and ``exchange_rate``."""
    rates = valid_quotes(_dollar_quotes(quotes, currencies))
    return rates.selectExpr("to_currency as currency", "quote_time", "exchange_rate")


def _dollar_quotes(quotes: DataFrame, currencies: Sequence[str]) -> DataFrame:
    return quotes.filter(
        (F.col("from_currency") == PRICE_CURRENCY)
        & F.col("to_currency").isin(*currencies)
    )


def _hourly_returns(closes: DataFrame, key: str) -> DataFrame:
    """Compute ``<key>_return``, the log return between closes of consecutive hours, skipping gaps."""
    window = Window.partitionBy(key).orderBy("start_time")
    is_consecutive = F.lag("start_time").over(window) == shift_timestamp(
        "start_time", -HOUR
    )
    hourly_return = F.when(
        is_consecutive, log_return(F.lag("close").over(window), "close")
    )
    return closes.select(
        key, "start_time", hourly_return.alias(f"{key}_return")
    ).dropna()
