"""Daily report built from the stocks and currencies tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.conversion import dollar_rates
from tickloom.analytics.series import daily_window, priced_bars
from tickloom.functions.times import DAY, utc_date
from tickloom.operators.as_of import join_rates_as_of
from tickloom.operators.candles import candle_aggregates
from tickloom.sources.workspace import materialize


def daily_report(
    bars: DataFrame, quotes: DataFrame, currency: str, span: int = 20
) -> DataFrame:
    """Report bar count, volume, close, ``span``-bar moving average and close in ``currency`` per symbol and day.

    The moving average crosses day boundaries and is null until ``span`` prices are available. The exchange rate is
    at most one day old.
    """
    newest_first = F.sort_array(
        F.collect_list(F.struct("bar_time", "bar_value")), asc=False
    )
    daily = materialize(
        priced_bars(bars)
        .groupBy("symbol", utc_date("bar_time").alias("trade_date"))
        .agg(
            *candle_aggregates("bar_time", "bar_value"),
            F.max("bar_time").alias("close_time"),
            F.slice(newest_first["bar_value"], 1, span).alias("last_prices"),
        )
    )
    prices_by_day = F.reverse(
        F.collect_list("last_prices").over(daily_window().rowsBetween(1 - span, 0))
    )
    with_last_prices = daily.withColumn(
        "last_prices", F.slice(F.flatten(prices_by_day), 1, span)
    )
    # Materialize this single pair's rates, or the as-of join would scan the full quotes table three times.
    rates = materialize(dollar_rates(quotes, [currency]))
    return join_rates_as_of(
        with_last_prices, "close_time", rates, [currency], DAY
    ).selectExpr(
        "symbol",
        "trade_date",
        "bars",
        "volume",
        "close_value",
        f"if(size(last_prices) = {span}, aggregate(last_prices, 0d, (a, b) -> a + b) / {span}, null) as middle_band",
        f"double(close_value) * exchange_rate as close_{currency.lower()}",
    )
