"""Volatility, drawdown and tail risk metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import bar_returns, daily_window, priced_bars
from tickloom.functions.times import DAY, period_number, utc_date
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranks import quantile_bins, value_at_rank
from tickloom.operators.sequences import with_running_totals
from tickloom.sources.workspace import materialize

TRADING_DAYS_PER_YEAR = 252

# Limits the rank error of percentile_approx to 1 / 4,000 of the row count.
_QUANTILE_ACCURACY = 4_000


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility and its annualised value over the trailing five days."""
    daily = (
        bar_returns(bars)
        .groupBy("symbol", utc_date("bar_time").alias("trade_date"))
        .agg(
            F.count("*").alias("observations"),
            F.expr("sum(log_return * log_return) as variance"),
        )
    )
    window = daily_window().rowsBetween(-4, 0)
    annualized = F.when(
        F.count("*").over(window) == 5,
        F.sqrt(TRADING_DAYS_PER_YEAR * F.avg("variance").over(window)),
    )
    return daily.withColumns(
        {"volatility": F.sqrt("variance"), "annualized_5d": annualized}
    ).drop("variance")


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times."""
    prices = priced_bars(bars).drop("volume")
    peaks = with_running_totals(
        prices,
        ["symbol"],
        ["bar_time"],
        period_number("bar_time", DAY),
        peak=(F.max, F.col("bar_value")),
    )
    drawdowns = peaks.groupBy("symbol").agg(
        F.expr("min(struct(bar_value / peak - 1 as fall, bar_time, peak)) as worst")
    )
    troughs = drawdowns.selectExpr(
        "symbol",
        "abs(worst.fall) as max_drawdown",
        "worst.bar_time as trough",
        "worst.peak",
    )
    return (
        lookup_join(prices, troughs, ["symbol"])
        .filter("bar_value >= peak")
        .groupBy("symbol", "max_drawdown")
        .agg(
            F.expr("min(bar_time) filter (where max_drawdown > 0) as peak_time"),
            F.expr("min(trough) filter (where max_drawdown > 0) as trough_time"),
            F.expr(
                "min(bar_time) filter (where max_drawdown > 0 and bar_time > trough) as recovery_time"
            ),
        )
    )


def value_at_risk(
    bars: DataFrame, confidences: Sequence[int] = (95, 99), min_returns: int = 100
) -> DataFrame:
    """Compute historical value at risk and expected shortfall per symbol and confidence level (in percent)."""
    tail_probabilities = [(100 - confidence) / 100 for confidence in confidences]
    return (
        quantile_bins(
            materialize(bar_returns(bars)), ["symbol"], "log_return", tail_probabilities
        )
        .filter(F.col("observations") >= min_returns)
        .withColumn("confidence", F.explode(F.lit(list(confidences))))
        .withColumn("tail", F.expr("(observations * (100 - confidence) + 99) div 100"))
        .filter("tail between first_rank and last_rank")
        .withColumn("cutoff", value_at_rank(F.col("tail")))
        .selectExpr(
            "symbol",
            "confidence",
            "observations",
            "0 - cutoff as value_at_risk",
            "0 - (sum_before + (tail - first_rank + 1) * cutoff) / tail as expected_shortfall",
        )
    )


def return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of all symbols' returns per date, plus an overall row with a null date."""
    quantiles = F.percentile_approx(
        "log_return",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    returns = bar_returns(bars).withColumn("trade_date", utc_date("bar_time"))
    return returns.rollup("trade_date").agg(
        F.count("*").alias("observations"),
        *(
            quantiles[index].alias(f"p{percentile:02d}")
            for index, percentile in enumerate(percentiles)
        ),
    )
