"""A chronological train/test split that holds out the latest dates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import bar_returns, priced_bars
from tickloom.functions.times import BAR_LENGTH, DAY, micros, period_number

HELD_OUT_PERCENT = 20


class Holdout:
    """The holdout period: the last ``percent`` of the distinct dates in ``bars``, rounded up."""

    def __init__(self, bars: DataFrame, percent: int = HELD_OUT_PERCENT) -> None:
        days = bars.agg(
            F.sort_array(F.collect_set(period_number("bar_time", DAY))).alias("days")
        )
        first_day = days.selectExpr(
            f"get(days, size(days) - int((size(days) * {percent} + 99) div 100))"
        ).first()[0]
        self._start = (first_day or 0) * micros(DAY)

    def covers(self, lookback: timedelta = timedelta(0)) -> Column:
        """Return whether ``bar_time`` is in the holdout period or at most ``lookback`` before it."""
        return F.col("bar_time") >= F.timestamp_micros(
            F.lit(self._start - micros(lookback))
        )


def train_test_split_returns(bars: DataFrame, lags: int) -> tuple[DataFrame, DataFrame]:
    """Split returns and their ``lags`` into train and test sets by date. Each set reads only the bars it needs."""
    holdout = Holdout(priced_bars(bars))
    test_df = bar_returns(
        bars.filter(holdout.covers((lags + 1) * BAR_LENGTH)), lags
    ).filter(holdout.covers())
    return bar_returns(bars.filter(~holdout.covers()), lags), test_df
