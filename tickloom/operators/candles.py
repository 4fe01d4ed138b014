"""Aggregate expressions for OHLCV candles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def traded_volume() -> Column:
    """Return a bar's ``volume``, treating null and negative values as 0."""
    return F.greatest("volume", F.lit(0))


def volume_weighted_mean(value_col: str) -> tuple[Column, Column]:
    """Return aggregates for the numerator and denominator of the volume-weighted mean of ``value_col``."""
    return F.sum(F.col(value_col).cast("double") * traded_volume()), F.sum(
        traded_volume()
    )


def ohlc_aggregates(
    time_col: str, value_col: str, suffix: str = "value"
) -> list[Column]:
    """Return the aggregates ``open_<suffix>``, ``high_<suffix>``, ``low_<suffix>`` and ``close_<suffix>``."""
    return [
        F.min_by(value_col, time_col).alias(f"open_{suffix}"),
        F.max(value_col).alias(f"high_{suffix}"),
        F.min(value_col).alias(f"low_{suffix}"),
        F.max_by(value_col, time_col).alias(f"close_{suffix}"),
    ]


def candle_aggregates(time_col: str, value_col: str) -> list[Column]:
    """Return aggregates for the OHLC prices, the traded ``volume`` and the number of ``bars``."""
    return [
        *ohlc_aggregates(time_col, value_col),
        F.sum(traded_volume()).alias("volume"),
        F.count(value_col).alias("bars"),
    ]
