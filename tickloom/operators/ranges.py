"""Time-range pruning of historical data to the rows that a batch of updates can affect."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, micros, period_number, shift_timestamp


def collect_epoch_days(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> set[int]:
    """Collect the distinct UTC epoch days within ``margin`` of any row. The date range bounds the result size."""
    days = F.sequence(
        period_number(shift_timestamp(time_col, -margin), DAY),
        period_number(shift_timestamp(time_col, margin), DAY),
    )
    return {day for (day,) in df.select(F.explode(days)).distinct().collect()}


def time_range_filter(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter for the time range of ``df``, padded by ``margin``. Its literal bounds enable data skipping."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return F.lit(False)
    bounds = min_micros - micros(margin), max_micros + micros(margin)
    return F.col(time_col).between(
        *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
    )


def filter_to_updated_periods(
    history: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period_length: timedelta,
) -> DataFrame:
    """Return the rows of ``history`` whose key and epoch-aligned period match a row of ``updates``."""
    period = period_number(time_col, period_length).alias("_period")
    candidates = history.filter(
        time_range_filter(updates, time_col, period_length)
    ).select("*", period)
    return candidates.join(
        updates.select(*keys, period).distinct(), [*keys, "_period"], "left_semi"
    ).drop("_period")
