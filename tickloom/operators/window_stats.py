"""Minimum, maximum and relative change of exchange rates per time window, for batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, relative_change
from tickloom.functions.times import format_interval
from tickloom.operators.ranges import filter_to_updated_periods
from tickloom.sources.schemas import ARRIVAL_ORDER, PAIR_COLUMNS

WINDOW_LENGTH = timedelta(minutes=15)
WATERMARK_DELAY = timedelta(minutes=15)

# Order quotes by event time, breaking ties by arrival order.
EVENT_ORDER = ("time", *ARRIVAL_ORDER)


def first_last_rates(order: Sequence[str]) -> tuple[Column, Column]:
    """Return aggregates for the first and last rate by ``order``. Null rates are not skipped."""
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return F.min_by("exchange_rate", sort_key), F.max_by("exchange_rate", sort_key)


def min_max_rates() -> list[Column]:
    """Return aggregates for the minimum and maximum rate, ignoring nulls."""
    return [
        F.min("exchange_rate").alias("min_exchange_rate"),
        F.max("exchange_rate").alias("max_exchange_rate"),
    ]


def rate_change(order: Sequence[str]) -> Column:
    """Return an aggregate for last rate / first rate - 1, computed in double precision and cast to float."""
    return relative_change(*first_last_rates(order)).cast("float").alias("change")


def aggregate_by_window(
    quotes: DataFrame,
    *measures: Column,
    length: timedelta = WINDOW_LENGTH,
    slide: timedelta | None = None
) -> DataFrame:
    """Aggregate quotes per pair and epoch-aligned window ``[start_time, end_time)``."""
    window = F.window("time", format_interval(length), format_interval(slide or length))
    aggregated = quotes.groupBy(*PAIR_COLUMNS, window).agg(*measures)
    bounds = [
        F.col("window.start").alias("start_time"),
        F.col("window.end").alias("end_time"),
    ]
    return aggregated.select(
        *PAIR_COLUMNS, *bounds, *aggregated.columns[-len(measures) :]
    )


def window_stats(
    quotes: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    length: timedelta = WINDOW_LENGTH,
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute the rows of the statistics table. ``order`` determines each window's first and last quote."""
    return aggregate_by_window(
        quotes, *min_max_rates(), rate_change(order), length=length, slide=slide
    )


def compare_arrival_and_event_order(quotes: DataFrame) -> DataFrame:
    """Compute each window's first rate, last rate and relative change in both arrival and event-time order."""
    first_arrived, last_arrived = first_last_rates(ARRIVAL_ORDER)
    first_quoted, last_quoted = first_last_rates(EVENT_ORDER)
    return aggregate_by_window(
        quotes.distinct(),
        F.count("*").alias("quotes"),
        first_arrived.alias("first_arrived"),
        last_arrived.alias("last_arrived"),
        first_quoted.alias("first_quoted"),
        last_quoted.alias("last_quoted"),
        relative_change(first_arrived, last_arrived).alias("arrival_change"),
        relative_change(first_quoted, last_quoted).alias("event_change"),
    ).drop("end_time")


def table_stats(currencies: DataFrame, *extra_measures: Column) -> DataFrame:
    """Compute window statistics for a keyed currencies table in event-time order, treating non-finite rates as null."""
    cleaned = currencies.withColumn("exchange_rate", finite_or_null("exchange_rate"))
    return aggregate_by_window(
        cleaned, *min_max_rates(), rate_change(["time"]), *extra_measures
    )


def recompute_updated_windows(currencies: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute statistics for only the windows affected by upserting ``updates`` into a keyed currencies table.

    ``action`` is ``updated`` if the window already had quotes, else ``inserted``. ``updates`` is read several times.
    """
    columns = [*PAIR_COLUMNS, "time", "exchange_rate"]
    affected = filter_to_updated_periods(
        currencies, updates, PAIR_COLUMNS, "time", WINDOW_LENGTH
    )
    combined = affected.select(*columns, F.lit(True).alias("stored")).union(
        updates.select(*columns, F.lit(False))
    )
    merged = combined.groupBy(*PAIR_COLUMNS, "time").agg(
        F.min_by("exchange_rate", "stored").alias("exchange_rate"),
        F.max("stored").alias("stored"),
    )
    return table_stats(
        merged, F.when(F.max("stored"), "updated").otherwise("inserted").alias("action")
    )
