"""Data quality checks and gap filling for stored bars and quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import (
    chunk_bars,
    chunk_window,
    priced_bars,
    valid_quotes,
)
from tickloom.functions.times import (
    BAR_LENGTH,
    HOUR,
    QUARTER_HOUR,
    micros,
    micros_between,
    period_number,
    shift_timestamp,
    utc_date,
)
from tickloom.operators.projections import with_columns_evaluated_once
from tickloom.operators.sequences import CHUNK_ROWS, find_runs
from tickloom.sources.schemas import PAIR_COLUMNS


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find intraday gaps between each symbol's priced bars and count the grid points missing in each gap."""
    gaps = _with_next_time(bars).filter(
        micros_between("bar_time", "next_time") > micros(BAR_LENGTH)
    )
    return gaps.select(
        "symbol",
        F.col("bar_time").alias("last_before"),
        F.col("next_time").alias("first_after"),
        (_last_grid_index_before("next_time") - period_number("bar_time", BAR_LENGTH))
        .cast("int")
        .alias("missing_bars"),
    )


def grid_fill(bars: DataFrame) -> DataFrame:
    """Resample to a regular grid between each day's first and last priced bar, forward-filling missing prices."""
    last_index = F.coalesce(
        _last_grid_index_before("next_time"), period_number("bar_time", BAR_LENGTH)
    )
    spans = _with_next_time(bars).withColumns(
        {"first_mark": _last_grid_index_before("bar_time") + 1, "last_mark": last_index}
    )
    grid = spans.filter("first_mark <= last_mark").withColumn(
        "mark", F.explode(F.sequence("first_mark", "last_mark"))
    )
    return grid.withColumn(
        "grid_time", F.timestamp_micros(F.col("mark") * micros(BAR_LENGTH))
    ).selectExpr(
        "symbol",
        "grid_time",
        "bar_time as source_time",
        "bar_value",
        "if(bar_time < grid_time, 0, volume) as volume",
        "bar_time < grid_time as filled",
    )


def _with_next_time(bars: DataFrame) -> DataFrame:
    intraday_window = Window.partitionBy("symbol", utc_date("bar_time")).orderBy(
        "bar_time"
    )
    return priced_bars(bars).withColumn(
        "next_time", F.lead("bar_time").over(intraday_window)
    )


def _last_grid_index_before(time_col: str) -> Column:
    return period_number(shift_timestamp(time_col, -timedelta.resolution), BAR_LENGTH)


def price_spikes(
    bars: DataFrame,
    radius: int = 5,
    mad_threshold: float = 5.0,
    min_move: float = 0.01,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Detect price outliers with a Hampel filter over each bar and the ``radius`` bars on either side.

    A bar is flagged if its distance from the window median exceeds both ``mad_threshold`` median absolute deviations
    and ``min_move`` times the median.
    """
    # Evaluate each centred window at its last bar, so chunks need a lookback but no lookahead.
    chunks = chunk_bars(priced_bars(bars).drop("volume"), 2 * radius, chunk_rows)
    window = chunk_window()
    neighbourhoods = chunks.select(
        "symbol",
        "own",
        F.lag("bar_time", radius).over(window).alias("bar_time"),
        F.array(
            *(
                F.lag("bar_value", offset).over(window)
                for offset in range(2 * radius + 1)
            )
        ).alias("around"),
    ).filter(f"own and around[{2 * radius}] is not null")

    with_median = with_columns_evaluated_once(
        neighbourhoods,
        bar_value=F.col("around")[radius],
        median_value=F.sort_array("around")[radius].cast("double"),
    )
    median = F.col("median_value")
    deviation = F.abs(F.col("bar_value") - median)
    window_deviations = F.transform("around", lambda value: F.abs(value - median))
    return (
        with_median.filter(deviation > min_move * median)
        .withColumn("median_deviation", F.sort_array(window_deviations)[radius])
        .filter(deviation > mad_threshold * F.col("median_deviation"))
        .drop("own", "around")
    )


def frozen_rates(
    quotes: DataFrame, min_quotes: int = 5, min_duration: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Find runs of consecutive quotes with an identical rate, along with the ``next_rate`` that ended each run."""
    hour = period_number("quote_time", HOUR)
    runs = find_runs(
        valid_quotes(quotes),
        PAIR_COLUMNS,
        "quote_time",
        hour,
        ["exchange_rate"],
        min_quotes,
    )
    return runs.filter(
        micros_between("first.quote_time", "last.quote_time") >= micros(min_duration)
    ).selectExpr(
        *PAIR_COLUMNS,
        "first.quote_time as first_time",
        "last.quote_time as last_time",
        "first.exchange_rate as exchange_rate",
        "length as quotes",
        "following.exchange_rate as next_rate",
    )
