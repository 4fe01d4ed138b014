"""Exchange rate metrics per currency pair."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.analytics.series import valid_quotes
from tickloom.functions.numbers import is_finite_positive, relative_change
from tickloom.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    micros,
    micros_between,
    micros_into_period,
    period_number,
    period_start,
    utc_date,
)
from tickloom.operators.candles import ohlc_aggregates
from tickloom.operators.payloads import validate_fx
from tickloom.operators.ranks import quantile_bins, value_at_rank
from tickloom.operators.sequences import assign_blocks, with_next
from tickloom.sources.schemas import PAIR_COLUMNS
from tickloom.sources.workspace import materialize


def time_weighted_rates(
    quotes: DataFrame, max_duration: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute each pair's daily OHLC candle and time-weighted average rate.

    A quote is weighted by the time until the next one, capped at ``max_duration`` and at midnight to exclude outages.
    """
    blocks = assign_blocks(valid_quotes(quotes), PAIR_COLUMNS, "quote_time", DAY)
    until_midnight = micros(DAY) - micros_into_period("quote_time", DAY)
    duration = F.least(
        micros_between("quote_time", "following.quote_time"),
        F.lit(micros(max_duration)),
        until_midnight,
    )
    return (
        with_next(blocks, PAIR_COLUMNS, "quote_time", F.col("block"))
        .withColumn("held", duration)
        .groupBy(*PAIR_COLUMNS, utc_date("quote_time").alias("quote_date"))
        .agg(
            *ohlc_aggregates("quote_time", "exchange_rate", "rate"),
            F.expr("sum(held) / 1e6 as covered_seconds"),
            F.expr("sum(double(exchange_rate) * held) / sum(held) as average_rate"),
        )
        .withColumn(
            "average_rate", F.expr("least(greatest(average_rate, low_rate), high_rate)")
        )
    )


def trailing_range(quotes: DataFrame, hours: int = 24) -> DataFrame:
    """For each quote, compute its pair's quote count, min, max and relative change over the trailing ``hours``.

    A sliding range frame would rescan a day of quotes for every row. To keep the work per quote constant, the window
    is assembled from three parts: the current clock hour up to the quote, the preceding full hours, and the remainder
    of the hour in which the window starts. Skewed hours are split into blocks across several tasks.
    """
    bucketed = valid_quotes(quotes).withColumns(
        {
            "hour": period_number("quote_time", HOUR),
            "moment": micros_into_period("quote_time", HOUR),
        }
    )
    measures = [
        "1L as quotes",
        "exchange_rate as low",
        "exchange_rate as high",
        "exchange_rate as opening",
    ]
    current = bucketed.selectExpr(
        *PAIR_COLUMNS, "hour", "moment", "'own' as part", *measures, "quote_time"
    )
    expiring = bucketed.selectExpr(
        *PAIR_COLUMNS,
        f"hour + {hours} as hour",
        "moment",
        "'leaving' as part",
        *measures,
    )
    parts = current.unionByName(
        expiring.unionByName(_preceding_hour_aggregates(bucketed, hours)),
        allowMissingColumns=True,
    )
    timestamp = F.timestamp_micros(
        F.col("hour") * micros(HOUR) + F.greatest("moment", F.lit(0))
    )
    parts = assign_blocks(
        parts.withColumn("instant", timestamp), PAIR_COLUMNS, "instant", HOUR
    )
    parts = parts.unionByName(
        _block_boundary_aggregates(parts), allowMissingColumns=True
    )

    # On ties 'leaving' sorts before 'own', so a quote exactly at the start of the window is excluded.
    block_window = Window.partitionBy(*PAIR_COLUMNS, "hour", "block")
    preceding = block_window.orderBy("moment", "part").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following = block_window.orderBy(F.desc("moment"), F.desc("part")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    names = ("quotes", "low", "high", "opening")
    is_expiring = F.col("part") == "leaving"
    newer = {name: F.when(~is_expiring, F.col(name)) for name in names}
    older = {name: F.when(is_expiring, F.col(name)) for name in names}

    open_rate = F.coalesce(
        F.last(older["opening"], True).over(following),
        F.first(newer["opening"], True).over(preceding),
    )
    return parts.select(
        *PAIR_COLUMNS,
        "quote_time",
        (
            F.sum(newer["quotes"]).over(preceding)
            + F.sum(F.zeroifnull(older["quotes"])).over(following)
        ).alias("quotes"),
        F.least(
            F.min(newer["low"]).over(preceding), F.min(older["low"]).over(following)
        ).alias("min_exchange_rate"),
        F.greatest(
            F.max(newer["high"]).over(preceding), F.max(older["high"]).over(following)
        ).alias("max_exchange_rate"),
        relative_change(open_rate, "opening").alias("change"),
    ).filter("quote_time is not null")


def _block_boundary_aggregates(parts: DataFrame) -> DataFrame:
    """Build boundary rows that give each block the aggregates of the other blocks in its hour.

    The leading row covers non-expiring rows in earlier blocks; the trailing row covers expiring rows in later blocks.
    """
    hour_window = Window.partitionBy(*PAIR_COLUMNS, "hour").orderBy("block")
    is_expiring = F.col("part") == "leaving"
    boundaries = [
        (
            "whole",
            -1,
            ~is_expiring,
            hour_window.rowsBetween(Window.unboundedPreceding, -1),
        ),
        (
            "leaving",
            micros(HOUR),
            is_expiring,
            hour_window.rowsBetween(1, Window.unboundedFollowing),
        ),
    ]
    agg_funcs = {"quotes": F.sum, "low": F.min, "high": F.max, "first": F.min}
    parts = parts.withColumn(
        "first", F.when(F.isnotnull("opening"), F.struct("moment", "opening"))
    )

    def aggregate_part(part: str, condition: Column) -> Column:
        return F.struct(
            *(
                agg(F.when(condition, F.col(name))).alias(name)
                for name, agg in agg_funcs.items()
            )
        ).alias(part)

    def build_boundary(part: str, offset: int, frame: WindowSpec) -> Column:
        totals = (
            agg(f"{part}.{name}").over(frame).alias(name)
            for name, agg in agg_funcs.items()
        )
        return F.struct(
            F.lit(part).alias("part"),
            F.lit(offset).cast("bigint").alias("moment"),
            *totals,
        )

    blocks = parts.groupBy(*PAIR_COLUMNS, "hour", "block").agg(
        *(aggregate_part(part, condition) for part, _, condition, _ in boundaries)
    )
    with_boundaries = blocks.withColumn(
        "carries",
        F.array(
            *(
                build_boundary(part, offset, frame)
                for part, offset, _, frame in boundaries
            )
        ),
    )
    rows = with_boundaries.select(
        *PAIR_COLUMNS, "hour", "block", F.inline("carries")
    ).filter("quotes is not null")
    return rows.withColumn("opening", F.col("first.opening")).drop("first")


def _preceding_hour_aggregates(quotes: DataFrame, hours: int) -> DataFrame:
    """For each hour with quotes, aggregate the preceding ``hours - 1`` clock hours into one row that sorts first."""
    hourly = quotes.groupBy(*PAIR_COLUMNS, "hour").agg(
        F.count("*").alias("quotes"),
        *ohlc_aggregates("quote_time", "exchange_rate", "rate"),
    )
    preceding = (
        Window.partitionBy(*PAIR_COLUMNS).orderBy("hour").rangeBetween(1 - hours, -1)
    )
    return hourly.select(
        *PAIR_COLUMNS,
        "hour",
        F.lit(-1).alias("moment"),
        F.lit("whole").alias("part"),
        F.sum("quotes").over(preceding).alias("quotes"),
        F.min("low_rate").over(preceding).alias("low"),
        F.max("high_rate").over(preceding).alias("high"),
        F.first("open_rate").over(preceding).alias("opening"),
    )


def bid_ask_spreads(fx_polls: DataFrame) -> DataFrame:
    """Compute quote counts and the median and maximum spread in bps per requested pair and clock hour.

    Crossed quotes are counted but excluded from the spread statistics.
    """
    keys = [*PAIR_COLUMNS, "hour_start"]
    valid_polls = (
        validate_fx(fx_polls)
        .filter("reason is null")
        .withColumn("hour_start", period_start("polled_at", HOUR))
    )
    prices = valid_polls.select("poll_seq", *keys, "quote.bid", "quote.ask")
    spread = F.expr("if(bid <= ask, 10000 * (ask - bid) / ((bid + ask) / 2), null)")
    valid_prices = prices.filter(
        is_finite_positive("bid") & is_finite_positive("ask")
    ).distinct()
    spreads = materialize(
        valid_prices.select("poll_seq", *keys, spread.alias("spread"))
    )

    middle = [
        F.max(value_at_rank(F.expr(rank)))
        for rank in ("(observations + 1) div 2", "observations div 2 + 1")
    ]
    bins = quantile_bins(spreads.filter("spread is not null"), keys, "spread", [0.5])
    medians = bins.groupBy(*keys).agg(
        ((middle[0] + middle[1]) / 2).alias("median_spread")
    )
    totals = spreads.groupBy(*keys).agg(
        F.count("*").alias("quotes"),
        F.expr("count_if(spread is null) as crossed"),
        F.max("spread").alias("max_spread"),
    )
    return totals.join(medians, keys, "left").select(
        *keys, "quotes", "crossed", "median_spread", "max_spread"
    )
