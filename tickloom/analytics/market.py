"""Cross-sectional market analytics: top movers, index breadth, betas and momentum."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import bar_returns, daily_window, daily_bars
from tickloom.functions.numbers import correlation, relative_change, slope
from tickloom.functions.times import DAY, period_number
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranks import with_rank
from tickloom.operators.sequences import with_running_totals
from tickloom.sources.workspace import materialize

INDEX_BASE = 100

# Approximate floating-point error from subtracting a symbol's own return from the market total.
_CANCELLATION_TOLERANCE = 1e-15


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top symbols by ``gain``, ``loss`` and ``volume``, breaking ties alphabetically."""
    change = relative_change(F.lag("close_value").over(daily_window()), "close_value")
    scores = (
        daily_bars(bars)
        .withColumn("change", change)
        .selectExpr(
            "trade_date",
            "symbol",
            "stack(2, if(change > 0, 'gain', 'loss'), change, 'volume', double(volume)) as (board, score)",
        )
        .filter("score != 0")
    )
    # Spark also applies the rank limit before the shuffle, so each task only sends its local top N per board.
    rank = F.row_number().over(
        Window.partitionBy("trade_date", "board").orderBy(
            F.abs("score").desc(), "symbol"
        )
    )
    ranked = scores.select(
        "trade_date", "board", rank.alias("place"), "symbol", "score"
    )
    return ranked.filter(F.col("place") <= top_n)


def index_breadth(bars: DataFrame) -> DataFrame:
    """Compute an equal-weighted index and the number of advancing and declining symbols at each bar time."""
    breadth = (
        bar_returns(bars)
        .groupBy("bar_time")
        .agg(
            F.count("*").alias("symbols"),
            F.expr("count_if(log_return > 0) as advancers"),
            F.expr("count_if(log_return < 0) as decliners"),
            F.avg("log_return").alias("mean_return"),
        )
    )
    cumulative = with_running_totals(
        materialize(breadth),
        [],
        ["bar_time"],
        period_number("bar_time", DAY),
        index_level=(F.sum, F.col("mean_return")),
        advance_decline_line=(F.sum, F.expr("advancers - decliners")),
    )
    return cumulative.withColumn("index_level", INDEX_BASE * F.exp("index_level"))


def market_beta(bars: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress each symbol's returns on the mean return of all other symbols."""
    returns = materialize(bar_returns(bars))
    totals = returns.groupBy("bar_time").agg(
        F.sum("log_return").alias("total"), F.count("*").alias("symbols")
    )
    with_market = lookup_join(
        returns, totals.filter("symbols > 1"), ["bar_time"], fine_keys=True
    ).withColumn("market", F.expr("try_divide(total - log_return, symbols - 1)"))
    beta = slope("log_return", "market", _CANCELLATION_TOLERANCE)
    regressions = with_market.groupBy("symbol").agg(
        F.count("*").alias("observations"),
        beta.alias("beta"),
        (F.avg("log_return") - beta * F.avg("market")).alias("alpha"),
        (correlation("log_return", "market", _CANCELLATION_TOLERANCE) ** 2).alias(
            "r_squared"
        ),
    )
    return regressions.filter(F.col("observations") >= min_observations)


def momentum_quintiles(bars: DataFrame, lookback_dates: int = 5) -> DataFrame:
    """Bucket each day's symbols into quintiles by trailing return and compute each quintile's mean next-day return."""
    window = daily_window()
    scored = daily_bars(bars).select(
        "trade_date",
        "symbol",
        relative_change(
            F.lag("close_value", lookback_dates).over(window), "close_value"
        ).alias("momentum"),
        relative_change("close_value", F.lead("close_value").over(window)).alias(
            "next_return"
        ),
    )
    scored = materialize(scored.filter("momentum is not null"))
    ranked = with_rank(scored, ["trade_date"], "momentum", "symbol")
    return (
        lookup_join(ranked, scored.groupBy("trade_date").count(), ["trade_date"])
        .groupBy("trade_date", F.expr("int(5 * (rank - 1) div count + 1) as quintile"))
        .agg(
            F.count("*").alias("symbols"),
            F.avg("momentum").alias("mean_momentum"),
            F.avg("next_return").alias("mean_next_return"),
        )
    )
