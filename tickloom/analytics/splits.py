"""Stock split detection and adjustment. The feed does not report splits, so they look like extreme price moves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import daily_window, daily_bars, priced_bars
from tickloom.functions.times import utc_date
from tickloom.operators.joins import lookup_join


def find_splits(
    bars: DataFrame, overnight_tolerance: float = 0.05, daily_tolerance: float = 0.2
) -> DataFrame:
    """Find dates on which a symbol opens at an integer multiple or unit fraction (``price_factor``) of its last close.

    A bad tick at the open or close can look the same, so the open-to-open and close-to-close ratios must also be
    near that factor. Tolerances apply to log prices.
    """
    window = daily_window()
    with_previous = daily_bars(bars).withColumns(
        {
            "previous_open": F.lag("open_value").over(window),
            "previous_close": F.lag("close_value").over(window),
        }
    )
    factor = "if(open_value > previous_close, rint(open_value / previous_close), 1 / rint(previous_close / open_value))"
    return (
        with_previous.withColumn("price_factor", F.expr(factor))
        .filter(
            f"price_factor != 1 and abs(ln(open_value / previous_close / price_factor)) <= {overnight_tolerance}"
        )
        .filter(
            f"abs(ln(open_value / previous_open / price_factor)) <= {daily_tolerance}"
        )
        .filter(
            f"abs(ln(close_value / previous_close / price_factor)) <= {daily_tolerance}"
        )
        .select("symbol", "trade_date", "previous_close", "open_value", "price_factor")
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute each priced bar's ``adjusted_value`` by multiplying its price by the factors of all later splits."""
    following = daily_window().rowsBetween(0, Window.unboundedFollowing)
    cumulative = splits.withColumn("factor", F.product("price_factor").over(following))
    per_symbol = cumulative.groupBy("symbol").agg(
        F.collect_list(F.struct("trade_date", "factor")).alias("splits")
    )
    joined = lookup_join(priced_bars(bars), per_symbol, ["symbol"], "left").withColumn(
        "date", utc_date("bar_time")
    )
    factor = "coalesce(array_min(filter(splits, split -> split.trade_date > date)).factor, 1d)"
    return joined.selectExpr(
        "symbol", "bar_time", "bar_value", f"bar_value * {factor} as adjusted_value"
    )
