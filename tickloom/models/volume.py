"""Per-bar volume forecasting."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import chunk_bars, chunk_window, traded_bars
from tickloom.functions.times import DAY, QUARTER_HOUR, period_number
from tickloom.models.holdout import Holdout
from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import CHUNK_ROWS
from tickloom.sources.workspace import materialize_with_metrics

# Lookback lengths, in bars, of the rolling mean surprises used as features.
HORIZONS = (1, 6, 24)

# Pseudo-observations that shrink each time-of-day mean towards the symbol's overall mean, stabilising sparse symbols.
_PRIOR_BARS = 2
_RIDGE = 1.0


def volume_forecast(bars: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return ``predicted_volume`` for each held-out bar of a symbol seen in training, using only earlier bars.

    Log volume is modelled as the symbol's baseline for that quarter hour of the day plus a residual, the *surprise*.
    Surprises are autocorrelated, so one ridge regression pooled over all symbols predicts the next from recent ones.
    """
    traded = traded_bars(bars)
    is_test = Holdout(traded).covers()
    quarter = F.pmod(
        period_number("bar_time", QUARTER_HOUR), F.lit(DAY // QUARTER_HOUR)
    )
    log_volumes = traded.withColumns(
        {"log_volume": F.log("volume"), "quarter": quarter}
    )

    chunks = chunk_bars(log_volumes, max(HORIZONS), chunk_rows)
    surprises = _with_baseline_volume(chunks, log_volumes.filter(~is_test)).withColumn(
        "surprise", F.expr("log_volume - usual")
    )
    features = {
        f"recent_{horizon}": F.coalesce(
            F.avg("surprise").over(chunk_window().rowsBetween(-horizon, -1)), F.lit(0.0)
        )
        for horizon in HORIZONS
    }
    examples = surprises.withColumns(features).filter("own")

    cross_products = (
        F.sum(F.when(~is_test, F.col(x) * F.col(y)))
        for x in features
        for y in (*features, "surprise")
    )
    examples, metrics = materialize_with_metrics(
        examples.select("symbol", "bar_time", "volume", "usual", "surprise", *features),
        sums=F.array(*cross_products),
    )
    weights = _solve_least_squares(metrics["sums"])
    forecast = sum(
        (weight * F.col(name) for weight, name in zip(weights, features)),
        F.col("usual"),
    )
    return examples.filter(is_test).select(
        "symbol", "bar_time", "volume", F.exp(forecast).alias("predicted_volume")
    )


def _with_baseline_volume(bars: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``usual``, the baseline log volume for each bar's quarter hour, dropping symbols not in ``training``."""
    # Decimal sums are exact, so the baselines do not depend on summation order.
    quarter_totals = training.groupBy("symbol", "quarter").agg(
        F.count("*").alias("bars"),
        F.sum(F.col("log_volume").cast("decimal(8, 6)")).alias("total"),
    )
    symbol_window = Window.partitionBy("symbol")
    baselines, counts = materialize_with_metrics(
        quarter_totals.withColumn(
            "overall",
            F.sum("total").over(symbol_window).cast("double")
            / F.sum("bars").over(symbol_window),
        )
        .withColumn(
            "at_quarter",
            F.expr(f"(total + {_PRIOR_BARS} * overall) / (bars + {_PRIOR_BARS})"),
        )
        .withColumn(
            "is_first", F.col("quarter") == F.min("quarter").over(symbol_window)
        ),
        symbols=F.count_if("is_first"),
        quarters=F.count("*"),
    )
    overall = baselines.filter("is_first").select("symbol", "overall")
    by_quarter = baselines.select("symbol", "quarter", "at_quarter")
    with_overall = lookup_join(bars, overall, ["symbol"], lookup_rows=counts["symbols"])
    with_baselines = lookup_join(
        with_overall,
        by_quarter,
        ["symbol", "quarter"],
        "left",
        lookup_rows=counts["quarters"],
        fine_keys=True,
    )
    return with_baselines.withColumn("usual", F.coalesce("at_quarter", "overall"))


def _solve_least_squares(cross_products: list[float | None]) -> list[float]:
    """Solve the ridge normal equations. Rounding to six decimals removes summation noise, so runs are reproducible."""
    equations = np.nan_to_num(np.array(cross_products, dtype=np.float64)).reshape(
        len(HORIZONS), -1
    )
    return (
        np.linalg.solve(
            equations[:, :-1] + _RIDGE * np.eye(len(HORIZONS)), equations[:, -1]
        )
        .round(6)
        .tolist()
    )
