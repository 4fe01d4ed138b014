"""Technical indicators over each symbol's full history, without resetting at date boundaries or gaps."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import chunk_bars, chunk_window, priced_bars, traded_bars
from tickloom.functions.recurrences import decayed_sums
from tickloom.functions.times import ARROW_TIMESTAMP, DAY, micros_into_period
from tickloom.operators.sequences import CHUNK_ROWS


def bollinger_bands(
    bars: DataFrame, span: int = 20, num_std: float = 2.0, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute the ``span``-bar moving average with bands ``num_std`` population standard deviations above and below."""
    rolling_window = chunk_window().rowsBetween(1 - span, 0)
    rolling_stats = chunk_bars(
        priced_bars(bars).drop("volume"), span - 1, chunk_rows
    ).withColumns(
        {
            "place": F.row_number().over(chunk_window()),
            "middle_band": F.avg("bar_value").over(rolling_window),
            "reach": num_std * F.stddev_pop("bar_value").over(rolling_window),
        }
    )
    return rolling_stats.filter(f"own and place >= {span}").selectExpr(
        "symbol",
        "bar_time",
        "bar_value",
        "middle_band",
        "middle_band + reach as upper_band",
        "middle_band - reach as lower_band",
    )


def macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute EMAs of spans ``fast`` and ``slow``, their difference (MACD), and its EMA of span ``signal``."""

    def compute(prices: np.ndarray) -> dict[str, np.ndarray]:
        ema_fast = _exponential_moving_average(prices, 2 / (fast + 1))
        ema_slow = _exponential_moving_average(prices, 2 / (slow + 1))
        macd_line = ema_fast - ema_slow
        signal_line = _exponential_moving_average(macd_line, 2 / (signal + 1))
        return {
            "ema_fast": ema_fast,
            "ema_slow": ema_slow,
            "macd": macd_line,
            "signal_line": signal_line,
        }

    output_schema = "ema_fast double, ema_slow double, macd double, signal_line double"
    return _recursive_indicator(
        bars,
        compute,
        output_schema,
        _warmup_length(2 / (max(fast, slow, signal) + 1)),
        chunk_rows,
    )


def relative_strength(
    bars: DataFrame, span: int = 14, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), starting after ``span`` price changes. Flat prices give 50."""

    def compute(prices: np.ndarray) -> dict[str, np.ndarray]:
        deltas = np.diff(prices)
        if len(deltas) < span:
            return {"rsi": np.empty(0)}
        # Both averages are scaled by the span, which cancels out in their ratio.
        gain, loss = (
            decayed_sums(np.append(changes[:span].sum(), changes[span:]), 1 - 1 / span)
            for changes in (np.maximum(deltas, 0), np.maximum(-deltas, 0))
        )
        return {
            "rsi": 100
            * np.divide(
                gain, gain + loss, out=np.full(len(gain), 0.5), where=gain + loss > 0
            )
        }

    return _recursive_indicator(
        bars, compute, "rsi double", _warmup_length(1 / span) + span, chunk_rows
    )


def _exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor ``alpha``, seeded with the first value."""
    return values[0] + decayed_sums(alpha * (values - values[0]), 1 - alpha)


def _warmup_length(alpha: float) -> int:
    """Return the number of bars after which a bar's weight in an EMA underflows a double."""
    return (
        1
        if alpha >= 1
        else int(np.log(np.finfo(np.float64).smallest_subnormal) / np.log1p(-alpha)) + 1
    )


def _recursive_indicator(
    bars: DataFrame,
    compute: Callable[[np.ndarray], dict[str, np.ndarray]],
    output_schema: str,
    warmup_rows: int,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``compute`` to chunks of each symbol's price history, aligning its outputs with the end of the chunk.

    Each chunk includes the preceding ``warmup_rows`` bars, so results match a single pass over the full history.
    """

    def process_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("bar_time")
        results = compute(chunk["bar_value"].to_numpy().astype(np.float64))
        aligned_rows = chunk.slice(chunk.num_rows - len(next(iter(results.values()))))
        keys = {
            "symbol": aligned_rows["symbol"],
            "bar_time": aligned_rows["bar_time"].cast(ARROW_TIMESTAMP),
        }
        return pa.table({**keys, **results}).filter(aligned_rows["own"])

    chunks = chunk_bars(priced_bars(bars).drop("volume"), warmup_rows, chunk_rows).drop(
        "last_chunk"
    )
    return chunks.groupBy("symbol", "chunk").applyInArrow(
        process_chunk, f"symbol string, bar_time timestamp, {output_schema}"
    )


def unusual_volume(
    bars: DataFrame, lookback: int = 10, min_periods: int = 3, min_ratio: int = 5
) -> DataFrame:
    """Return bars with at least ``min_ratio`` times the symbol's trailing average volume for that time of day."""
    # Partitioning by symbol and time of day limits each window partition to one row per day.
    lookback_window = (
        Window.partitionBy("symbol", micros_into_period("bar_time", DAY))
        .orderBy("bar_time")
        .rowsBetween(-lookback, -1)
    )
    with_baseline = traded_bars(bars).withColumns(
        {
            "days": F.count("*").over(lookback_window),
            "total": F.sum("volume").over(lookback_window),
        }
    )
    return with_baseline.filter(
        f"days >= {min_periods} and volume * days >= {min_ratio} * total"
    ).selectExpr(
        "symbol",
        "bar_time",
        "volume",
        "total / days as usual_volume",
        "volume / (total / days) as ratio",
    )
