"""Portfolio analytics over all symbols: minimum-variance weights and simulated one-day risk at equal weights.

Neither builds the covariance matrix. Returns are partitioned by symbol, and tasks only share or return vectors with
one entry per bar time or per simulated day.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import bar_returns
from tickloom.operators.joins import lookup_join
from tickloom.sources.tables import create_empty_df
from tickloom.sources.workspace import materialize, materialize_with_metrics

MIN_RETURNS = 100

# Caps the size of each symbol's row and of the shared vectors. About 25 years of five-minute bars in trading hours.
MAX_BAR_TIMES = 500_000

_LBFGS_HISTORY_SIZE = 30
_MATRIX_CELLS = 1 << 19
_DAYS_PER_TASK = 25_000
_DAYS_PER_BATCH = 250


def min_variance_portfolio(
    bars: DataFrame, shrinkage: float = 0.1, tolerance: float = 1e-3
) -> DataFrame:
    """Compute long-only minimum-variance weights, with covariances shrunk by ``shrinkage``.

    No symbol's ``marginal_variance`` is below ``portfolio_variance`` by more than the relative ``tolerance``. Solves
    the dual problem over the portfolio's return series, from which each symbol's weight is derived independently.
    """
    series, num_times, metrics = _pack_returns(bars, "mean_square > 0")
    if not metrics["symbols"]:
        schema = "symbol string, observations bigint, weight double, marginal_variance double, portfolio_variance double"
        return create_empty_df(bars.sparkSession, schema)

    def specific_variance(batch: pa.RecordBatch) -> np.ndarray:
        return shrinkage * batch["mean_square"].to_numpy()

    def compute_weights(batch: pa.RecordBatch, dual: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - (1 - shrinkage) * _exposures(batch, dual), 0
        ) / specific_variance(batch)

    def evaluate_dual(dual: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the dual objective and its gradient: ``dual`` minus the returns of the portfolio it implies."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(num_times + 1)
            for batch in batches:
                weights, (row_indices, slots, values) = compute_weights(
                    batch, dual
                ), _scaled_entries(batch)
                sums[:num_times] += np.bincount(
                    slots, values * weights[row_indices], num_times
                )
                sums[num_times] += weights**2 @ specific_variance(batch)
            yield pa.record_batch({"slot": np.arange(num_times + 1), "part": sums})

        totals = (
            series.mapInArrow(compute_partial_sums, "slot bigint, part double")
            .groupBy("slot")
            .agg(F.sum("part"))
        )
        sums = totals.toArrow().sort_by("slot")[1].to_numpy()
        return (dual @ dual + sums[num_times] / (1 - shrinkage)) / 2, dual - sums[
            :num_times
        ]

    dual, residual = _minimise_lbfgs(
        evaluate_dual, np.zeros(num_times), tolerance / 4 / np.sqrt(metrics["greatest"])
    )

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = compute_weights(batch, dual)
            marginal = (1 - shrinkage) * _exposures(
                batch, dual - residual
            ) + weights * specific_variance(batch)
            yield pa.record_batch(
                [batch["symbol"], batch["observations"], weights, marginal],
                ["symbol", "n", "held", "pull"],
            )

    positions = series.mapInArrow(
        compute_positions, "symbol string, n bigint, held double, pull double"
    )
    positions, totals = materialize_with_metrics(
        positions, held=F.sum("held"), variance=F.expr("sum(held * pull)")
    )
    return positions.select(
        "symbol",
        F.col("n").alias("observations"),
        (F.col("held") / totals["held"]).alias("weight"),
        (F.col("pull") / totals["held"]).alias("marginal_variance"),
        F.lit(totals["variance"] / totals["held"] ** 2).alias("portfolio_variance"),
    )


def simulated_risk(
    bars: DataFrame,
    confidences: tuple[int, ...] = (95, 99),
    num_days: int = 400_000,
    bars_per_day: int = 78,
) -> DataFrame:
    """Estimate an equal-weighted portfolio's value at risk and expected shortfall from ``num_days`` bootstrapped days.

    All symbols use the same sampled bar times, which preserves their correlation. Sampling is seeded, so each task
    regenerates the samples for its days independently.
    """
    series, num_times, metrics = _pack_returns(bars, "true")
    schema = "confidence int, symbols bigint, value_at_risk double, expected_shortfall double"
    if not (num_symbols := metrics["symbols"]):
        return create_empty_df(bars.sparkSession, schema)

    def simulate(block: pa.Table) -> pa.Table:
        block, first_day = block.sort_by("symbol"), block["first_day"][0].as_py()
        returns = np.zeros((num_times, len(block)))
        indices = (
            pc.list_flatten(block["slots"]).to_numpy(),
            pc.list_parent_indices(block["slots"]).to_numpy(),
        )
        returns[indices] = pc.list_flatten(block["returns"]).to_numpy()
        task_days = min(_DAYS_PER_TASK, num_days - first_day)
        samples = np.random.default_rng(first_day).integers(
            num_times, size=(bars_per_day, task_days)
        )
        batches = np.array_split(samples, task_days // _DAYS_PER_BATCH + 1, axis=1)
        gains = np.concatenate(
            [
                np.expm1(sum(returns[slots] for slots in batch)).sum(axis=1)
                for batch in batches
            ]
        )
        return pa.table({"day": first_day + np.arange(task_days), "gain": gains})

    num_blocks = num_symbols * num_times // _MATRIX_CELLS + 1
    first_days = list(range(0, num_days, _DAYS_PER_TASK))
    group_keys = {
        "block": F.pmod(F.hash("symbol"), F.lit(num_blocks)),
        "first_day": F.explode(F.lit(first_days)),
    }
    grouped = (
        series.withColumns(group_keys)
        .repartition(num_blocks * len(first_days), *group_keys)
        .groupBy(*group_keys)
    )
    gains = (
        grouped.applyInArrow(simulate, "day bigint, gain double")
        .groupBy("day")
        .agg(F.sum("gain"))
    )
    losses = np.sort(-gains.toArrow()[1].to_numpy() / num_symbols)
    tails = (
        (confidence, losses[num_days * confidence // 100 :])
        for confidence in confidences
    )
    # Round to mask floating-point differences caused by the order in which block gains are summed.
    rows = [
        (level, num_symbols, round(float(tail[0]), 12), round(float(tail.mean()), 12))
        for level, tail in tails
    ]
    return bars.sparkSession.createDataFrame(rows, schema)


def _pack_returns(bars: DataFrame, condition: str) -> tuple[DataFrame, int, dict]:
    """Pack ``returns`` and their bar time indices (``slots``) into one row per symbol.

    Only symbols that have at least ``MIN_RETURNS`` returns and satisfy ``condition`` are included. Returns the packed
    DataFrame, the number of distinct bar times and summary metrics.
    """
    returns = materialize(bar_returns(bars))
    symbol_stats = returns.groupBy("symbol").agg(
        F.count("*").alias("observations"),
        F.expr("avg(log_return * log_return) as mean_square"),
    )
    returns = lookup_join(
        returns,
        symbol_stats.filter(f"observations >= {MIN_RETURNS} and {condition}"),
        ["symbol"],
    )
    returns = returns.withColumn("instant", F.unix_micros("bar_time"))
    bar_times = (
        returns.select("instant")
        .distinct()
        .limit(MAX_BAR_TIMES + 1)
        .toArrow()
        .sort_by("instant")
    )
    if len(bar_times) > MAX_BAR_TIMES:
        raise ValueError(
            f"There are more than {MAX_BAR_TIMES} different bar times; choose a shorter history."
        )
    slot_lookup = bars.sparkSession.createDataFrame(
        bar_times.append_column("slot", pa.array(np.arange(len(bar_times))))
    )
    packed = (
        lookup_join(returns, slot_lookup, ["instant"], lookup_rows=len(bar_times))
        .groupBy(*symbol_stats.columns)
        .agg(F.expr("sort_array(collect_list(struct(slot, log_return))) as held"))
        .selectExpr(
            *symbol_stats.columns, "held.slot as slots", "held.log_return as returns"
        )
    )
    series, metrics = materialize_with_metrics(
        packed, symbols=F.count("*"), greatest=F.max("mean_square")
    )
    return series, len(bar_times), metrics


def _scaled_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten returns into row indices, slots and values divided by the square root of the symbol's observations."""
    row_indices = pc.list_parent_indices(batch["slots"]).to_numpy()
    values = (
        batch["returns"].flatten().to_numpy()
        / np.sqrt(batch["observations"].to_numpy())[row_indices]
    )
    return row_indices, batch["slots"].flatten().to_numpy(), values


def _exposures(batch: pa.RecordBatch, portfolio_returns: np.ndarray) -> np.ndarray:
    row_indices, slots, values = _scaled_entries(batch)
    return np.bincount(row_indices, values * portfolio_returns[slots], len(batch))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    gradient_tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a strictly convex function with L-BFGS, returning the point and gradient at convergence."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(gradient) > gradient_tolerance:
        step = -_apply_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        new_value, new_gradient = objective(point + step)
        while new_value > value and new_gradient @ step > 0:
            step *= np.clip(
                gradient @ step / ((gradient - new_gradient) @ step), 1e-3, 0.5
            )
            new_value, new_gradient = objective(point + step)
        history = [*history[-_LBFGS_HISTORY_SIZE:], (step, new_gradient - gradient)]
        point = point + step
        value = new_value
        gradient = new_gradient
    return point, gradient


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    for step, gradient_delta in history[-1:]:
        vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
