"""A GARCH(1,1) model of each currency pair's volatility.

A pair's loss is a sum over its returns, so candidate parameters are evaluated on chunks of its history in parallel,
with the variance carried over between chunks, and Spark aggregates the results. The initial candidates are a coarse
grid and a warm start fitted on the pair's earliest returns. Fisher scoring then refines the best until convergence.

Variances and ``omega`` are in units of the pair's mean squared return, and are rescaled only in the output.
"""

from collections.abc import Callable
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import valid_quotes
from tickloom.functions.numbers import log_return
from tickloom.functions.recurrences import decayed_sums
from tickloom.functions.times import HOUR, QUARTER_HOUR, micros, micros_between
from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import (
    CHUNK_ROWS,
    assign_blocks,
    assign_overlapping_chunks,
    with_previous,
)
from tickloom.sources.schemas import PAIR_COLUMNS
from tickloom.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Initial search grid, with the long-run variance fixed at the pair's mean squared return.
ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.25)
BETAS = (0.0, 0.5, 0.8, 0.88, 0.96)
_PARAMETER_GRID = np.array(
    [
        (1 - alpha - beta, alpha, beta)
        for alpha, beta in product(ALPHAS, BETAS)
        if alpha + beta < 1
    ]
)

# Maximum number of returns used for the warm start. Candidates are still scored on the full history.
_WARM_START_RETURNS = 3000

# The parameters (omega, alpha, beta) must satisfy ``_CONSTRAINT_MATRIX @ parameters >= _LOWER_BOUNDS``.
_CONSTRAINT_MARGIN = 1e-8
_CONSTRAINT_MATRIX = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, -1, -1]])
_LOWER_BOUNDS = np.array([_CONSTRAINT_MARGIN, 0, 0, _CONSTRAINT_MARGIN - 1])
_ACTIVE_SETS = [
    list(active_set)
    for size in range(4)
    for active_set in combinations(range(4), size)
    if active_set != (1, 2, 3)
]
_STEP_SIZES = np.array([[0], [1], [3], [0.4], [0.1], [0.02], [0.002]])

# Layout of a candidate's score array: loss, gradient, expected Hessian, and the variance after the last return.
_LOSS = 0
_GRADIENT = slice(1, 4)
_CURVATURE = slice(4, 13)
_SCORE_SIZE = 14


def volatility_forecast(
    quotes: DataFrame,
    min_returns: int = 100,
    chunk_rows: int = CHUNK_ROWS,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return each pair's ``omega``, ``alpha`` and ``beta``, their ``loss``, and the one-step-ahead volatility.

    The Gaussian maximum likelihood fit stops when a step lowers the pair's mean loss by no more than ``tolerance``.
    """
    chunks, num_chunks = materialize_with_count(
        _chunk_squared_returns(quotes, chunk_rows)
    )
    scaled_squares = F.expr("transform(squares, square -> square / mean_square)")

    def join_chunks(pairs: DataFrame) -> DataFrame:
        return lookup_join(
            chunks, pairs, PAIR_COLUMNS, lookup_rows=num_chunks, fine_keys=True
        )

    def score_candidates(pairs: DataFrame) -> DataFrame:
        carryover = F.struct(
            "chunk",
            _apply_per_row(_chunk_carryovers, scaled_squares, "candidates").alias(
                "state"
            ),
        )
        carryovers = (
            join_chunks(pairs)
            .filter("not last_chunk")
            .select(*PAIR_COLUMNS, carryover.alias("handover"))
        )
        pair_carryovers = carryovers.groupBy(*PAIR_COLUMNS).agg(
            F.sort_array(F.collect_list("handover")).alias("chain")
        )
        prior_carryovers = F.expr(
            "coalesce(flatten(filter(chain, link -> link.chunk < chunk).state), array())"
        )
        scores = _apply_per_row(
            _score_chunk, scaled_squares, "candidates", prior_carryovers, "last_chunk"
        ).alias("scores")
        chunk_scores = join_chunks(
            pairs.join(pair_carryovers, list(PAIR_COLUMNS), "left")
        ).select(*pairs.columns, scores)
        return chunk_scores.groupBy(*pairs.columns).agg(
            F.flatten(F.collect_list("scores")).alias("scores")
        )

    pairs = (
        chunks.groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("returns").alias("observations"),
            F.expr("sum(total) / sum(returns) as mean_square"),
        )
        .filter(f"observations >= {min_returns} and mean_square > 0")
    )
    warm_start = F.slice(scaled_squares, 1, _WARM_START_RETURNS)
    warm_start = _apply_per_row(
        lambda squares: np.vstack(
            [_fit_locally(squares, tolerance / 2), _PARAMETER_GRID]
        ),
        warm_start,
    )
    unconverged = materialize(
        join_chunks(pairs)
        .filter("chunk = 0")
        .select(*pairs.columns, warm_start.alias("candidates"))
    )
    converged, num_unconverged = None, True
    while num_unconverged:
        result = _apply_per_row(_select_best_candidate, "candidates", "scores").alias(
            "outcome"
        )
        fits = score_candidates(unconverged).select(*pairs.columns, result)
        fits = fits.withColumn(
            "moving",
            (F.col("outcome")[0] > tolerance * F.col("observations"))
            | (converged is None),
        )
        fits, metrics = materialize_with_metrics(
            fits.union(converged or fits.limit(0)), moving=F.count_if("moving")
        )
        unconverged = fits.filter("moving").selectExpr(
            *pairs.columns, "slice(outcome, 4, size(outcome)) as candidates"
        )
        converged = fits.filter("not moving")
        num_unconverged = metrics["moving"]
    return converged.selectExpr(
        *PAIR_COLUMNS,
        "observations",
        "mean_square * outcome[3] as omega",
        "outcome[4] as alpha",
        "outcome[5] as beta",
        "ln(mean_square) + outcome[1] / observations as loss",
        "sqrt(mean_square * outcome[2]) as next_volatility",
    )


def _chunk_squared_returns(quotes: DataFrame, chunk_rows: int) -> DataFrame:
    """Return one row per chunk with its time-ordered squared returns (``squares``), their count and their ``total``."""
    blocks = assign_blocks(valid_quotes(quotes), PAIR_COLUMNS, "quote_time", 4 * HOUR)
    within_max_gap = micros_between("previous.quote_time", "quote_time") <= micros(
        QUARTER_HOUR
    )
    returns = with_previous(blocks, PAIR_COLUMNS, "quote_time", F.col("block")).filter(
        within_max_gap
    )
    squared_return = log_return("previous.exchange_rate", "exchange_rate") ** 2
    squares = materialize(
        returns.select(
            *PAIR_COLUMNS, "block", "quote_time", squared_return.alias("square")
        )
    )
    return (
        assign_overlapping_chunks(squares, PAIR_COLUMNS, F.col("block"), 0, chunk_rows)
        .filter("own")
        .groupBy(*PAIR_COLUMNS, "chunk", "last_chunk")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(quote_time, square))).square as squares"
            ),
            F.count("*").alias("returns"),
            F.sum("square").alias("total"),
        )
    )


def _apply_per_row(func: Callable[..., np.ndarray], *columns: Column | str) -> Column:
    """Apply ``func`` to each row in an Arrow UDF and flatten the result. Array columns are passed as NumPy arrays."""

    @F.arrow_udf("array<double>")
    def apply(*batches: pa.Array) -> pa.Array:
        rows = zip(*(batch.to_numpy(zero_copy_only=False) for batch in batches))
        return pa.array([func(*row).ravel() for row in rows], pa.list_(pa.float64()))

    return apply(*columns)


def _conditional_variances(
    squares: np.ndarray, parameters: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute the variance and its gradient before each return and after the last, starting from ``initial_state``."""
    omega, alpha, beta = parameters
    variances = decayed_sums(np.append(initial_state[0], omega + alpha * squares), beta)
    gradient_terms = np.column_stack(
        [initial_state[1:], [np.ones(len(squares)), squares, variances[:-1]]]
    )
    return np.vstack([variances, decayed_sums(gradient_terms, beta)])


def _chunk_carryovers(squares: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the chunk's length and final :func:`_conditional_variances` state per candidate, starting from zero."""
    final_states = (
        _conditional_variances(squares, parameters, np.zeros(4))[:, -1]
        for parameters in candidates.reshape(-1, 3)
    )
    return np.array([[len(squares), *final_state] for final_state in final_states])


def _score_chunk(
    squares: np.ndarray, candidates: np.ndarray, handovers: np.ndarray, is_last: bool
) -> np.ndarray:
    """Return a chunk's partial score per candidate. ``handovers`` holds earlier chunks' :func:`_chunk_carryovers`."""
    candidates, scores = candidates.reshape(-1, 3), []
    for parameters, prior_carryovers in zip(
        candidates, handovers.reshape(-1, len(candidates), 5).swapaxes(0, 1)
    ):
        state = np.array([1.0, 0, 0, 0])
        beta = parameters[2]
        for length, *carryover in prior_carryovers:
            state = (
                carryover
                + beta**length * state
                + [0, 0, 0, length * beta ** (length - 1) * state[0]]
            )
        states = _conditional_variances(squares, parameters, state)
        variances = states[0, :-1]
        log_var_grads = states[1:, :-1] / variances
        squared_residuals = squares / variances
        loss = np.log(variances).sum() + squared_residuals.sum()
        gradient = log_var_grads @ (1 - squared_residuals)
        scores.append(
            [
                loss,
                *gradient,
                *(log_var_grads @ log_var_grads.T).ravel(),
                is_last * states[0, -1],
            ]
        )
    return np.array(scores)


def _select_best_candidate(candidates: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the best candidate's improvement over the first, loss, next variance and parameters, then new candidates."""
    candidates = candidates.reshape(-1, 3)
    totals = scores.reshape(-1, len(candidates), _SCORE_SIZE).sum(axis=0)
    best_index = totals[:, _LOSS].argmin()
    best = candidates[best_index]
    score = totals[best_index]
    next_candidates = best + _STEP_SIZES * _scoring_step(
        best, score[_GRADIENT], score[_CURVATURE].reshape(3, 3)
    )
    next_candidates = np.maximum(next_candidates[_is_feasible(next_candidates)], 0)
    return np.r_[
        totals[0, _LOSS] - score[_LOSS],
        score[_LOSS],
        score[-1],
        next_candidates.ravel(),
    ]


def _scoring_step(
    parameters: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Find the feasible step that minimises the quadratic approximation of the loss by enumerating active sets."""
    hessian = hessian + np.diag(1e-9 * hessian.diagonal() + 1e-12)
    steps = [np.zeros(3)]
    for active_set in _ACTIVE_SETS:
        constraints = _CONSTRAINT_MATRIX[active_set]
        kkt_matrix = np.zeros((3 + len(active_set),) * 2)
        kkt_matrix[:3, :3], kkt_matrix[3:, :3], kkt_matrix[:3, 3:] = (
            hessian,
            constraints,
            constraints.T,
        )
        step = np.linalg.solve(
            kkt_matrix,
            np.append(-gradient, _LOWER_BOUNDS[active_set] - constraints @ parameters),
        )[:3]
        if _is_feasible(parameters + step):
            steps.append(step)
    return min(steps, key=lambda step: step @ (gradient + hessian @ step / 2))


def _is_feasible(parameters: np.ndarray) -> np.ndarray:
    return (
        parameters @ _CONSTRAINT_MATRIX.T >= _LOWER_BOUNDS - _CONSTRAINT_MARGIN / 10
    ).all(axis=-1)


def _fit_locally(squares: np.ndarray, tolerance: float) -> np.ndarray:
    """Fit the parameters in memory using only the given squared returns."""

    def run_iteration(candidates: np.ndarray) -> np.ndarray:
        return _select_best_candidate(
            candidates, _score_chunk(squares, candidates, np.empty(0), True)
        )

    result = run_iteration(_PARAMETER_GRID)
    while (result := run_iteration(result[3:]))[0] > tolerance * len(squares):
        pass
    return result[3:6]
