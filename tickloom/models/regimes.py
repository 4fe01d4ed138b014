"""Calm and turbulent regimes: a two-state hidden Markov model per symbol, fitted by expectation-maximisation (EM).

Returns follow a Laplace distribution with a per-state scale. Volume surprises (log volume minus its hourly mean) follow
a normal distribution with a per-state mean. Each trading day is an independent sequence, so the E-step runs on days in
parallel, and Spark aggregates the sufficient statistics per symbol, iterating until each model converges. To reduce the
number of iterations, EM is warm-started from independent fits on each span of a symbol's days.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite_positive, log_return
from tickloom.functions.times import (
    ARROW_TIMESTAMP,
    BAR_LENGTH,
    DAY,
    HOUR,
    micros_into_period,
    period_number,
    shift_timestamp,
)
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize, materialize_with_metrics

# Volumes are strongly autocorrelated. At full weight they would dominate absolute returns in determining the regime.
VOLUME_WEIGHT = 0.25

# A state is turbulent only if its scale exceeds this multiple of the symbol's mean absolute return.
MIN_TURBULENCE = 1.1

# Each estimate includes this many pseudo-observations at its initial value, which stabilises symbols with few bars.
_PRIOR_BARS = 5
_INITIAL_SCALES = (0.6, 1.6)
_INITIAL_SELF_TRANSITION_PROB = 0.95

_SPAN_DAYS = 128
_SEQUENCES_PER_TASK = 1000

# Sufficient statistics of a symbol's model, tracked for each of the two states.
_SUFFICIENT_STATS = ("moves", "move_total", "volumes", "volume_total", "stays", "steps")
_SUFFICIENT_STAT_COLUMNS = [
    f"{name}_{state}" for name in _SUFFICIENT_STATS for state in (0, 1)
]
_SYMBOL_COLUMNS = ["symbol", "mean_move", "surprise_variance"]
_STATS_SCHEMA = "symbol string, " + ", ".join(
    f"{name} double" for name in (*_SYMBOL_COLUMNS[1:], *_SUFFICIENT_STAT_COLUMNS)
)


def market_regimes(
    bars: DataFrame, tolerance: float = 1e-7, span_days: int = _SPAN_DAYS
) -> DataFrame:
    """Return each bar's ``regime``, turbulence probability ``p_turbulent`` and ``regime_volatility``.

    A model has converged when an iteration changes no sufficient statistic by more than ``tolerance`` per bar. Labels
    use smoothed posteriors, so they depend on later bars. The regime of a bar with no return or volume is inferred from
    its neighbours, and a symbol whose returns are all of similar magnitude is labelled calm throughout.
    """
    sequences, metrics = materialize_with_metrics(
        _build_daily_sequences(bars), sequences=F.count("*"), first=F.min("day")
    )

    def join_symbol_stats(symbol_stats: DataFrame) -> DataFrame:
        return lookup_join(sequences, symbol_stats, ["symbol"])

    span = F.floor((F.col("day") - (metrics["first"] or 0)) / span_days)
    num_partitions = metrics["sequences"] // _SEQUENCES_PER_TASK + 1
    partition_columns = {
        "span": span,
        "share": F.pmod(F.hash("symbol", span), F.lit(num_partitions)),
    }
    spans = (
        join_symbol_stats(_symbol_dispersion(sequences))
        .drop("times")
        .withColumns(partition_columns)
        .repartition(num_partitions, "share")
    )
    span_stats = spans.groupBy("share").applyInArrow(
        lambda table: _fit_spans_locally(table, tolerance / 2), _STATS_SCHEMA
    )
    stats = materialize(_aggregate_stats(span_stats).withColumn("moving", F.lit(True)))
    unconverged = True

    max_delta = F.greatest(
        *(
            F.abs(F.col(name) - F.col("before")[name])
            for name in _SUFFICIENT_STAT_COLUMNS
        )
    )
    while unconverged:
        previous = stats.filter("moving")
        updated = _aggregate_stats(
            join_symbol_stats(previous)
            .drop("times")
            .mapInArrow(_compute_expected_stats, _STATS_SCHEMA)
        )
        updated = updated.join(
            previous.select(
                "symbol", F.struct(*_SUFFICIENT_STAT_COLUMNS).alias("before")
            ),
            "symbol",
        )
        updated = updated.withColumn(
            "moving", max_delta > tolerance * F.expr("1 + steps_0 + steps_1")
        ).drop("before")
        stats, metrics = materialize_with_metrics(
            updated.union(stats.filter("not moving")), moving=F.count_if("moving")
        )
        unconverged = metrics["moving"]

    schema = "symbol string, bar_time timestamp, regime string, p_turbulent double, regime_volatility double"
    return join_symbol_stats(stats).mapInArrow(_predict_regimes, schema)


def _build_daily_sequences(bars: DataFrame) -> DataFrame:
    """Return one row per sequence (at most 288 bars) with its ``times``, absolute returns and volume surprises."""
    observations = bars.select(
        "symbol",
        "bar_time",
        period_number("bar_time", DAY).alias("day"),
        micros_into_period("bar_time", BAR_LENGTH).alias("phase"),
        F.pmod(period_number("bar_time", HOUR), F.lit(DAY // HOUR)).alias("hour"),
        F.when(is_finite_positive("bar_value"), F.col("bar_value")).alias("price"),
        F.log("volume").alias("log_volume"),
    )
    hourly_baseline = observations.groupBy("symbol", "hour").agg(
        F.avg("log_volume").alias("usual")
    )
    sequence_window = Window.partitionBy("symbol", "day", "phase").orderBy("bar_time")
    is_consecutive = F.lag("bar_time").over(sequence_window) == shift_timestamp(
        "bar_time", -BAR_LENGTH
    )
    abs_return = F.when(
        is_consecutive, F.abs(log_return(F.lag("price").over(sequence_window), "price"))
    )
    return (
        lookup_join(observations, hourly_baseline, ["symbol", "hour"])
        .withColumns({"move": abs_return, "surprise": F.expr("log_volume - usual")})
        .groupBy("symbol", "day", "phase")
        .agg(
            F.expr("sort_array(collect_list(struct(bar_time, move, surprise))) as bars")
        )
        .selectExpr(
            "symbol",
            "day",
            "bars.bar_time as times",
            "bars.move as moves",
            "bars.surprise as surprises",
        )
    )


def _symbol_dispersion(sequences: DataFrame) -> DataFrame:
    bars = sequences.selectExpr("symbol", "inline(arrays_zip(moves, surprises))")
    return bars.groupBy("symbol").agg(
        F.expr("coalesce(avg(moves), 0) as mean_move"),
        F.expr("greatest(avg(surprises * surprises), 1e-4) as surprise_variance"),
    )


def _aggregate_stats(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy(*_SYMBOL_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUFFICIENT_STAT_COLUMNS)
    )


class _Days:
    """A batch of daily sequences and their model parameters, as arrays indexed by bar, state and sequence."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        lengths = pc.list_value_length(batch["moves"]).to_numpy()
        self.present = np.arange(lengths.max())[:, np.newaxis, np.newaxis] < lengths
        self.has_move, self.moves = self._padded(batch["moves"])
        self.has_volume, self.surprises = self._padded(batch["surprises"])
        self.mean_move, self.surprise_variance = (
            batch[name].to_numpy() for name in _SYMBOL_COLUMNS[1:]
        )

    def _padded(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        padded = np.full(self.present.shape, np.nan)
        padded.T[self.present.T] = lists.flatten().to_numpy(zero_copy_only=False)
        return 1.0 - np.isnan(padded), np.nan_to_num(padded)

    def adopt(self, stats: np.ndarray) -> "_Days":
        """M-step: update each state's return ``scale``, volume ``level`` and self-transition probability ``stay``."""
        (
            return_count,
            abs_return_sum,
            volume_count,
            surprise_sum,
            self_transitions,
            transitions,
        ) = stats.reshape(len(_SUFFICIENT_STATS), 2, -1)
        self.scale = (
            abs_return_sum + _PRIOR_BARS * np.outer(_INITIAL_SCALES, self.mean_move)
        ) / (return_count + _PRIOR_BARS)
        self.level = surprise_sum / (volume_count + _PRIOR_BARS)
        self.stay = (self_transitions + _PRIOR_BARS * _INITIAL_SELF_TRANSITION_PROB) / (
            transitions + _PRIOR_BARS
        )
        return self

    def expected_sums(self) -> np.ndarray:
        """E-step: compute the ``_SUFFICIENT_STAT_COLUMNS`` per sequence, weighting each bar by its posterior."""
        state_probs, self_transition_probs = self.posteriors()
        terms = [
            (state_probs, observed)
            for observed in (self.has_move, self.moves, self.has_volume, self.surprises)
        ]
        terms += [
            (self_transition_probs, self.present[1:]),
            (state_probs[:-1], self.present[1:]),
        ]
        return np.concatenate([(weight * value).sum(axis=0) for weight, value in terms])

    def posteriors(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute each bar's state and self-transition posteriors with the forward-backward algorithm."""
        scale = np.maximum(self.scale, 1e-300)
        return_loglik = -np.log(scale) - self.moves / scale
        volume_loglik = (
            -VOLUME_WEIGHT
            * (self.surprises - self.level) ** 2
            / (2 * self.surprise_variance)
        )
        loglik = self.has_move * return_loglik + self.has_volume * volume_loglik
        likelihood = np.exp(loglik - loglik.max(axis=1, keepdims=True))

        forward = np.empty_like(likelihood)
        backward = np.ones_like(likelihood)
        switch_prob = 1 - self.stay
        prior = switch_prob[::-1] / switch_prob.sum(axis=0)
        for bar in range(len(likelihood)):
            likelihood[bar] /= (prior * likelihood[bar]).sum(axis=0)
            forward[bar] = prior * likelihood[bar]
            prior = forward[bar] * self.stay + (forward[bar] * switch_prob)[::-1]
        for bar in range(len(likelihood) - 1, 0, -1):
            weighted_backward = likelihood[bar] * backward[bar]
            backward[bar - 1] = (
                self.stay * weighted_backward + switch_prob * weighted_backward[::-1]
            )
        return (
            forward * backward,
            forward[:-1] * self.stay * likelihood[1:] * backward[1:],
        )


def _model_from_batch(batch: pa.RecordBatch) -> _Days:
    return _Days(batch).adopt(
        np.stack([batch[name].to_numpy() for name in _SUFFICIENT_STAT_COLUMNS])
    )


def _to_stats_batch(batch: pa.RecordBatch, stats: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.select(_SYMBOL_COLUMNS).columns, *stats],
        [*_SYMBOL_COLUMNS, *_SUFFICIENT_STAT_COLUMNS],
    )


def _compute_expected_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _to_stats_batch(batch, _model_from_batch(batch).expected_sums())


def _fit_spans_locally(table: pa.Table, tolerance: float) -> pa.Table:
    """Run EM to convergence on each (symbol, span) independently and return its sufficient statistics."""
    (batch,) = (
        table.sort_by([("symbol", "ascending"), ("day", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    span_keys = np.column_stack(
        [batch["symbol"].dictionary_encode().indices, batch["span"]]
    )
    _, first_indices, span_ids = np.unique(
        span_keys, axis=0, return_index=True, return_inverse=True
    )
    stats = np.zeros((len(_SUFFICIENT_STAT_COLUMNS), len(first_indices)))
    unconverged = np.ones(len(first_indices), bool)
    while unconverged.any():
        active = np.flatnonzero(unconverged)
        active_row_spans = span_ids[unconverged[span_ids]]
        model = _Days(batch.filter(unconverged[span_ids]))
        offsets = np.searchsorted(active_row_spans, active)
        while unconverged[active].all():
            updated = np.add.reduceat(
                model.adopt(stats[:, active_row_spans]).expected_sums(), offsets, axis=1
            )
            unconverged[active] = np.abs(updated - stats[:, active]).max(
                axis=0
            ) > tolerance * (1 + updated[-2:].sum(axis=0))
            stats[:, active] = updated
    return pa.table(_to_stats_batch(batch.take(first_indices), stats))


def _predict_regimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        model = _model_from_batch(batch)
        is_turbulent_state = model.scale > np.maximum(
            model.scale[::-1], MIN_TURBULENCE * model.mean_move
        )
        state_probs, _ = model.posteriors()
        p_turbulent = (
            (state_probs * is_turbulent_state)
            .sum(axis=1, keepdims=True)
            .T[model.present.T]
            .clip(0, 1)
        )
        sequence_indices = pc.list_parent_indices(batch["times"]).to_numpy()
        is_turbulent_bar = p_turbulent > 0.5
        scale = model.scale[
            state_probs.argmax(axis=1, keepdims=True).T[model.present.T],
            sequence_indices,
        ]
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(sequence_indices),
                "bar_time": batch["times"].flatten().cast(ARROW_TIMESTAMP),
                "regime": pc.if_else(is_turbulent_bar, "turbulent", "calm"),
                "p_turbulent": p_turbulent,
                "regime_volatility": np.sqrt(2) * scale,
            }
        )
