"""Tests that validate fitted models against dense linear algebra references or by out-of-sample accuracy."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    as_pandas,
    holdout_start_date,
    returns_with_lags,
    load_series,
)
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows
from tickloom.models import (
    autoregression,
    direction,
    factor,
    garch,
    profiles,
    regimes,
    volume,
)
from tickloom.plans import currencies, models
from tickloom.sources.datasets import DataFolder
from tickloom.sources.schemas import (
    PAIR_COLUMNS,
    STORED_CURRENCIES_SCHEMA,
    STORED_STOCKS_SCHEMA,
)

BAR = timedelta(minutes=5)


def make_bars(symbol, prices):
    return [
        (symbol, at("00:00") + step * BAR, float(price), 1)
        for step, price in enumerate(prices)
    ]


def test_factor_loadings_match_first_singular_vector(spark, data_dir):
    returns = load_series("returns", data_dir).pivot(
        index="bar_time", columns="symbol", values="r"
    )
    returns = returns.loc[:, (returns.count() >= 100) & (returns.max() > returns.min())]
    standardised = (returns - returns.mean()) / returns.std(ddof=0)
    _, singular_values, vectors = np.linalg.svd(
        standardised.fillna(0), full_matrices=False
    )
    loadings = vectors[0] * np.sign(vectors[0].sum())
    variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    expected = [
        (symbol, loading, variance_ratio)
        for symbol, loading in zip(returns.columns, loadings)
    ]
    assert_same_rows(
        models.market_factor_loadings(spark, data_dir), expected, absolute=1e-6
    )


def test_factor_model_recovers_mixed_sign_loadings(spark):
    prices = 2.0 ** np.random.default_rng(1).choice([-1, 1], 150).cumsum()
    bars = create_df(
        spark,
        make_bars("A", prices) + make_bars("B", prices) + make_bars("C", 1 / prices),
        STORED_STOCKS_SCHEMA,
    )
    expected = [("A", 3**-0.5, 1.0), ("B", 3**-0.5, 1.0), ("C", -(3**-0.5), 1.0)]
    assert_same_rows(factor.market_factor_loadings(bars), expected)


def test_autoregression_matches_least_squares(spark, data_dir):
    cutoff = holdout_start_date(load_series("bars", data_dir))
    expected = []
    for symbol, examples in returns_with_lags(data_dir).dropna().groupby("symbol"):
        design = examples.assign(one=1.0)[["one", "r1", "r2"]].to_numpy()
        is_train = (examples.bar_time < cutoff).to_numpy()
        if is_train.sum() >= 50:
            weights, _, rank, _ = np.linalg.lstsq(
                design[is_train], examples.r[is_train]
            )
            errors = (examples.r - design @ weights)[~is_train]
            rmse = np.sqrt(np.mean(errors**2)) if len(errors) and rank == 3 else None
            expected.append(
                (
                    symbol,
                    is_train.sum(),
                    *(weights if rank == 3 else [None] * 3),
                    len(errors),
                    rmse,
                )
            )
    assert_same_rows(models.return_autoregression(spark, data_dir), expected)


def test_autoregression_on_collinear_lags_has_no_coefficients(spark):
    bars = create_df(spark, make_bars("SEESAW", [10, 11] * 200), STORED_STOCKS_SCHEMA)
    assert collect_sorted_rows(autoregression.return_autoregression(bars)) == [
        ("SEESAW", 285, None, None, None, 112, None)
    ]


def roc_auc(scores, is_positive):
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_direction_is_predicted_only_for_nonzero_holdout_returns(spark, data_dir):
    examples = returns_with_lags(data_dir).query("r != 0 and r1.notna()")
    holdout = examples[
        examples.bar_time >= holdout_start_date(load_series("bars", data_dir))
    ]
    predictions = collect_sorted_rows(models.next_bar_direction(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        zip(holdout.symbol, holdout.bar_time, holdout.r > 0),
    )
    assert all(0 < row[3] < 1 for row in predictions)


def test_direction_model_matches_reversal_baseline_and_is_calibrated(spark, sample_dir):
    scored = as_pandas(models.next_bar_direction(spark, sample_dir)).merge(
        returns_with_lags(sample_dir)
    )
    assert (
        roc_auc(scored.p_up, scored.went_up)
        >= roc_auc(-scored.r1, scored.went_up) - 0.005
    )
    assert np.mean((scored.p_up - scored.went_up) ** 2) < 0.25


def test_volume_is_predicted_only_for_holdout_bars_of_training_symbols(spark, data_dir):
    bars = load_series("stored_bars", data_dir).query("volume > 0")
    is_holdout = bars.bar_time >= holdout_start_date(bars)
    expected = bars[is_holdout & bars.symbol.isin(bars.symbol[~is_holdout])]
    predictions = collect_sorted_rows(models.volume_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        zip(expected.symbol, expected.bar_time, expected.volume.astype(int)),
    )
    assert all(0 < row[3] < np.inf for row in predictions)


def test_volume_forecast_outperforms_time_of_day_mean(spark, sample_dir):
    bars = load_series("stored_bars", sample_dir).query("volume > 0")
    bars = bars.assign(level=np.log(bars.volume), clock=bars.bar_time.dt.time)
    train_log_volume = bars.level.where(bars.bar_time < holdout_start_date(bars))
    symbol_mean = train_log_volume.groupby(bars.symbol).transform("mean")
    baseline = (
        train_log_volume.groupby([bars.symbol, bars.clock])
        .transform("mean")
        .fillna(symbol_mean)
    )
    scored = as_pandas(models.volume_forecast(spark, sample_dir)).merge(
        bars.assign(usual=baseline)
    )
    model_error = np.log(scored.predicted_volume) - scored.level
    baseline_error = scored.usual - scored.level
    assert np.linalg.norm(model_error) < 0.85 * np.linalg.norm(baseline_error)


@pytest.mark.parametrize(
    "model", [direction.next_bar_direction, volume.volume_forecast]
)
def test_predictions_are_independent_of_future_bars_and_partitioning(
    spark, awkward_dir, model
):
    bars = DataFolder(spark, awkward_dir).read("stored_stocks")
    cutoff = F.expr("timestamp'2024-01-10 12:00:00Z'")
    scale = F.when(F.col("bar_time") >= cutoff, 3).otherwise(1)
    perturbed = bars.withColumns(
        {
            "bar_value": bars.bar_value * scale,
            "volume": (bars.volume / scale).cast("int"),
        }
    )

    def collect_predictions(df):
        return {
            row[:2]: row[3]
            for row in collect_sorted_rows(model(df).where(F.col("bar_time") <= cutoff))
        }

    original = collect_predictions(bars)
    assert (
        original
        and original.items() <= collect_predictions(perturbed.repartition(3)).items()
    )


def test_volume_clusters_converge_with_inertia_no_worse_than_equal_size_groups(
    spark, data_dir
):
    bars = load_series("stored_bars", data_dir).query("volume > 0")
    volumes = bars.pivot_table(
        "volume", "symbol", bars.bar_time.dt.hour, "sum", fill_value=0
    )
    shares = volumes.div(volumes.sum(axis=1), axis=0)
    actual = (
        as_pandas(models.volume_profile_clusters(spark, data_dir))
        .set_index("symbol")
        .sort_index()
    )
    assert list(actual.peak_hour.items()) == list(volumes.idxmax(axis=1).items())
    assert set(actual.cluster) == {0, 1, 2, 3}

    centroids = shares.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, np.newaxis] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[range(len(actual)), actual.cluster], atol=1e-12
    )
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-12)

    ranks = shares.loc[:, shares.columns < 12].sum(axis=1).rank(method="first") - 1
    baseline_residuals = shares - shares.groupby(4 * ranks // len(ranks)).transform(
        "mean"
    )
    assert (actual.distance**2).sum() <= (baseline_residuals**2).sum().sum() + 1e-12


@pytest.mark.parametrize(
    "hours", [[9], [9] * 7, [9] * 9 + [15], [9] * 20 + [10, 11, 15], [3, 9, 10, 11, 15]]
)
def test_volume_cluster_count_is_distinct_profile_count_capped_at_four(spark, hours):
    bars = create_df(
        spark,
        [(f"S{n}", at(f"{hour:02d}:00"), 1.0, n + 1) for n, hour in enumerate(hours)],
        STORED_STOCKS_SCHEMA,
    )
    assert {
        row[2] for row in collect_sorted_rows(profiles.volume_profile_clusters(bars))
    } == set(range(min(4, len(set(hours)))))


def garch_loss_and_next_variance(returns, omega, alpha, beta):
    variance, loss = np.mean(returns**2), 0.0
    for value in returns:
        loss += np.log(variance) + value**2 / variance
        variance = omega + alpha * value**2 + beta * variance
    return loss / len(returns), variance


def test_garch_loss_matches_reference_and_is_no_worse_than_grid_search(spark, data_dir):
    fitted = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(models.fx_volatility_forecast(spark, data_dir))
    }
    for pair, quotes in load_series("rates", data_dir).groupby(list(PAIR_COLUMNS)):
        returns = np.log(quotes.rate / quotes.rate.shift())[
            quotes.quote_time.diff() <= 3 * BAR
        ].to_numpy()
        if len(returns) < 100 or not returns.any():
            continue
        observations, omega, alpha, beta, loss, volatility = fitted.pop(pair)
        assert (
            observations == len(returns)
            and omega > 0
            and min(alpha, beta) >= 0
            and alpha + beta < 1
        )
        expected = garch_loss_and_next_variance(returns, omega, alpha, beta)
        assert (loss, volatility**2) == pytest.approx(expected, rel=1e-9, abs=0)
        for a, b in product((0, 0.05, 0.1), (0, 0.8, 0.88)):
            assert (
                loss
                <= garch_loss_and_next_variance(
                    returns, np.mean(returns**2) * (1 - a - b), a, b
                )[0]
                + 1e-9
            )
    assert not fitted


def test_garch_recovers_known_parameters_with_and_without_chunking(spark):
    variance, log_rate, rows = 1e-6, 0.0, []
    for step, shock in enumerate(np.random.default_rng(4).normal(size=20_000)):
        log_rate += np.sqrt(variance) * shock
        variance = 5e-8 + 0.12 * variance * shock**2 + 0.83 * variance
        rows.append(
            ("USD", "EUR", at("00:00") + timedelta(minutes=step), np.exp(log_rate))
        )
    quotes = create_df(spark, rows, STORED_CURRENCIES_SCHEMA)

    unchunked = collect_sorted_rows(garch.volatility_forecast(quotes))
    assert unchunked[0][4:6] == pytest.approx((0.12, 0.83), abs=0.02)
    assert_same_rows(garch.volatility_forecast(quotes, chunk_rows=3_000), unchunked)


def test_garch_fit_is_local_minimum(spark, sample_dir):
    rates = load_series("rates", sample_dir).groupby(list(PAIR_COLUMNS))
    rng = np.random.default_rng(2)
    for *pair, _, omega, alpha, beta, loss, _ in collect_sorted_rows(
        models.fx_volatility_forecast(spark, sample_dir)
    ):
        quotes = rates.get_group(tuple(pair))
        returns = np.log(quotes.rate / quotes.rate.shift())[
            quotes.quote_time.diff() <= 3 * BAR
        ].to_numpy()
        for omega_scale, a, b in [1, alpha, beta] + rng.normal(0, 0.003, (25, 3)):
            if min(a, b) >= 0 and a + b < 1:
                assert (
                    loss
                    <= garch_loss_and_next_variance(returns, omega * omega_scale, a, b)[
                        0
                    ]
                    + 1e-8
                )


def test_regimes_are_stable_under_tighter_convergence_tolerance(spark, sample_dir):
    bars = DataFolder(spark, sample_dir).read("stored_stocks")
    converged = regimes.market_regimes(bars).drop("regime_volatility")
    assert_same_rows(
        converged,
        regimes.market_regimes(bars, 1e-10).drop("regime_volatility"),
        absolute=1e-3,
    )


def test_regimes_label_every_bar(spark, data_dir):
    labelled = as_pandas(models.market_regimes(spark, data_dir))
    bars = load_series("stored_bars", data_dir)
    assert_same_rows(
        zip(labelled.symbol, labelled.bar_time), zip(bars.symbol, bars.bar_time)
    )
    assert labelled.p_turbulent.between(0, 1).all()
    assert ((labelled.regime == "turbulent") == (labelled.p_turbulent > 0.5)).all()
    mean_abs_returns = (
        labelled.merge(load_series("returns", data_dir))
        .groupby("regime")
        .r.agg(lambda returns: returns.abs().mean())
    )
    assert mean_abs_returns["turbulent"] > 1.3 * mean_abs_returns["calm"]


def test_regimes_recover_simulated_turbulent_periods(spark):
    rng = np.random.default_rng(6)
    is_turbulent = np.repeat(rng.random(60) < 0.3, 50)
    prices = 100 * np.exp(rng.normal(0, np.where(is_turbulent, 0.003, 0.001)).cumsum())
    volumes = rng.lognormal(7 + 0.5 * is_turbulent, 0.4).astype(int)
    rows = [
        (*bar[:3], int(bar_volume))
        for bar, bar_volume in zip(make_bars("A", prices), volumes)
    ] + make_bars("FLAT", [5] * 99)

    labelled = as_pandas(
        regimes.market_regimes(create_df(spark, rows, STORED_STOCKS_SCHEMA))
    ).sort_values("bar_time")
    assert (
        np.mean((labelled.query("symbol == 'A'").regime == "turbulent") == is_turbulent)
        > 0.95
    )
    assert set(labelled.query("symbol == 'FLAT'").regime) == {"calm"}
    chunked = regimes.market_regimes(
        create_df(spark, rows, STORED_STOCKS_SCHEMA), span_days=4
    )
    assert_same_rows(chunked, labelled.itertuples(index=False), absolute=1e-4)


def least_squares_values(data_dir):
    rates = load_series("rates", data_dir).query("from_currency != to_currency")
    for date, quotes in rates.groupby(rates.quote_time.dt.date):
        closes = quotes.groupby(list(PAIR_COLUMNS)).rate.last()
        connected = {"USD"}
        for _ in closes:
            connected = connected.union(
                *(pair for pair in closes.index if connected.intersection(pair))
            )
        design = pd.DataFrame(
            {
                code: [(b == code) - (a == code) for a, b in closes.index]
                for code in sorted(connected)
            }
        )
        non_usd_design = design.drop(columns="USD")
        values = dict(
            zip(
                non_usd_design.columns,
                np.exp(np.linalg.lstsq(non_usd_design, np.log(closes))[0]),
            ),
            USD=1.0,
        )
        yield from (
            (date, code, values[code], pair_count)
            for code, pair_count in design.abs().sum().items()
            if pair_count
        )


def test_consistent_values_match_least_squares(spark, data_dir):
    assert_same_rows(
        currencies.fx_consistent_values(spark, data_dir), least_squares_values(data_dir)
    )
