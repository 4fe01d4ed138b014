"""Test the recursive indicators against reference implementations that loop over each symbol's bars."""

from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest

from tests.brute_force import load_series
from tests.support import assert_same_rows, at, write_datasets
from tickloom.analytics.indicators import macd, relative_strength
from tickloom.plans import stocks
from tickloom.sources.datasets import DataFolder


def exponential_average(values, span):
    return np.array(
        list(
            accumulate(
                values,
                lambda average, value: average + 2 / (span + 1) * (value - average),
            )
        )
    )


def looped_macd(data_dir):
    for symbol, bars in load_series("bars", data_dir).groupby("symbol"):
        fast_ema = exponential_average(bars.price, 12)
        slow_ema = exponential_average(bars.price, 26)
        for row in zip(
            bars.bar_time,
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            exponential_average(fast_ema - slow_ema, 9),
        ):
            yield symbol, *row


def looped_relative_strength(data_dir):
    for symbol, bars in load_series("bars", data_dir).groupby("symbol"):
        price_changes = np.diff(bars.price)
        avg_gains, avg_losses = (
            accumulate(
                changes[14:],
                lambda average, change: (13 * average + change) / 14,
                initial=changes[:14].sum() / 14,
            )
            for changes in (price_changes.clip(min=0), (-price_changes).clip(min=0))
        )
        for bar_time, gain, loss in zip(bars.bar_time[14:], avg_gains, avg_losses):
            yield symbol, bar_time, 100 * gain / (gain + loss) if gain + loss else 50.0


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory):
    """Write one symbol's history, far longer than the averages' effective lookback, with a long flat-price period."""
    log_returns = np.random.default_rng(2).normal(0, 0.002, 40_000)
    log_returns[19_000:22_000] = 0
    prices = 50 * np.exp(log_returns.cumsum())
    bars = [
        ("BUSY", at("00:00") + timedelta(minutes=5 * step), price, 1)
        for step, price in enumerate(prices)
    ]
    return write_datasets(tmp_path_factory.mktemp("long"), stored_stocks=bars)


def test_macd(spark, data_dir):
    assert_same_rows(stocks.macd_signal(spark, data_dir), looped_macd(data_dir))


def test_relative_strength(spark, data_dir):
    assert_same_rows(
        stocks.relative_strength_index(spark, data_dir),
        looped_relative_strength(data_dir),
    )


@pytest.mark.parametrize(
    ("indicator", "looped"),
    [(macd, looped_macd), (relative_strength, looped_relative_strength)],
)
def test_chunked_indicator_matches_single_pass_on_long_history(
    spark, long_history_dir, indicator, looped
):
    bars_df = DataFolder(spark, long_history_dir).read("stored_stocks")
    assert_same_rows(indicator(bars_df, chunk_rows=7_000), looped(long_history_dir))
