"""A classifier, shared by all symbols, that predicts whether a bar closes above the previous bar."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.models.holdout import train_test_split_returns

# Features are roughly linear in returns below this scale and logarithmic above it, which limits the effect of bad ticks.
TYPICAL_RETURN = 0.001

# Training features are quantized to steps of 1/8. Returns of 32-bit prices never give a feature magnitude above 13, so
# two features produce fewer than 44,000 bins regardless of the number of examples.
_STEPS_PER_UNIT = 8
_RIDGE = 10.0
_NEWTON_STEPS = 25


def next_bar_direction(bars: DataFrame) -> DataFrame:
    """Return the ``went_up`` label and predicted probability ``p_up`` for each held-out bar with a non-zero return.

    The model is a logistic regression on the two previous returns. Spark counts the examples per feature bin in a
    single pass, and the fit uses only those counts, so it is deterministic.
    """
    train_df, test_df = map(
        _build_labeled_examples, train_test_split_returns(bars, lags=2)
    )
    features = [
        F.asinh(F.coalesce(lag, F.lit(0.0)) / TYPICAL_RETURN)
        for lag in ("lag_1", "lag_2")
    ]
    intercept, *weights = _fit_logistic(train_df, features)
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)),
        F.lit(intercept),
    )
    return test_df.select(
        "symbol", "bar_time", "went_up", (1 / (1 + F.exp(-log_odds))).alias("p_up")
    )


def _build_labeled_examples(returns: DataFrame) -> DataFrame:
    nonzero_returns = returns.filter("log_return != 0 and lag_1 is not null")
    return nonzero_returns.withColumn("went_up", F.col("log_return") > 0)


def _fit_logistic(examples: DataFrame, features: list[Column]) -> list[float]:
    """Fit the intercept and weights by Newton's method. A ridge penalty keeps predictions near 0.5 on small samples."""
    binned_features = [
        F.round(feature * _STEPS_PER_UNIT) / _STEPS_PER_UNIT for feature in features
    ]
    counts = (
        examples.groupBy(*binned_features)
        .agg(F.count("*"), F.count_if("went_up"))
        .collect()
    )
    *bin_values, totals, positives = (
        np.array(sorted(counts), dtype=np.float64).reshape(-1, len(features) + 2).T
    )
    design = np.column_stack([np.ones_like(totals), *bin_values])

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (positives - totals * probs) - _RIDGE * weights
        hessian = (
            design.T * (totals * probs * (1 - probs))
        ) @ design + _RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    return weights.tolist()
