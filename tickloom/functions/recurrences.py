"""A linear recurrence that Spark window functions cannot express, computed in NumPy on a chunk within a task."""

import numpy as np


def decayed_sums(values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
    """Compute ``sums[t] = values[t] + decay * sums[t - 1]``. If ``decay`` is an array, return one row per factor.

    Uses a prefix scan that doubles the stride on each pass, replacing a row loop with O(log n) vectorized operations.
    """
    weight = np.asarray(decay, dtype=np.float64)[..., np.newaxis]
    sums = values * np.ones_like(weight)
    stride = 1
    while stride < sums.shape[-1] and weight.any():
        sums[..., stride:] += weight * sums[..., :-stride]
        weight, stride = weight * weight, stride * 2
    return sums
