"""Helpers that load full series into pandas so tests can compute expected results by brute force."""

import numpy as np
import pandas as pd

from tests.support import run_sql, to_naive_utc_table
from tickloom.plans.shared_sql import BARS, RATES


def as_pandas(result) -> pd.DataFrame:
    return to_naive_utc_table(result).to_pandas()


def load_series(name: str, data_dir: str) -> pd.DataFrame:
    """Load ``stored_bars``, ``bars``, ``returns`` or ``rates``, sorted by key."""
    return as_pandas(
        run_sql(f"WITH {BARS}, {RATES} SELECT * FROM {name} ORDER BY ALL", data_dir)
    )


def returns_with_lags(data_dir: str) -> pd.DataFrame:
    """Load the returns ``r`` and add their exact five- and ten-minute lags as ``r1`` and ``r2``."""
    returns = lagged = load_series("returns", data_dir)
    for lag in (1, 2):
        shifted = returns.assign(
            bar_time=returns.bar_time + pd.Timedelta(minutes=5 * lag)
        )
        lagged = lagged.merge(
            shifted, how="left", on=["symbol", "bar_time"], suffixes=("", str(lag))
        )
    return lagged


def holdout_start_date(bars: pd.DataFrame) -> pd.Timestamp:
    dates = sorted(set(bars.bar_time.dt.normalize()))
    return dates[-int(np.ceil(len(dates) / 5))]
