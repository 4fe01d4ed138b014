"""Jobs that fit and apply the statistical models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    autoregression,
    direction,
    factor,
    garch,
    profiles,
    regimes,
    volume,
)
from tickloom.sources.datasets import DataFolder


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's loading on the dominant common factor of all symbols' returns."""
    return factor.market_factor_loadings(_bars(spark, data_dir))


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model to each symbol's five-minute returns and evaluate it on later days."""
    return autoregression.return_autoregression(_bars(spark, data_dir))


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out bar closes higher, using a classifier trained on all symbols."""
    return direction.next_bar_direction(_bars(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out bar's volume from the symbol's history and the time of day."""
    return volume.volume_forecast(_bars(spark, data_dir))


def volume_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday volume profile."""
    return profiles.volume_profile_clusters(_bars(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar's regime as calm or turbulent using a model of its symbol's returns and volumes."""
    return regimes.market_regimes(_bars(spark, data_dir))


def fx_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per currency pair and forecast volatility one step ahead."""
    return garch.volatility_forecast(
        DataFolder(spark, data_dir).read("stored_currencies")
    )


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("stored_stocks")
