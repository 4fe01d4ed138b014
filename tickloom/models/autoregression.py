"""A second-order autoregressive model, AR(2), of returns per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import has_variation
from tickloom.models.holdout import train_test_split_returns
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize_with_count

# The two lags are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def return_autoregression(bars: DataFrame, min_train_rows: int = 50) -> DataFrame:
    """Fit a least-squares AR(2) model per symbol, and return its coefficients and RMSE on the held-out dates.

    The normal equations are solved in closed form from aggregated covariances, so no task has to hold all of a
    symbol's rows. Coefficients are null if the solution is not unique.
    """
    train_df, test_df = (
        returns.filter("lag_2 is not null")
        for returns in train_test_split_returns(bars, lags=2)
    )

    moments = train_df.groupBy("symbol").agg(
        F.count("*").alias("train_rows"),
        (has_variation("lag_1") & has_variation("lag_2")).alias("lags_vary"),
        *(
            F.avg(name).alias(f"mean_{name}")
            for name in ("log_return", "lag_1", "lag_2")
        ),
        F.var_pop("lag_1").alias("s11"),
        F.var_pop("lag_2").alias("s22"),
        F.covar_pop("lag_1", "lag_2").alias("s12"),
        F.covar_pop("lag_1", "log_return").alias("s1y"),
        F.covar_pop("lag_2", "log_return").alias("s2y"),
    )
    is_full_rank = (
        f"lags_vary and s11 * s22 - s12 * s12 > {_COLLINEARITY_TOLERANCE} * s11 * s22"
    )
    models, num_symbols = materialize_with_count(
        moments.filter(F.col("train_rows") >= min_train_rows)
        .withColumn(
            "determinant", F.expr(f"if({is_full_rank}, s11 * s22 - s12 * s12, null)")
        )
        .withColumn("lag1", F.expr("(s22 * s1y - s12 * s2y) / determinant"))
        .withColumn("lag2", F.expr("(s11 * s2y - s12 * s1y) / determinant"))
        .withColumn(
            "intercept",
            F.expr("mean_log_return - lag1 * mean_lag_1 - lag2 * mean_lag_2"),
        )
        .select("symbol", "train_rows", "intercept", "lag1", "lag2")
    )

    test_metrics = (
        lookup_join(test_df, models, ["symbol"], lookup_rows=num_symbols)
        .withColumn(
            "error", F.expr("log_return - (intercept + lag1 * lag_1 + lag2 * lag_2)")
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("test_rows"),
            F.expr("sqrt(avg(error * error)) as test_rmse"),
        )
    )
    return models.join(test_metrics, "symbol", "left").fillna(0, ["test_rows"])
