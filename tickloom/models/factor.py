"""The dominant common factor (first principal component) of all symbols' returns."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import bar_returns
from tickloom.functions.numbers import has_variation
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize, materialize_with_metrics

# Convergence threshold for the L2 norm of the loadings' estimated error.
TOLERANCE = 1e-7


def market_factor_loadings(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each symbol's ``loading`` on the first principal component, and the component's ``explained_share``.

    Returns are standardised, and missing values are then treated as 0. The loadings have unit norm and a positive sum.
    """
    returns = materialize(bar_returns(bars))
    moments = returns.groupBy("symbol").agg(
        F.count("*").alias("size"),
        F.avg("log_return").alias("mean"),
        F.when(has_variation("log_return"), F.stddev_pop("log_return")).alias(
            "deviation"
        ),
    )
    # Nearly equal loadings are a good initial guess; the jitter avoids missing a factor with mixed-sign loadings.
    initial_guess = F.expr("1 + pmod(xxhash64(symbol), 1000003) / 4e6")
    symbol_stats, totals = materialize_with_metrics(
        moments.filter(f"size >= {min_returns} and deviation > 0").withColumn(
            "guess", initial_guess
        ),
        symbols=F.count("*"),
        entries=F.expr("coalesce(sum(size), 0)"),
        length=F.expr("coalesce(sqrt(sum(guess * guess)), 0)"),
    )
    if not totals["symbols"]:
        return symbol_stats.selectExpr(
            "symbol", "guess as loading", "guess as explained_share"
        )

    returns_with_stats = lookup_join(
        returns, symbol_stats, ["symbol"], lookup_rows=totals["symbols"]
    )
    entries = returns_with_stats.selectExpr(
        "symbol", "bar_time", "(log_return - mean) / deviation as entry"
    )
    matrix = _ReturnMatrix(entries, totals["symbols"])
    initial_basis = symbol_stats.select(
        "symbol", F.array(F.col("guess") / totals["length"]).alias("basis")
    )
    eigenvector, eigenvalue = _lanczos(matrix, initial_basis)

    loading_sum, norm = eigenvector.selectExpr(
        "sum(loading)", "sqrt(sum(loading * loading))"
    ).first()
    # A standardised column's sum of squares equals its number of entries.
    explained_share = F.lit(eigenvalue / totals["entries"])
    return eigenvector.withColumns(
        {
            "loading": F.col("loading") / math.copysign(norm, loading_sum),
            "explained_share": explained_share,
        }
    )


class _ReturnMatrix:
    """A sparse matrix with a row per bar time and a column per symbol, stored in coordinate (COO) format."""

    def __init__(self, entries: DataFrame, symbols: int) -> None:
        self._entries = materialize(entries)
        self._times = self._entries.select("bar_time").distinct().count()
        self.symbols = symbols

    def gram_product(self, vector: DataFrame) -> DataFrame:
        """Compute ``A.T @ A @ vector`` for this matrix, from a ``weight`` per symbol to an ``image`` per symbol."""
        with_weights = lookup_join(
            self._entries, vector, ["symbol"], lookup_rows=self.symbols
        )
        factor = with_weights.groupBy("bar_time").agg(
            F.expr("sum(entry * weight) as factor")
        )
        with_factor = lookup_join(
            self._entries, factor, ["bar_time"], lookup_rows=self._times, fine_keys=True
        )
        return with_factor.groupBy("symbol").agg(F.expr("sum(entry * factor) as image"))


def _lanczos(matrix: _ReturnMatrix, vectors: DataFrame) -> tuple[DataFrame, float]:
    """Return the leading eigenvector of the Gram matrix, as a ``loading`` per symbol, and its eigenvalue.

    Lanczos iteration needs far fewer passes than power iteration. The orthonormal ``basis`` stays distributed as an
    array per symbol; only a few dot products per pass are collected to the driver.
    """
    projected = np.zeros((0, 0))
    while True:
        basis_size = len(projected) + 1
        product = matrix.gram_product(
            vectors.selectExpr("symbol", "element_at(basis, -1) as weight")
        )
        dot_products = {
            f"overlap_{i}": F.expr(f"sum(basis[{i}] * image)")
            for i in range(basis_size)
        }
        squared_norm = F.expr("sum(image * image)")
        vectors, metrics = materialize_with_metrics(
            vectors.join(product, "symbol"), squares=squared_norm, **dot_products
        )
        coefficients = np.array([metrics[name] for name in dot_products])
        residual_norm = float(
            np.sqrt(max(metrics["squares"] - coefficients @ coefficients, 0))
        )

        projected = np.pad(projected, (0, 1))
        projected[-1] = coefficients
        eigenvalues, eigenvectors = np.linalg.eigh(projected)
        eigengap = eigenvalues[-1] - eigenvalues[-2] if basis_size > 1 else 0
        subspace_exhausted = (
            basis_size == matrix.symbols
            or residual_norm <= TOLERANCE * np.sqrt(metrics["squares"])
        )
        if (
            subspace_exhausted
            or residual_norm * abs(eigenvectors[-1, -1]) <= TOLERANCE * eigengap
        ):
            return vectors.select(
                "symbol", _combine_basis_vectors(eigenvectors[:, -1]).alias("loading")
            ), float(eigenvalues[-1])

        next_vector = (
            F.col("image") - _combine_basis_vectors(coefficients)
        ) / residual_norm
        vectors = vectors.select(
            "symbol", F.array_append("basis", next_vector).alias("basis")
        )


def _combine_basis_vectors(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"basis[{i}] * {weight!r}d" for i, weight in enumerate(weights.tolist())
        )
    )
