"""Numeric functions that return null instead of raising an error when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite_positive(col_name: str) -> Column:
    """Check that a price or rate is finite and positive. Spark sorts NaN above infinity, so NaN is rejected too."""
    value = F.col(col_name)
    return (value > 0) & (value < _INFINITY)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(
        F.abs(value) < _INFINITY, F.col(value) if isinstance(value, str) else value
    )


def relative_change(old: Column | str, new: Column | str) -> Column:
    """Return ``new / old - 1`` in double precision; null if either is null or ``old`` is zero."""
    return F.try_divide(new, old) - 1


def log_return(old: Column | str, new: Column | str) -> Column:
    """Return ``ln(new / old)`` in double precision; null if either is null."""
    return F.log(F.try_divide(new, old))


def has_variation(value: Column | str, tolerance: float = 0.0) -> Column:
    """Aggregate: whether a group's range exceeds ``tolerance``. Unlike variance, this has no summation error."""
    return F.max(value) - F.min(value) > tolerance


def slope(y: Column | str, x: Column | str, tolerance: float = 0.0) -> Column:
    """Aggregate: least-squares slope of ``y`` on ``x``; null if ``x`` is constant, exactly 0 if only ``y`` is."""
    fitted_slope = F.when(
        has_variation(y), F.try_divide(F.covar_pop(y, x), F.var_pop(x))
    ).otherwise(0.0)
    return F.when(has_variation(x, tolerance), fitted_slope)


def correlation(y: Column | str, x: Column | str, tolerance: float = 0.0) -> Column:
    """Aggregate: Pearson correlation coefficient; null if either column is constant."""
    coefficient = F.try_divide(F.covar_pop(y, x), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(has_variation(x, tolerance) & has_variation(y), coefficient)
