"""Exact ranks and order statistics without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import with_running_totals

SKETCH_ACCURACY = 1_000

# Ranking partitions values into log-scale blocks, with this many blocks per factor of e.
_BLOCKS_PER_E_FOLD = 32


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each key, ordered by the numeric ``value_col``, then the string ``tie_breaker``."""
    # The logarithm of a double is greater than -750, so the offset puts positive and negative values in separate blocks.
    log_bucket = F.expr(
        f"coalesce(signum({value_col}) * floor((ln(abs({value_col})) + 750) * {_BLOCKS_PER_E_FOLD}), 0)"
    )
    block = F.struct(
        log_bucket, F.when(F.col(value_col) == 0, F.substring(tie_breaker, 1, 2))
    )
    return with_running_totals(
        df, keys, [value_col, tie_breaker], block, rank=(F.sum, F.lit(1))
    )


def quantile_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Summarize each key's values as a small set of ordered bins that are exact around the given quantiles.

    For large keys, a sketch gives an interval around each quantile. Distinct values inside an interval get their own
    bin, and values between intervals are aggregated before the shuffle. Each bin has ``first_rank``, ``last_rank``,
    ``sum_before`` (the sum of all smaller values) and ``observations`` (the key's row count). Use
    :func:`value_at_rank` to read its value. ``df`` is read twice.
    """
    margin = 3 / accuracy
    edge_quantiles = [
        min(max(quantile + offset, 0.0), 1.0)
        for quantile in quantiles
        for offset in (-margin, margin)
    ]
    sketch = F.percentile_approx(value_col, edge_quantiles, accuracy)
    sketches = df.groupBy(*keys).agg(F.count("*").alias("n"), sketch.alias("edges"))
    with_edges = lookup_join(
        df, sketches.filter(F.col("n") > accuracy).drop("n"), keys, "left"
    )

    lower_edge_indices = range(0, len(edge_quantiles), 2)
    in_interval_sql = " or ".join(
        f"{value_col} between edges[{i}] and edges[{i + 1}]" for i in lower_edge_indices
    )
    gap_index_sql = " + ".join(
        f"int({value_col} > edges[{i + 1}])" for i in lower_edge_indices
    )
    bins = with_edges.groupBy(
        *keys,
        F.expr(f"if(edges is null or {in_interval_sql}, {value_col}, null) as exact"),
        F.expr(f"{gap_index_sql} as gap"),
    ).agg(
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        F.count("*").alias("size"),
        F.sum(value_col).alias("total"),
    )

    preceding_bins_window = (
        Window.partitionBy(*keys)
        .orderBy("lowest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = F.coalesce(F.sum("size").over(preceding_bins_window), F.lit(0))
    return bins.select(
        *keys,
        "lowest",
        "highest",
        (rank_offset + 1).alias("first_rank"),
        (rank_offset + F.col("size")).alias("last_rank"),
        F.coalesce(F.sum("total").over(preceding_bins_window), F.lit(0.0)).alias(
            "sum_before"
        ),
        F.sum("size").over(Window.partitionBy(*keys)).alias("observations"),
    )


def value_at_rank(rank: Column) -> Column:
    """Return the value of a :func:`quantile_bins` bin if it contains ``rank``, otherwise null."""
    exact_value = F.when(F.col("lowest") == F.col("highest"), F.col("lowest"))
    value_or_error = exact_value.otherwise(
        F.raise_error("The rank is not near any of the bracketed quantiles.")
    )
    return F.when(rank.between(F.col("first_rank"), F.col("last_rank")), value_or_error)
