"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, which would parse the same
    text repeatedly. Wrapping the expressions in a generator prevents this.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
