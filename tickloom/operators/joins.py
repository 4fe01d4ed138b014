"""Joins between a large, potentially skewed table and a lookup table with a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.workspace import materialize_with_count

# Broadcast a lookup if Spark's size estimate is within the byte limit or, failing that, its count is within the row limit.
BROADCAST_BYTES = 4 << 20
BROADCAST_ROWS = 500_000

SALTS = 32


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    fine_keys: bool = False,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup``, using a broadcast join if it is small enough and :func:`salted_join` if not.

    Args:
        lookup_rows: An upper bound on the lookup's row count, if known. Avoids estimating or counting the lookup.
        fine_keys: Whether the join keys have high cardinality (timestamps or polls, rather than instruments).
            Replicating such a lookup per salt would make it larger than ``rows``, so hot keys are left for adaptive
            query execution to split.
        salt_by: See :func:`salted_join`.
    """
    if lookup_rows is None:
        if _estimated_bytes(lookup) <= BROADCAST_BYTES:
            return rows.join(F.broadcast(lookup), list(keys), how)
        lookup, lookup_rows = materialize_with_count(lookup)
    if lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        1 if fine_keys else SALTS,
        keys if fine_keys else salt_by,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_salts: int = SALTS,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join that spreads each key of ``rows`` over ``num_salts`` tasks.

    The salt is a hash of the ``salt_by`` columns (all columns by default), so partitioning is deterministic across task
    retries. It also forces a dedicated shuffle on both sides, which lets adaptive query execution split any partition
    that is still too large.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*(salt_by or rows.columns)), F.lit(num_salts))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
