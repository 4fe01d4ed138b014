"""Last-write-wins semantics on DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``version_columns``, preserving its null values.

    Uses an aggregation rather than a window, so duplicates are partially aggregated before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, *version_columns)
    ]
    grouped = df.groupBy(*keys)
    if len(version_columns) == 1:
        # Aggregating per column lets Spark use hash aggregation for numbers and timestamps; a struct would need a sort.
        latest = grouped.agg(
            *(
                F.max_by(name, version_columns[0]).alias(name)
                for name in (*version_columns, *value_columns)
            )
        )
    else:
        latest = grouped.agg(
            F.max(F.struct(*version_columns, *value_columns)).alias("latest")
        ).select(*keys, "latest.*")
    return latest.select(*df.columns)


def detect_changes(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows that are new or differ from ``current``.

    ``action`` is ``inserted`` or ``updated``, and ``old`` holds the previous values. Null equals null, NaN equals NaN.
    """
    values = F.struct(*(name for name in current.columns if name not in keys))
    joined = incoming.select(*current.columns).join(
        current.select(*keys, values.alias("old")), list(keys), "left"
    )
    action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return joined.filter(~values.eqNullSafe(F.col("old"))).withColumn("action", action)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError``, with an example, if a key is duplicated or contains a null."""
    violation_sql = " or ".join(["count > 1", *(f"{key} is null" for key in keys)])
    example = df.groupBy(*keys).count().filter(violation_sql).first()
    if example:
        raise ValueError(
            f"Keys must be filled and unique, but found {example.asDict()}."
        )
