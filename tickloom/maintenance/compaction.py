"""Compaction of the tick archive."""

from pyspark.sql import DataFrame

from tickloom.analytics.history import current_bars
from tickloom.session import run_concurrently
from tickloom.sources.archive import read_archive, write_archive
from tickloom.sources.tables import AppendLog


def compact_archive(ticks: DataFrame, path: str, quarantine: AppendLog) -> DataFrame:
    """Deduplicate ``ticks`` to the current row per bar, write a new archive generation at ``path``, and return it.

    Rows with a null time cannot be assigned to a bar and are appended to ``quarantine``.
    """
    spark = ticks.sparkSession
    bars = current_bars(ticks)
    run_concurrently(
        spark,
        lambda: write_archive(bars, path),
        lambda: quarantine.append_missing(ticks.filter("time is null")),
    )
    return read_archive(spark, path, schema=bars.schema.toDDL())
