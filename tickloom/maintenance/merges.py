"""Jobs that merge a message log, quarantined messages or the archive into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.history import current_bars
from tickloom.operators.messages import (
    keyed_and_keyless,
    decode_keyed_messages,
    normalize_key_case,
)
from tickloom.operators.ranges import collect_epoch_days
from tickloom.operators.window_stats import recompute_updated_windows
from tickloom.session import run_concurrently
from tickloom.sources.tables import AppendLog, KeyedTable
from tickloom.sources.workspace import materialize

_STORED_LABEL = "stored"


def seed_table(table: KeyedTable, seed_df: DataFrame) -> KeyedTable:
    """Seed ``table`` with ``seed_df`` unless already seeded. Messages take precedence regardless of write order."""
    if not table.is_written(_STORED_LABEL):
        table.upsert(seed_df, _STORED_LABEL)
    return table


def merge_messages(
    table: KeyedTable,
    messages: DataFrame,
    feed: str,
    quarantine: AppendLog,
    *,
    whole_table: bool = False,
) -> DataFrame:
    """Upsert the latest message per key into ``table``; return the merged rows with ``action`` and ``old`` values.

    Only the days covered by the log are read unless ``whole_table`` is set, and only messages newer than the existing
    rows are written. The merge is atomic and idempotent: an interrupted run leaves the table unchanged, and a repeated
    run is a no-op.
    """
    keys = list(table.spec.keys)
    version_cols = table.spec.version
    value_cols = [
        name for name in table.spec.columns if name not in (*keys, *version_cols)
    ]

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            F.struct(*value_cols).alias(name),
            F.struct(*version_cols).alias(f"{name}_version"),
        )

    def join_with_current(keyed: DataFrame) -> DataFrame:
        current = table.read(
            None if whole_table else collect_epoch_days(keyed, "time"),
            with_version=True,
        )
        joined = nest_columns(table.latest(keyed), "new").join(
            nest_columns(current, "old"), keys, "full" if whole_table else "left"
        )
        return materialize(
            joined.withColumn(
                "applies", F.expr("old is null or new_version > old_version")
            )
        )

    with keyed_and_keyless(messages, feed) as (keyed, keyless):
        comparison, _ = run_concurrently(
            table.spark,
            lambda: join_with_current(keyed),
            lambda: quarantine.append_missing(keyless),
        )
    table.upsert(comparison.filter("applies").select(*keys, "new.*", "new_version.*"))
    action_expr = "if(old is null, 'inserted', if(applies and new is distinct from old, 'updated', 'unchanged'))"
    merged_exprs = (
        f"if(applies, new.{name}, old.{name}) as {name}" for name in value_cols
    )
    return comparison.selectExpr(
        *keys, *merged_exprs, f"{action_expr} as action", "old"
    )


def replay_quarantine(table: KeyedTable, quarantine: AppendLog, feed: str) -> DataFrame:
    """Upsert quarantined messages that are valid once their key case is normalized, and return the written rows.

    Messages keep their original log position, so they never overwrite later writes in a streamed table.
    """
    return table.upsert(
        decode_keyed_messages(normalize_key_case(quarantine.read(), feed), feed)
    ).drop("poll_seq")


def restore_from_archive(stocks: KeyedTable, archived_ticks: DataFrame) -> DataFrame:
    """Insert and return the archived bars missing from the stocks table. Existing bars are left unchanged."""
    missing = current_bars(archived_ticks).join(
        stocks.read(), list(stocks.spec.keys), "left_anti"
    )
    return stocks.upsert(missing).drop(*stocks.spec.version)


def refresh_stats(
    stats: KeyedTable, currencies: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute, upsert and return the ``stats`` windows affected by ``updates`` to the ``currencies`` table."""
    refreshed = materialize(recompute_updated_windows(currencies, materialize(updates)))
    stats.upsert(refreshed)
    return refreshed
