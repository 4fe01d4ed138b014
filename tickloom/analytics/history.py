"""Bar revisions: current state, version history and point-in-time snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, period_start, shift_timestamp
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import ticks
from tickloom.operators.sequences import find_runs
from tickloom.sources.workspace import materialize_with_count


def current_bars(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive to the latest record per bar, with the bar's original row count in ``copies``."""
    return (
        archive.filter("time is not null")
        .groupBy("symbol", "time")
        .agg(
            *(
                F.max_by(name, "archive_seq").alias(name)
                for name in ("value", "volume", "archive_seq")
            ),
            F.count("*").alias("copies"),
        )
    )


def revision_history(stock_messages: DataFrame) -> DataFrame:
    """Return every version of each bar (SCD Type 2), with its validity interval and message count (``sends``)."""
    offset_bucket = F.shiftright("msg_offset", 16)
    distinct_ticks = ticks(stock_messages).distinct()
    versions = find_runs(
        distinct_ticks,
        ["symbol", "time"],
        "msg_offset",
        offset_bucket,
        ["value", "volume"],
    )
    return versions.selectExpr(
        "symbol",
        "time",
        "int(run) as version",
        "first.value as value",
        "first.volume as volume",
        "first.msg_offset as first_offset",
        "first.appended_at as valid_from",
        "following.appended_at as valid_to",
        "length as sends",
    )


def prices_as_known(stock_messages: DataFrame) -> DataFrame:
    """Return each symbol's latest bar at the end of every hour with messages, with point-in-time and final prices."""
    as_of = shift_timestamp(period_start("appended_at", HOUR), HOUR).alias("as_of")
    hour_index = F.row_number().over(Window.orderBy("as_of"))
    hours, hour_count = materialize_with_count(
        stock_messages.select(as_of).distinct().withColumn("hour", hour_index)
    )

    # Partial aggregation shrinks both shuffles, which outweighs the cost of decoding the messages twice.
    decoded_ticks = ticks(stock_messages)
    final_values = decoded_ticks.groupBy("symbol", "time").agg(
        F.max_by("value", "msg_offset").alias("final_value")
    )
    latest_bars = decoded_ticks.groupBy("symbol", as_of).agg(
        F.max(F.struct("time", "msg_offset", "value")).alias("bar")
    )

    # Forward-fill each symbol until its next hour with a message. Defer exploding to hourly rows until the end.
    window = Window.partitionBy("symbol").orderBy("hour")
    snapshots = lookup_join(
        latest_bars, hours, ["as_of"], lookup_rows=hour_count
    ).select(
        "symbol",
        F.max("bar").over(window).alias("bar"),
        F.sequence("hour", F.lead("hour", 1, hour_count + 1).over(window) - 1).alias(
            "hours"
        ),
    )
    snapshots = snapshots.selectExpr(
        "symbol", "bar.time", "bar.value as known_value", "hours"
    )
    joined = snapshots.join(final_values, ["symbol", "time"])
    hourly = lookup_join(
        joined.withColumn("hour", F.explode("hours")),
        hours,
        ["hour"],
        lookup_rows=hour_count,
    )
    return hourly.select("as_of", "symbol", "time", "known_value", "final_value")
