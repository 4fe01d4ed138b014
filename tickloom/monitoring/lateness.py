"""Quote arrival latency and the late quotes dropped by watermarks."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    MINUTE,
    micros,
    micros_between,
    period_number,
    period_start,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import with_event_time
from tickloom.operators.sequences import with_running_totals
from tickloom.operators.window_stats import WATERMARK_DELAY, WINDOW_LENGTH
from tickloom.sources.schemas import PAIR_COLUMNS
from tickloom.sources.workspace import materialize

CANDIDATE_DELAYS = tuple(minutes * MINUTE for minutes in (0, 5, 15, 30, 60, 240))

# Limits the rank error of approximate quantiles to 1 / 1,000 of the rows.
_QUANTILE_ACCURACY = 1_000


def delay_quantiles(fx_messages: DataFrame) -> DataFrame:
    """Return p50, p95, p99 and maximum seconds from event time to arrival, per topic and overall (null topic)."""
    events = with_event_time(fx_messages, "fx").filter("time is not null")
    delays = events.select(
        "topic",
        "msg_offset",
        (micros_between("time", "appended_at") / 1e6).alias("delay"),
    )
    summary = (
        delays.distinct()
        .rollup("topic")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "p"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
    return summary.selectExpr(
        "topic", "messages", "p[0] as p50", "p[1] as p95", "p[2] as p99", "max_delay"
    )


def watermark_losses(
    quotes: DataFrame, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count worst-case dropped quotes per pair and candidate delay, advancing the watermark after every message."""
    arrivals = materialize(
        quotes.drop("exchange_rate")
        .distinct()
        .select(*PAIR_COLUMNS, "time", "appended_at")
    )
    flagged = _with_lateness(arrivals, F.col("appended_at"), delays)
    return (
        flagged.groupBy(
            *PAIR_COLUMNS,
            (F.col("delay") / micros(MINUTE)).cast("int").alias("delay_minutes"),
        )
        .agg(F.count("*").alias("quotes"), F.count_if("too_late").alias("dropped"))
        .withColumn("dropped_share", F.expr("dropped / quotes"))
    )


def dropped_quotes(
    quotes: DataFrame, batch_period: timedelta, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the quotes a statistics stream would drop as late with one micro-batch per ``batch_period`` of arrivals."""
    flagged = _with_lateness(
        materialize(quotes.distinct()),
        period_start("appended_at", batch_period),
        [delay],
    )
    return flagged.filter("too_late").select(*quotes.columns)


def _with_lateness(
    quotes: DataFrame, arrival_time: Column, delays: Sequence[timedelta]
) -> DataFrame:
    """Return one row per quote and ``delay`` (microseconds), flagged ``too_late`` if it arrived after its window closed.

    A window closes on the first arrival of a quote whose event time is at or after its deadline (window end plus delay).
    Deadlines align with fixed time buckets, so only each bucket's first arrival needs sorting, not every quote.
    """
    bucket_size = timedelta(microseconds=gcd(*map(micros, (WINDOW_LENGTH, *delays))))
    first_arrivals = quotes.groupBy(period_start("time", bucket_size).alias("at")).agg(
        F.min(arrival_time).alias("first_arrival")
    )

    windowed = quotes.withColumn("start_time", period_start("time", WINDOW_LENGTH))
    deadlines = (
        windowed.select("start_time")
        .distinct()
        .withColumn(
            "delay",
            F.explode(F.lit([micros(delay) for delay in delays]).cast("array<bigint>")),
        )
        .withColumn(
            "at",
            F.timestamp_micros(
                F.unix_micros("start_time") + micros(WINDOW_LENGTH) + F.col("delay")
            ),
        )
    )
    reverse_timeline = with_running_totals(
        first_arrivals.unionByName(deadlines, allowMissingColumns=True),
        [],
        [F.desc("at"), F.asc_nulls_first("delay")],
        -period_number("at", DAY),
        closed_at=(F.min, F.col("first_arrival")),
    )
    close_times = reverse_timeline.filter("delay is not null").select(
        "start_time", "delay", "closed_at"
    )
    return lookup_join(windowed, close_times, ["start_time"]).withColumn(
        "too_late", arrival_time > F.col("closed_at")
    )
