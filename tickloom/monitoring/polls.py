"""Provider health reports based on poll outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, period_start
from tickloom.operators.messages import pair_topic
from tickloom.operators.payloads import (
    detect_snapshot_changes,
    validate_fx,
    validate_intraday,
    poll_block,
)
from tickloom.operators.sequences import find_runs


def union_polls(intraday_polls: DataFrame, fx_polls: DataFrame) -> DataFrame:
    """Union the polls of both feeds, adding the ``feed`` and the requested ``instrument``."""
    stock = intraday_polls.withColumns(
        {"feed": F.lit("stock"), "instrument": F.col("symbol")}
    )
    fx = fx_polls.withColumns({"feed": F.lit("fx"), "instrument": pair_topic()})
    return stock.unionByName(fx, allowMissingColumns=True)


def poll_outcomes(intraday_polls: DataFrame, fx_polls: DataFrame) -> DataFrame:
    """Return one narrow row per poll with its rejection ``reason`` (null if valid) and, for stock polls, ``marker``."""
    validated = union_polls(validate_intraday(intraday_polls), validate_fx(fx_polls))
    return validated.select(
        "feed", "poll_seq", "instrument", "polled_at", "key_slot", "marker", "reason"
    ).distinct()


def reject_reasons(outcomes: DataFrame) -> DataFrame:
    """Return ``feed``, ``poll_seq`` and ``reason`` for invalid polls and unchanged stock snapshots."""
    snapshots = outcomes.filter("feed = 'stock' and reason is null")
    unchanged = detect_snapshot_changes(
        snapshots.selectExpr("instrument as symbol", "poll_seq", "marker")
    ).filter("not changed")
    invalid = outcomes.filter("reason is not null").select("feed", "poll_seq", "reason")
    return invalid.union(
        unchanged.select(F.lit("stock"), "poll_seq", F.lit("unchanged"))
    )


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count valid, throttled and failed calls per feed, credential slot and clock hour."""
    return (
        outcomes.groupBy(
            "feed", "key_slot", period_start("polled_at", HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("polls"),
            F.expr("count_if(reason is null) as valid"),
            F.expr("count_if(reason = 'throttled') as throttled"),
            F.expr("count_if(reason != 'throttled') as failed"),
        )
        .withColumn("valid_share", F.expr("valid / polls"))
    )


def outages(outcomes: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive invalid polls per instrument, with their recovery times."""
    polls = outcomes.selectExpr(
        "feed", "instrument", "poll_seq", "polled_at", "reason is not null as failed"
    )
    runs = find_runs(
        polls,
        ["feed", "instrument"],
        "poll_seq",
        poll_block(),
        ["failed"],
        min_failures,
    )
    return runs.filter("first.failed").selectExpr(
        "feed",
        "instrument",
        "first.poll_seq as first_seq",
        "first.polled_at as started_at",
        "length as failures",
        "following.polled_at as recovered_at",
    )
