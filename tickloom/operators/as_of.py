"""As-of join to exchange rates, resistant to skew from hot symbols or currency pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, micros, micros_between
from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import assign_blocks, with_running_totals


def join_rates_as_of(
    df: DataFrame,
    time_col: str,
    rates: DataFrame,
    currencies: Sequence[str],
    max_age: timedelta,
) -> DataFrame:
    """Return each row once per ``currency``, with the latest ``quote_time`` and ``exchange_rate`` as of ``time_col``.

    ``rates`` must have one row per ``currency`` and ``quote_time``. A quote is valid from its time until the next quote,
    for at most ``max_age``. Both columns are null if no quote is valid.

    Only the distinct timestamps of ``df`` are sorted with the quotes. The matches are then equi-joined back to ``df``.
    """
    exploded_currency = F.explode(F.lit(list(dict.fromkeys(currencies)))).alias(
        "currency"
    )
    lookup_times = (
        df.select(time_col)
        .distinct()
        .select(time_col, exploded_currency, F.lit(True).alias("asked"))
    )
    quotes = rates.select(
        "*", F.col("quote_time").alias(time_col), F.lit(False).alias("asked")
    )
    timeline = with_running_totals(
        assign_blocks(
            quotes.unionByName(lookup_times, allowMissingColumns=True),
            ["currency"],
            time_col,
            HOUR,
        ),
        ["currency"],
        [time_col, "asked"],
        F.col("block"),
        quote=(F.max, F.when(~F.col("asked"), F.struct("quote_time", "exchange_rate"))),
    )
    matched_rates = timeline.filter(
        F.col("asked")
        & (micros_between("quote.quote_time", time_col) <= micros(max_age))
    )
    join_keys = [time_col, "currency"]
    return lookup_join(
        df.select("*", exploded_currency),
        matched_rates.select(*join_keys, "quote.*"),
        join_keys,
        "left",
        fine_keys=True,
    )
