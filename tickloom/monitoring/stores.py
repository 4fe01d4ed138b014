"""Summaries of the keyed tables and reconciliation against the archive."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import BAR_LENGTH, micros, period_number, utc_date
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import pair_topic


def table_inventory(
    stocks: DataFrame, currencies: DataFrame, currencies_stats: DataFrame
) -> DataFrame:
    """Return the row count, time range and range of the value, rate or change per table and instrument."""
    projections = [
        stocks.select(F.lit("stocks"), "symbol", "time", "value"),
        currencies.select(F.lit("currencies"), pair_topic(), "time", "exchange_rate"),
        currencies_stats.select(
            F.lit("currencies_stats"), pair_topic(), "start_time", "change"
        ),
    ]
    combined = reduce(DataFrame.union, projections).toDF(
        "table_name", "instrument", "time", "measure"
    )
    return combined.groupBy("table_name", "instrument").agg(
        F.count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min("measure").alias("lowest"),
        F.max("measure").alias("highest"),
    )


def sink_totals(**sinks: DataFrame) -> DataFrame:
    """Return the row count, latest time and sum of finite values per sink and instrument.

    Each sink must have three columns, in order: instrument, time and a numeric value.
    """
    combined = reduce(
        DataFrame.union, (df.select(F.lit(name), "*") for name, df in sinks.items())
    )
    grouped = combined.toDF("sink", "instrument", "time", "number").groupBy(
        "sink", "instrument"
    )
    total = F.sum(finite_or_null("number"))
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.max("time").alias("last_time"),
        total.alias("total"),
    )


def key_ranges(stocks: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the row count and the remaining columns of the first and last key, per table and leading key value."""
    stock_keys = stocks.select(
        F.lit("stocks"), "symbol", F.lit(None).cast("string"), "time"
    )
    currency_keys = currencies.select(
        F.lit("currencies"), "from_currency", "to_currency", "time"
    )
    series_stats = (
        stock_keys.union(currency_keys)
        .toDF("table_name", "group_key", "to_currency", "time")
        .groupBy("table_name", "group_key", "to_currency")
        .agg(
            F.count("*").alias("held"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    return series_stats.groupBy("table_name", "group_key").agg(
        F.sum("held").alias("row_count"),
        F.min("to_currency").alias("first_to_currency"),
        F.min_by("earliest", F.struct("to_currency")).alias("first_time"),
        F.max("to_currency").alias("last_to_currency"),
        F.max_by("latest", F.struct("to_currency")).alias("last_time"),
    )


def coverage_dips(
    stocks: DataFrame, min_share: float = 0.75, min_bars: int = 3
) -> DataFrame:
    """Find runs of at least ``min_bars`` bar periods with low symbol coverage, such as during a writer outage.

    A period has low coverage if its symbol count is below ``min_share`` of the day's median. Empty periods between a
    day's first and last bar also count as low coverage.
    """
    by_period = stocks.groupBy(
        utc_date("time").alias("date"),
        period_number("time", BAR_LENGTH).alias("period"),
    )
    day_window = Window.partitionBy("date")
    ordered_window = day_window.orderBy("period")
    coverage = by_period.agg(F.count_distinct("symbol").alias("symbols")).withColumns(
        {
            "usual_symbols": F.median("symbols").over(day_window),
            "next_period": F.lead("period").over(ordered_window),
        }
    )
    low_coverage = (
        coverage.withColumn(
            "slot",
            F.expr("explode(sequence(period, coalesce(next_period - 1, period)))"),
        )
        .selectExpr(
            "date",
            "slot as period",
            "if(slot = period, symbols, 0) as symbols",
            "usual_symbols",
        )
        .filter(F.col("symbols") < min_share * F.col("usual_symbols"))
    )
    return (
        low_coverage.withColumn(
            "stretch", F.col("period") - F.row_number().over(ordered_window)
        )
        .groupBy("date", "stretch")
        .agg(
            F.timestamp_micros(F.min("period") * micros(BAR_LENGTH)).alias(
                "start_time"
            ),
            F.count("*").alias("periods"),
            F.min("symbols").alias("fewest_symbols"),
            F.min("usual_symbols").alias("usual_symbols"),
        )
        .filter(F.col("periods") >= min_bars)
        .drop("date", "stretch")
    )


def archive_disagreements(archived_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return missing or mismatched bars between a compacted archive and ``stocks``, in each symbol's archived range."""
    archived_ranges = archived_bars.groupBy("symbol").agg(
        F.min("time").alias("since"), F.max("time").alias("until")
    )
    stored = lookup_join(stocks, archived_ranges, ["symbol"]).filter(
        "time between since and until"
    )
    join_keys = ["symbol", "time"]
    bar = F.struct("value", "volume")
    archived = archived_bars.select(*join_keys, bar.alias("archive"))
    joined = archived.join(
        stored.select(*join_keys, bar.alias("stored")), join_keys, "full"
    )
    return joined.filter("archive is distinct from stored").selectExpr(
        *join_keys,
        """case when stored is null then 'missing_in_store' when archive is null then 'missing_in_archive'
                else 'different' end as status""",
        "archive.value as archive_value",
        "archive.volume as archive_volume",
        "stored.value as stored_value",
        "stored.volume as stored_volume",
    )
