"""Currency graph analytics, with quoted pairs as edges. Edges are skewed toward a few hubs, especially USD."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.series import quote_closes
from tickloom.functions.times import DAY, QUARTER_HOUR, period_number, utc_date
from tickloom.operators.joins import lookup_join
from tickloom.operators.potentials import fit_potentials
from tickloom.sources.schemas import PAIR_COLUMNS, PRICE_CURRENCY
from tickloom.sources.workspace import materialize, materialize_with_count

# Paths whose rates are within this relative tolerance are treated as tied.
_RATE_TIE_TOLERANCE = 1e-12


def cross_rates(
    quotes: DataFrame, bases: Sequence[str], hub: str = PRICE_CURRENCY
) -> DataFrame:
    """Compute 15-minute cross rates from ``bases`` to other currencies via ``hub``, with the direct rate if quoted."""
    closes = quote_closes(quotes, QUARTER_HOUR)
    from_hub = closes.filter(F.col("from_currency") == hub).drop("from_currency")
    base_legs = from_hub.filter(F.col("to_currency").isin(*bases))
    base_legs = base_legs.selectExpr(
        "start_time", "to_currency as from_currency", "close as base_close"
    )
    cross_pairs = lookup_join(
        from_hub.filter(F.col("to_currency") != hub), base_legs, ["start_time"]
    )
    direct = closes.filter(F.col("from_currency").isin(*bases)).withColumnRenamed(
        "close", "direct_rate"
    )
    return (
        cross_pairs.filter("from_currency != to_currency")
        .selectExpr("start_time", *PAIR_COLUMNS, "close / base_close as cross_rate")
        .join(direct, ["start_time", *PAIR_COLUMNS], "left")
    )


def triangular_arbitrage(quotes: DataFrame, min_product: float = 1.001) -> DataFrame:
    """Find three-currency cycles where the product of the 15-minute closing rates exceeds ``min_product``."""
    closes = quote_closes(_drop_same_currency_pairs(quotes), QUARTER_HOUR)
    edges = closes.groupBy(
        "start_time",
        F.least(*PAIR_COLUMNS).alias("low"),
        F.greatest(*PAIR_COLUMNS).alias("high"),
    ).agg(
        F.expr("max(close) filter (where from_currency < to_currency) as up"),
        F.expr("max(close) filter (where from_currency > to_currency) as down"),
    )
    bidirectional_rates = {
        "up": F.expr("coalesce(up, 1 / down)"),
        "down": F.expr("coalesce(down, 1 / up)"),
    }
    cycles = _find_triangles(
        materialize(edges.withColumns(bidirectional_rates))
    ).selectExpr(
        "start_time",
        """stack(2, array(corner, low, high), to_low * up * from_high,
                    array(corner, high, low), to_high * down * from_low) as (stops, product)""",
    )
    profitable = cycles.filter(F.col("product") > min_product)
    return profitable.withColumn(
        "start", F.expr("int(array_position(stops, array_min(stops))) - 1")
    ).selectExpr(
        "start_time",
        "stops[start] as currency_a",
        "stops[(start + 1) % 3] as currency_b",
        "stops[(start + 2) % 3] as currency_c",
        "product",
    )


def _find_triangles(edges: DataFrame) -> DataFrame:
    """List triangles per window: a ``low``-``high`` edge, the opposite vertex ``corner``, and rates to and from it.

    Each triangle is enumerated only from its lowest-degree vertex (Schank and Wagner, 2005). This avoids join skew
    on hubs: each vertex pairs up at most O(sqrt(m)) neighbors, where m is the number of currency pairs.
    """
    endpoints = (
        edges.select("low", "high")
        .distinct()
        .selectExpr("explode(array(low, high)) as currency")
    )
    degrees, currency_count = materialize_with_count(
        endpoints.groupBy("currency").count()
    )
    with_degrees = edges
    for end in ("low", "high"):
        with_degrees = lookup_join(
            with_degrees,
            degrees.toDF(end, f"{end}_degree"),
            [end],
            lookup_rows=currency_count,
        )
    oriented_edges = with_degrees.selectExpr(
        "start_time",
        """if(low_degree <= high_degree,
              struct(low as corner, high as tip, up as outward, down as inward),
              struct(high as corner, low as tip, down as outward, up as inward)) as arm""",
    ).select("start_time", "arm.*")

    low_edges = oriented_edges.toDF("start_time", "corner", "low", "to_low", "from_low")
    high_edges = oriented_edges.toDF(
        "start_time", "corner", "high", "to_high", "from_high"
    )
    wedges = low_edges.join(high_edges, ["start_time", "corner"]).filter("low < high")
    return wedges.join(edges, ["start_time", "low", "high"])


def conversion_routes(quotes: DataFrame, origin: str = PRICE_CURRENCY) -> DataFrame:
    """Find the shortest conversion path from ``origin`` to each reachable currency, per day.

    Returns the hop count, the best rate among the shortest paths, and the preceding currency (``via``).
    Runs a breadth-first search over all days at once, one hop per iteration, until the frontier is empty.
    """
    bidirectional_edges = quote_closes(_drop_same_currency_pairs(quotes), DAY).select(
        utc_date("start_time").alias("quote_date"),
        F.expr(
            """stack(2, from_currency, to_currency, double(close), false,
                        to_currency, from_currency, 1 / close, true) as (via, currency, rate, inverted)"""
        ),
    )
    preferred_rate = F.min_by("rate", "inverted").alias("rate")
    edges = materialize(
        bidirectional_edges.groupBy("quote_date", "via", "currency").agg(preferred_rate)
    )

    first_hops = edges.selectExpr(
        "quote_date", "currency", "1 as hops", "rate as best_rate", "via"
    )
    frontier, frontier_size = materialize_with_count(
        first_hops.filter(F.col("via") == origin)
    )
    levels = [frontier]
    non_origin_edges = edges.filter(
        (F.col("via") != origin) & (F.col("currency") != origin)
    )
    while frontier_size:
        # Edges are bidirectional, so any visited neighbor of the frontier is in the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        frontier, frontier_size = materialize_with_count(
            _expand_frontier(frontier, frontier_size, non_origin_edges, visited)
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)


def _expand_frontier(
    frontier: DataFrame, frontier_size: int, edges: DataFrame, visited: DataFrame
) -> DataFrame:
    keys = ["quote_date", "currency"]
    prefixes = frontier.selectExpr(
        "quote_date", "currency as via", "hops + 1 as hops", "best_rate as rate_so_far"
    )
    extended = lookup_join(
        edges,
        prefixes,
        ["quote_date", "via"],
        lookup_rows=frontier_size,
        fine_keys=True,
    )
    paths = extended.selectExpr(*keys, "hops", "via", "rate_so_far * rate as rate")
    # Each window partition has at most one path per neighbor, regardless of the number of quotes.
    best_rate = F.max("rate").over(Window.partitionBy(*keys))
    unvisited = paths.join(visited, keys, "left_anti").withColumn(
        "best_rate", best_rate
    )
    best_paths = unvisited.filter(
        F.col("rate") >= F.col("best_rate") * (1 - _RATE_TIE_TOLERANCE)
    )
    return best_paths.groupBy(*keys, "hops", "best_rate").agg(F.min("via").alias("via"))


def consistent_values(quotes: DataFrame) -> DataFrame:
    """Fit one USD rate per day and currency, using least squares on the logs of all of that day's closing rates."""
    edges = quote_closes(_drop_same_currency_pairs(quotes), DAY).select(
        period_number("start_time", DAY).alias("graph"),
        F.col("from_currency").alias("source"),
        F.col("to_currency").alias("target"),
        F.log("close").alias("difference"),
    )
    return fit_potentials(edges, PRICE_CURRENCY).selectExpr(
        "date_from_unix_date(int(graph)) as quote_date",
        "node as currency",
        "exp(potential) as units_per_usd",
        "degree as pairs",
    )


def _drop_same_currency_pairs(quotes: DataFrame) -> DataFrame:
    return quotes.filter("from_currency != to_currency")
