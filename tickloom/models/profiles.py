"""K-means clustering of symbols by intraday volume profile."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.series import traded_bars
from tickloom.functions.times import HOUR, period_number
from tickloom.operators.ranks import with_rank
from tickloom.sources.workspace import materialize_with_count

HOURS_PER_DAY = 24

# K-means has converged when at most this fraction of the symbols would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002
# Profiles within this squared distance are treated as identical.
_DISTANCE_EPSILON = 1e-24

_SQUARED_DISTANCE = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0d, (sum, term) -> sum + term)"


def volume_profile_clusters(bars: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each symbol's k-means ``cluster`` by volume share per UTC hour, and its distance from the cluster mean.

    Clusters are initialised as equal-sized groups ranked by the share traded before noon, rather than at random, so
    the result is deterministic and its within-cluster variance is no higher than that of the initial groups.
    """
    profiles, num_symbols = materialize_with_count(_build_volume_profiles(bars))
    ranked = with_rank(profiles, [], "morning_share", "symbol")
    means, _ = _update_centroids(
        ranked, F.expr(f"{num_clusters} * (rank - 1) div {max(num_symbols, 1)}")
    )

    centroids: list[list[float]] = []
    while num_symbols:
        next_centroids = _reseed_empty_clusters(profiles, means, num_clusters)
        next_means, num_reassigned = _update_centroids(
            profiles,
            _nearest_centroid(next_centroids).cluster,
            _nearest_centroid(centroids).cluster,
        )
        if (
            len(centroids) == len(means) == len(next_centroids) == len(next_means)
            and num_reassigned <= _CONVERGENCE_TOLERANCE * num_symbols
        ):
            break
        centroids, means = next_centroids, next_means

    assigned = profiles.withColumn("cluster", _nearest_centroid(centroids).cluster)
    with_centroid = assigned.withColumn(
        "centre", F.expr(f"{_centroids_to_sql(means)}[cluster]")
    )
    return with_centroid.selectExpr(
        "symbol", "peak_hour", "cluster", f"sqrt({_SQUARED_DISTANCE}) as distance"
    )


def _build_volume_profiles(bars: DataFrame) -> DataFrame:
    hour = F.pmod(period_number("bar_time", HOUR), F.lit(HOURS_PER_DAY)).cast("int")
    hourly = (
        traded_bars(bars)
        .groupBy("symbol", hour.alias("hour"))
        .agg(F.sum("volume").alias("volume"))
    )
    return (
        hourly.groupBy("symbol")
        .agg(
            F.expr("map_from_entries(collect_list(struct(hour, volume))) as volumes"),
            F.expr("sum(volume) as total"),
            F.expr("sum(if(hour < 12, volume, 0)) / sum(volume) as morning_share"),
            F.expr("min_by(hour, struct(-volume, hour)) as peak_hour"),
        )
        .withColumn(
            "profile",
            F.expr(
                f"transform(sequence(0, {HOURS_PER_DAY - 1}), h -> coalesce(volumes[h], 0) / total)"
            ),
        )
        .drop("volumes", "total")
    )


def _centroids_to_sql(centroids: list[list[float]]) -> str:
    return f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid as a struct of its squared ``distance`` and ``cluster`` index."""
    distance_lambda = (
        f"(centre, cluster) -> struct({_SQUARED_DISTANCE} as distance, cluster)"
    )
    return F.expr(
        f"array_min(transform({_centroids_to_sql(centroids)}, {distance_lambda}))"
    )


def _update_centroids(
    profiles: DataFrame, cluster: Column, previous_cluster: Column | None = None
) -> tuple[list[list[float]], int]:
    """Return each non-empty cluster's mean profile and the number of symbols reassigned from ``previous_cluster``."""
    is_reassigned = (
        F.lit(False)
        if previous_cluster is None
        else ~F.col("cluster").eqNullSafe(previous_cluster)
    )
    # Decimal sums are exact, so the means do not depend on the order of summation.
    mean_exprs = ", ".join(
        f"double(sum(cast(profile[{hour}] as decimal(19, 18)))) / count(*)"
        for hour in range(HOURS_PER_DAY)
    )
    assigned = profiles.withColumn("cluster", cluster).withColumn(
        "moved", is_reassigned
    )
    rows = sorted(
        assigned.groupBy("cluster")
        .agg(F.expr(f"array({mean_exprs})"), F.count_if("moved"))
        .collect()
    )
    return [mean for _, mean, _ in rows], sum(count for _, _, count in rows)


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed empty clusters with the profiles furthest from their nearest centroid, while distinct profiles remain."""
    while len(centroids) < num_clusters:
        furthest = profiles.agg(
            F.max(F.struct(_nearest_centroid(centroids).distance, "profile"))
        ).first()[0]
        if furthest[0] <= _DISTANCE_EPSILON:
            break
        centroids = [*centroids, furthest[1]]
    return centroids
