"""Test the code paths for skewed keys and very large tables, triggered here by lowering size thresholds."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, at, create_df
from tickloom.functions.times import HOUR
from tickloom.operators import joins, sequences
from tickloom.operators.graphs import connected_components, local_connected_components
from tickloom.operators.ranks import quantile_bins, value_at_rank, with_rank
from tickloom.plans import (
    catalog,
    currencies_sql,
    health_sql,
    stocks_sql,
    tables_sql,
    topics_sql,
)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("max_drawdown", stocks_sql.MAX_DRAWDOWN),
        ("log_retention", topics_sql.LOG_RETENTION),
        ("market_stream_app", tables_sql.MARKET_STREAM_APP),
        ("fx_watermark_tuning", health_sql.FX_WATERMARK_TUNING),
        ("fx_conversion_routes", currencies_sql.FX_CONVERSION_ROUTES),
        ("stock_prices_in_currencies", currencies_sql.STOCK_PRICES_IN_CURRENCIES),
    ],
    ids=lambda value: value if value in catalog.JOBS else "",
)
def test_jobs_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name, statement
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    assert_matches_sql(catalog.JOBS[name](spark, awkward_dir), statement, awkward_dir)


@pytest.mark.parametrize(
    "name", ["fx_time_weighted_rate", "fx_trailing_range", "stock_prices_in_currencies"]
)
def test_jobs_match_sql_with_small_blocks(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(sequences, "BLOCK_TIMES", 3)
    assert_matches_sql(
        catalog.JOBS[name](spark, data_dir),
        getattr(currencies_sql, name.upper()),
        data_dir,
    )


def test_burst_within_one_hour_is_split_into_multiple_blocks(spark):
    burst_df = spark.range(400_000).selectExpr(
        "'USD' as pair", "timestamp_micros(id * 50) as time"
    )
    sizes = [
        size
        for _, size in sequences.assign_blocks(burst_df, ["pair"], "time", HOUR)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert sum(sizes) == 400_000 and len(sizes) > 10 and max(sizes) < 120_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ("hot", "hot", "other", None)
    skewed_df = create_df(
        spark,
        [(key, number) for number in range(50) for key in keys],
        "key string, number int",
    )
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("unused", 3)], "key string, found int"
    )
    assert_same_rows(
        joins.salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_ranks_are_exact_across_signs_magnitudes_and_ties(spark):
    values = [
        0.0,
        -0.0,
        0.0,
        1e-300,
        -1e-300,
        1e300,
        -1e300,
        0.5,
        0.5,
        0.500001,
        -0.5,
        -0.500001,
        1.0,
        -1.0,
    ]
    rows = [(f"name {99 - i}", value) for i, value in enumerate(values)]
    ranked_df = with_rank(
        create_df(spark, rows, "name string, value double"), [], "value", "name"
    )
    assert_same_rows(
        ranked_df,
        [
            (*row, rank)
            for rank, row in enumerate(sorted(rows, key=lambda row: row[::-1]), 1)
        ],
    )


@pytest.mark.parametrize("quantile", [0.01, 0.5])
def test_order_statistics_are_exact_after_binning(spark, quantile):
    rng = Random(3)
    values = {
        "busy": [round(rng.gauss(0, 1), 3) for _ in range(20_000)],
        "tied": [1.0] * 3_000,
        "small": [3.0, 1.0],
    }
    df = create_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value double",
    )
    bins_df = quantile_bins(df.repartition(5), ["key"], "value", [quantile])
    rank = F.floor(F.col("observations") * quantile) + 1

    expected = [
        (key, sorted(group)[int(len(group) * quantile)])
        for key, group in values.items()
    ]
    assert_same_rows(bins_df.groupBy("key").agg(F.max(value_at_rank(rank))), expected)
    assert bins_df.count() < 200


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = [f"n{i:03d}" for i in np.random.default_rng(5).permutation(90)]
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (chain[1], chain[0]),
        ("loop", "loop"),
    ]
    components_df = connected_components(create_df(spark, edges, "a string, b string"))
    assert_same_rows(
        components_df,
        [
            (node, min(group))
            for group in (chain, star)
            for node in group
            if node != min(group)
        ],
    )


def test_connected_components_matches_local_implementation_on_random_graph(spark):
    sources, targets = np.random.default_rng(8).integers(0, 3000, (2, 2000))
    components_df = connected_components(
        create_df(spark, zip(sources.tolist(), targets.tolist()), "a bigint, b bigint")
    )
    roots = local_connected_components(3000, sources, targets).tolist()
    assert_same_rows(
        components_df, [(node, root) for node, root in enumerate(roots) if node != root]
    )
