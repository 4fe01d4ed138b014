"""Tests that compare the block-wise operators with plain Python references computed over whole sequences."""

from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, collect_sorted_rows
from tickloom.functions.recurrences import decayed_sums
from tickloom.operators.sequences import (
    assign_overlapping_chunks,
    assign_overlapping_periods,
    find_runs,
    with_next,
    with_previous,
    with_running_totals,
)

SCHEMA = "key string, place bigint, value int"

sequences = st.dictionaries(
    keys=st.tuples(st.sampled_from(["hot", "hot", "cold"]), st.integers(-40, 40)),
    values=st.sampled_from([None, 1, 1, 1, 2]),
    max_size=60,
).map(lambda values: sorted((*key, value) for key, value in values.items()))
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@few_examples
@given(rows=sequences)
def test_lag_and_lead_cross_block_boundaries(spark, rows):
    df = create_df(spark, rows, SCHEMA)
    block = F.shiftright("place", 2)
    groups = group_by_key(rows)
    assert_same_rows(
        with_previous(df, ["key"], "place", block).selectExpr(
            "key", "place", "value", "previous.place as other"
        ),
        [
            (*row, prev_position)
            for group in groups
            for row, prev_position in zip(group, [None, *(row[1] for row in group)])
        ],
    )
    assert_same_rows(
        with_next(df, ["key"], "place", block).selectExpr(
            "key", "place", "value", "following.place as other"
        ),
        [
            (*row, next_position)
            for group in groups
            for row, next_position in zip(group, [*(row[1] for row in group[1:]), None])
        ],
    )


@few_examples
@given(rows=sequences)
def test_running_totals_accumulate_across_blocks(spark, rows):
    df = create_df(spark, rows, SCHEMA)
    block = F.shiftright("place", 2)
    value = F.coalesce("value", F.lit(-1))
    result = with_running_totals(
        df, ["key"], ["place"], block, total=(F.sum, value), low=(F.min, value)
    )
    expected = []
    for group in group_by_key(rows):
        values = [row[2] or -1 for row in group]
        expected += [
            (*row, *totals)
            for row, *totals in zip(group, accumulate(values), accumulate(values, min))
        ]
    assert_same_rows(result, expected)


@few_examples
@given(rows=sequences)
def test_runs_are_merged_across_blocks(spark, rows):
    result = find_runs(
        create_df(spark, rows, SCHEMA),
        ["key"],
        "place",
        F.shiftright("place", 2),
        ["value"],
    )
    expected = []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [(None, None)]]), 1
        ):
            expected.append(
                (run[0][0], run_number, len(run), run[0][1], run[-1][1], next_run[0][1])
            )
    columns = [
        "key",
        "run",
        "length",
        "first.place as a",
        "last.place as b",
        "following.place as c",
    ]
    assert_same_rows(result.selectExpr(*columns), expected)


@pytest.mark.parametrize(("lookback", "chunk_rows"), [(3, 20), (25, 10)])
def test_chunks_include_lookback_rows_and_have_bounded_size(
    spark, lookback, chunk_rows
):
    positions = sorted(Random(1).sample(range(2000), 400))
    rows = [("hot", position, 0) for position in positions] + [("cold", 5, 0)]
    chunks = assign_overlapping_chunks(
        create_df(spark, rows, SCHEMA),
        ["key"],
        F.shiftright("place", 4),
        lookback,
        chunk_rows,
    )

    lag_col = F.lag("place", lookback).over(
        Window.partitionBy("key", "chunk").orderBy("place")
    )
    assert_same_rows(
        chunks.withColumn("earlier", lag_col)
        .filter("own")
        .select("key", "place", "earlier"),
        [
            ("cold", 5, None),
            *(
                ("hot", position, lagged)
                for position, lagged in zip(positions, [None] * lookback + positions)
            ),
        ],
    )
    assert (
        max(
            size
            for *_, size in collect_sorted_rows(chunks.groupBy("key", "chunk").count())
        )
        <= chunk_rows + lookback + 2 * 16
    )


@pytest.mark.parametrize(("reach", "lent"), [(10, at("10:55")), (-10, at("10:05"))])
def test_periods_replicate_only_rows_within_overlap(spark, reach, lent):
    times = create_df(
        spark, [(at("10:05"),), (at("10:30"),), (at("10:55"),)], "time timestamp"
    )
    periods = assign_overlapping_periods(
        times, "time", timedelta(hours=1), timedelta(minutes=reach)
    )
    assert periods.filter("own").count() == 3
    assert collect_sorted_rows(periods.filter("not own").select("time")) == [(lent,)]


@given(values=st.lists(st.floats(-1e3, 1e3), max_size=70), decay=st.floats(0, 0.999))
@settings(database=None)
def test_decayed_sums_match_recurrence(values, decay):
    expected = list(accumulate(values, lambda acc, value: value + decay * acc))
    np.testing.assert_allclose(
        decayed_sums(np.array(values), decay), expected, atol=1e-9
    )
