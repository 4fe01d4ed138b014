"""Tests that compare the approximate aggregation jobs with exact results."""

import math
from datetime import timedelta

from tests.support import (
    at,
    collect_sorted_rows,
    run_sql,
    stock_message,
    write_datasets,
)
from tickloom.plans import health, health_sql


def assert_near_rank(estimate, sorted_values, quantile, tolerance):
    min_rank = max(math.floor((quantile - tolerance) * len(sorted_values)), 1)
    max_rank = math.ceil((quantile + tolerance) * len(sorted_values))
    assert any(
        math.isclose(estimate, value, rel_tol=1e-12)
        for value in sorted_values[min_rank - 1 : max_rank]
    )


def assert_close_distinct_counts(spark, data_dir):
    estimated = collect_sorted_rows(health.approx_distinct_bars(spark, data_dir))
    exact = collect_sorted_rows(run_sql(health_sql.EXACT_DISTINCT_BARS, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(estimated_row[3] - exact_row[3]) <= max(2, 0.03 * exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_approx_distinct_bars_is_within_tolerance(spark, data_dir):
    assert_close_distinct_counts(spark, data_dir)


def test_approx_distinct_bars_is_within_tolerance_when_cardinality_exceeds_sketch_registers(
    spark, tmp_path
):
    times = [at("00:00") + timedelta(seconds=step % 50_000) for step in range(70_000)]
    messages = [
        stock_message("BUSY", offset, time, 1.0) for offset, time in enumerate(times)
    ]
    assert_close_distinct_counts(
        spark, write_datasets(tmp_path, stock_messages=messages)
    )


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = dict(
        collect_sorted_rows(run_sql(health_sql.SORTED_INGEST_DELAYS, data_dir))
    )
    estimated = collect_sorted_rows(health.ingest_delay_quantiles(spark, data_dir))
    assert [row[0] for row in estimated] == list(exact)
    for topic, message_count, *estimates, max_delay in estimated:
        assert (message_count, max_delay) == (len(exact[topic]), exact[topic][-1])
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, exact[topic], quantile, 0.005)
