"""Small tests with hand-calculated expected results, mostly covering boundary conditions."""

from datetime import date, timedelta
from itertools import product

import pytest

from tests.support import assert_same_rows, at, create_df, collect_sorted_rows
from tickloom.analytics import (
    conversion,
    currency_graph,
    indicators,
    rates,
    risk,
    splits,
    strategies,
)
from tickloom.functions.times import BAR_LENGTH
from tickloom.monitoring.stores import coverage_dips
from tickloom.operators.window_stats import table_stats
from tickloom.sources.schemas import STORED_CURRENCIES_SCHEMA, STORED_STOCKS_SCHEMA
from tickloom.sources.store import CURRENCIES_SPEC, STOCKS_SPEC


def make_bars(symbol, prices):
    return [
        (symbol, at("10:00") + step * BAR_LENGTH, price, 1)
        for step, price in enumerate(prices)
    ]


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (2.0, 3.0, (2.0, 3.0, 0.5)),
        (0.0, 3.0, (0.0, 3.0, None)),
        (2.0, None, (2.0, 2.0, None)),
        (-2.0, 0.0, (-2.0, 0.0, -1.0)),
        (float("nan"), None, (None, None, None)),
    ],
)
def test_window_stats_handle_edge_case_rates_and_window_boundary(
    spark, first, last, expected
):
    quotes = [
        ("A", "B", at(time_str), rate)
        for time_str, rate in [("10:00", first), ("10:14:59.999", last), ("10:15", 9.0)]
    ]
    assert collect_sorted_rows(
        table_stats(create_df(spark, quotes, CURRENCIES_SPEC.schema))
    ) == [
        ("A", "B", at("10:00"), at("10:15"), *expected),
        ("A", "B", at("10:15"), at("10:30"), 9.0, 9.0, 0.0),
    ]


def test_quote_is_valid_for_exactly_one_day_from_its_timestamp(spark):
    microsecond = timedelta(microseconds=1)
    times = [
        at("10:00") - microsecond,
        at("10:00"),
        at("10:00", 1),
        at("10:00", 1) + microsecond,
    ]
    bars = create_df(
        spark, [("A", time, 10.0, 1) for time in times], STORED_STOCKS_SCHEMA
    )
    quotes = create_df(
        spark,
        [("USD", "EUR", at("10:00"), 0.5), ("EUR", "USD", at("09:00"), 2.0)],
        STORED_CURRENCIES_SCHEMA,
    )
    converted = conversion.prices_in_currencies(bars, quotes, ["EUR"])
    assert collect_sorted_rows(converted.select("bar_time", "converted_value")) == list(
        zip(times, [None, 5.0, 5.0, None])
    )


def test_trailing_range_excludes_quote_exactly_one_day_old(spark):
    quotes = [
        (at("10:30"), 8.0),
        (at("10:45"), 1.0),
        (at("20:00"), 4.0),
        (at("10:30", 1), 2.0),
    ]
    ranges = rates.trailing_range(
        create_df(
            spark, [("A", "B", *quote) for quote in quotes], STORED_CURRENCIES_SCHEMA
        )
    )
    assert collect_sorted_rows(ranges)[-1] == (
        "A",
        "B",
        at("10:30", 1),
        3,
        1.0,
        4.0,
        1.0,
    )


def test_drawdown_breaks_peak_and_trough_ties_by_earliest_time(spark):
    bars = create_df(
        spark,
        make_bars("A", [4, 8, 8, 2, 2, 8, 2]) + make_bars("UP", [1, 1, 2]),
        STORED_STOCKS_SCHEMA,
    )
    assert collect_sorted_rows(risk.max_drawdown(bars)) == [
        ("A", 0.75, at("10:05"), at("10:15"), at("10:25")),
        ("UP", 0.0, None, None, None),
    ]


def test_unusual_volume_threshold_is_inclusive(spark):
    volumes = {"A": [1, 2, 3, 10], "B": [1, 2, 3, 9]}
    rows = [
        (symbol, at("10:00", day), None, volumes[symbol][day])
        for symbol in volumes
        for day in range(4)
    ]
    unusual = indicators.unusual_volume(create_df(spark, rows, STORED_STOCKS_SCHEMA))
    assert collect_sorted_rows(unusual) == [("A", at("10:00", 3), 10, 2.0, 5.0)]


def test_pattern_search_is_shift_and_scale_invariant_and_excludes_self_matches(spark):
    rows = (
        make_bars("A", [1, 3, 2])
        + make_bars("B", [7, 7, 7, 10, 50, 30])
        + make_bars("FLAT", [5, 5, 5])
    )
    bars = create_df(spark, rows, STORED_STOCKS_SCHEMA)
    assert_same_rows(
        strategies.pattern_search(bars, "A", length=3),
        [("B", at("10:15"), at("10:25"), 0.0)],
    )
    assert collect_sorted_rows(strategies.pattern_search(bars, "FLAT", length=3)) == []


def test_routes_are_ranked_by_hops_then_rate_then_currency_code(spark):
    closes = [
        ("USD", "A", 2),
        ("B", "USD", 0.25),
        ("A", "B", 9),
        ("A", "C", 4),
        ("B", "C", 2),
        ("D", "C", 2),
    ]
    closes += [("ISLAND", "OTHER", 1)]
    quotes = create_df(
        spark,
        [(source, target, at("10:00"), rate) for source, target, rate in closes],
        STORED_CURRENCIES_SCHEMA,
    )
    assert [
        row[1:] for row in collect_sorted_rows(currency_graph.conversion_routes(quotes))
    ] == [
        ("A", 1, 2.0, "USD"),
        ("B", 1, 4.0, "USD"),
        ("C", 2, 8.0, "A"),
        ("D", 3, 4.0, "C"),
    ]


def test_splits_compound_and_bad_opening_ticks_are_ignored(spark):
    daily_prices = {
        "SPLIT": [(90, 90), (30, 30), (300, 300)],
        "PRINT": [(90, 90), (9, 90), (90, 90)],
        "CRASH": [(90, 90), (36, 36)],
    }
    rows = [
        (symbol, at(time_str, day), price, 1)
        for symbol in daily_prices
        for day, prices in enumerate(daily_prices[symbol])
        for time_str, price in zip(("10:00", "15:00"), prices)
    ]
    bars = create_df(spark, rows, STORED_STOCKS_SCHEMA)
    detected_splits = splits.find_splits(bars)
    expected = [
        ("SPLIT", date(2024, 1, 2), 90.0, 30.0, 1 / 3),
        ("SPLIT", date(2024, 1, 3), 30.0, 300.0, 10.0),
    ]
    assert_same_rows(detected_splits, expected)
    adjusted = splits.adjust_for_splits(bars, detected_splits).drop("bar_value")
    expected_adjusted = [
        (symbol, time, 300.0 if symbol == "SPLIT" else float(price))
        for symbol, time, price, _ in rows
    ]
    assert_same_rows(adjusted, expected_adjusted)


def test_coverage_dips_detects_outage_and_ignores_single_symbol_halt(spark):
    absent = {
        *product("ABCDE", [5, 6]),
        *product("AB", [7]),
        *product("E", range(12, 18)),
    }
    present = set(product("ABCDE", range(30))) - absent
    rows = [
        (symbol, at("10:00") + step * BAR_LENGTH, 1.0, 1) for symbol, step in present
    ]
    assert collect_sorted_rows(
        coverage_dips(create_df(spark, rows, STOCKS_SPEC.schema))
    ) == [(at("10:25"), 3, 0, 5.0)]
