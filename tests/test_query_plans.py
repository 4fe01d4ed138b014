"""Tests for physical plan properties that matter only at scale and are not visible in query results."""

import re

import pytest

from tests.support import at, create_df
from tickloom.plans import archive, catalog, currencies, health, stocks
from tickloom.session import scoped_settings
from tickloom.sources.store import STOCKS_SPEC

# Matches every dataset except feed_topics, which has a single row per instrument.
LARGE_DATASET_PATTERN = r"(_polls|_messages|stored_\w+|tick_archive)\.parquet"


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def shuffles_raw_rows_by_instrument(plan: str) -> bool:
    """Return whether a large dataset is shuffled by instrument alone with no prior aggregation or top-k limit."""
    exchange_pattern = r"Exchange hashpartitioning\((?:symbol|topic|feed, topic|from_currency, to_currency), \d+\)"
    subplans = re.findall(
        exchange_pattern + r"(?=(.*?)FileScan([^\n]*))", plan, re.DOTALL
    )
    return any(
        re.search(LARGE_DATASET_PATTERN, scan)
        and not re.search("Aggregate|GroupLimit", operators)
        for operators, scan in subplans
    )


def test_shuffle_check_detects_window_partitioned_only_by_symbol(
    spark, awkward_dir, plan_of
):
    bars = spark.read.parquet(f"{awkward_dir}/stored_stocks.parquet")
    lagged = bars.selectExpr(
        "lag(bar_value) over (partition by symbol order by bar_time)"
    )
    assert shuffles_raw_rows_by_instrument(plan_of(lagged))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(currencies.stock_prices_in_currencies(spark, awkward_dir))
    assert (
        "EqualTo(from_currency,USD), In(to_currency, [EUR,RUB])" in plan
        and "volume" not in plan
    )
    assert "msg_value" not in plan_of(health.topic_log_audit(spark, awkward_dir))


def test_messages_are_parsed_once_regardless_of_filters(spark, awkward_dir, plan_of):
    plan = plan_of(
        catalog.JOBS["fx_parse"](spark, awkward_dir).filter(
            "exchange_rate > 1 and to_currency = 'EUR'"
        )
    )
    assert plan.count("json_tuple") == 1 and not re.search(r"Filter .*msg_value", plan)


def test_key_filter_is_pushed_down_on_uncompacted_table(spark, store, plan_of):
    table = store.table("stocks", STOCKS_SPEC)
    for value in (1.0, 2.0):
        table.upsert(
            create_df(spark, [("A", at("10:00"), value, 1)], STOCKS_SPEC.schema)
        )
    assert "EqualTo(symbol,A)" in plan_of(table.read().filter("symbol = 'A'"))


def test_archive_scan_prunes_partitions_by_symbol(spark, awkward_dir, plan_of):
    plan = plan_of(archive.archive_scan(spark, awkward_dir, symbol="007"))
    assert re.search(r"PartitionFilters: \[[^\]]*symbol_folder = 007", plan)
