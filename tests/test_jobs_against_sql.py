"""Test each job that can be expressed in SQL against its reference query."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql
from tickloom.plans import catalog, tables_sql, windows_sql


def _load_statements() -> dict[str, str]:
    statements = {
        "stocks_upsert": tables_sql.STOCKS_TABLE,
        "stocks_stream_upsert": tables_sql.STOCKS_TABLE,
        "currencies_upsert": tables_sql.CURRENCIES_TABLE,
        "currencies_stream_upsert": tables_sql.CURRENCIES_TABLE,
        "stats_upsert": windows_sql.FX_WINDOW_STATS,
    }
    for module in catalog.MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            constants = vars(importlib.import_module(f"{module.__name__}_sql"))
            statements |= {
                name: constants[name.upper()]
                for name in catalog.discover_jobs(module)
                if name.upper() in constants
            }
    return statements


STATEMENTS = _load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(catalog.JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", catalog.JOBS)
def test_job_returns_no_rows_for_empty_datasets(spark, empty_dir, name):
    assert catalog.JOBS[name](spark, empty_dir).collect() == []
