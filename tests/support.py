"""Helpers for building small test datasets and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.schemas import DATASETS
from tickloom.streaming.runner import start_foreach_batch, await_streams

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return a naive UTC datetime at ``time_of_day``, ``day`` days after Monday, 1 January 2024."""
    return datetime.fromisoformat(f"2024-01-01 {time_of_day}") + timedelta(days=day)


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, treating naive datetimes as UTC."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_datasets(folder: Path, **datasets: Iterable[Sequence]) -> str:
    """Append a Parquet file to each named dataset in ``folder``. Create any other missing datasets as empty."""
    for name, schema in DATASETS.items():
        path = folder / f"{name}.parquet"
        if name in datasets or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            # Spark ignores names with a leading dot, so a running stream never reads a partially written file.
            pq.write_table(
                arrow_table(datasets.get(name, []), schema), path / ".landing"
            )
            (path / ".landing").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def stock_message(
    topic: str,
    offset: int,
    event_time: datetime,
    value,
    volume=1,
    appended_at: datetime | None = None,
) -> tuple:
    body = json.dumps({"Timestamp": str(event_time), "Value": value, "Volume": volume})
    return (
        topic,
        0,
        offset,
        appended_at or at("12:00") + timedelta(seconds=offset),
        None,
        body.encode(),
    )


def fx_message(
    offset: int,
    event_time: datetime,
    rate,
    pair=("USD", "EUR"),
    appended_at: datetime | None = None,
) -> tuple:
    body = json.dumps(
        {
            "From Currency Code": pair[0],
            "To Currency Code": pair[1],
            "Exchange Rate": rate,
            "Last Refreshed": str(event_time),
        }
    )
    return (
        "_and_".join(pair),
        0,
        offset,
        appended_at or at("12:00") + timedelta(seconds=offset),
        None,
        body.encode(),
    )


def intraday_poll(
    poll_seq: int,
    last_refreshed: str,
    closes: dict[str, object],
    polled_at: datetime | None = None,
) -> tuple:
    """Build an intraday poll row for symbol A. ``closes`` maps each time of day to its closing price."""
    series = {
        str(at(time_of_day)): {"4. close": str(close)}
        for time_of_day, close in closes.items()
    }
    body = {
        "Meta Data": {"3. Last Refreshed": last_refreshed},
        "Time Series (5min)": series,
    }
    return poll_seq, "A", polled_at or at("12:00"), 0, json.dumps(body)


def fx_poll(
    poll_seq: int,
    event_time: datetime,
    rate,
    pair=("USD", "EUR"),
    polled_at: datetime | None = None,
) -> tuple:
    keys = (
        "1. From_Currency Code",
        "3. To_Currency Code",
        "5. Exchange Rate",
        "6. Last Refreshed",
    )
    body = {
        "Realtime Currency Exchange Rate": dict(
            zip(keys, (*pair, str(rate), str(event_time)))
        )
    }
    return poll_seq, "USD", "EUR", polled_at or at("12:00"), 0, json.dumps(body)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_naive_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect a result as tuples, sorted by a key that tolerates floating-point rounding differences."""
    if isinstance(result, DataFrame | pa.Table):
        result = zip(
            *(column.to_pylist() for column in to_naive_utc_table(result).columns)
        )
    return sorted(map(tuple, result), key=_sort_key)


def collect_stream_rows(stream_df: DataFrame, checkpoint_dir: str) -> list[tuple]:
    """Run a stream from its checkpoint and return the emitted rows, sorted."""
    rows = []
    await_streams(
        start_foreach_batch(
            stream_df,
            lambda batch_df, label: rows.extend(collect_sorted_rows(batch_df)),
            checkpoint_dir,
        )
    )
    return collect_sorted_rows(rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    ]
    return non_float_key, [f"{value:.5e}" for value in row if isinstance(value, float)]


def assert_same_rows(
    actual, expected, relative: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that two results are equal as multisets of rows, comparing floats within the given tolerances."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=relative, abs_tol=absolute) or (
                left != left and right != right
            )
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str, **tolerances: float
) -> None:
    """Assert that a DataFrame's schema and rows match the result of a DuckDB statement."""
    actual = to_naive_utc_table(result_df)
    expected = to_naive_utc_table(run_sql(statement, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(actual, expected, **tolerances)
