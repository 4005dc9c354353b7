"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def read_pandas_table(tables_dir: str, name: str) -> pd.DataFrame:
    """Read a standard table with pandas, bypassing Spark."""
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    expected = run_sql(sql, tables_dir)
    assert df.columns == expected.column_names
    assert_rows(df, _sorted_rows(expected))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual, expected = collect_sorted(df), sorted(expected, key=_sort_key)
    mismatch = next(
        (
            (got, wanted)
            for got, wanted in zip(actual, expected)
            if not _values_match(got, wanted)
        ),
        None,
    )
    assert mismatch is None
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write the given files (name to content) into a folder and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def utc_datetime(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors rarely affect row order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
