"""Assertion helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def query_duckdb(data_dir: str | Path, sql: str):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{pattern}')"
        )
    return connection.sql(sql)


def _row_sort_key(row: Sequence) -> list:
    """Sort by non-float columns first so that floating-point error cannot misalign the compared rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [non_floats, [value for value in row if isinstance(value, float)]]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order, using a relative tolerance for floats."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of running ``sql`` against ``data_dir``."""
    expected = query_duckdb(data_dir, sql)
    types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True)), (
        df.dtypes,
        expected.columns,
        types,
    )
    assert_rows(df, expected.fetchall())
