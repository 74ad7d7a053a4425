"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starsift.sources.tables import SCHEMAS, table_path

# Scores are rounded to nine decimal places, and correct results may differ in the last digit.
TOLERANCE = 1.5e-9

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
    "MAP(VARCHAR, BIGINT)": "map<string,bigint>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its schema, as Spark dtypes, and its rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        result = connection.sql(sql)
        spark_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_rows(actual_df, expected)


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"{row!r:.500} != {expected_row!r:.500}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(_normalize_value(value))
        for value in row
        if not isinstance(value, float | dict)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _normalize_value(value):
    return (
        list(map(_normalize_value, value)) if isinstance(value, tuple | list) else value
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=0, abs_tol=TOLERANCE)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
