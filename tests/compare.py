"""Helpers for comparing job output with reference results from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from headway.sources.schemas import SCHEMAS
from headway.sql import load_job_sql, with_shared_ctes

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
    return connection


def query_rows(input_dir: Path | str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs, such as ``yearly`` and ``pairs``."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def query_pandas(input_dir: Path | str, sql: str) -> pd.DataFrame:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).df()


def to_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, job_name: str, input_dir: Path | str) -> None:
    """Assert that the rows, column names and column types match the job's reference SQL."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(load_job_sql(job_name))
        types = [str(data_type).lower() for data_type in expected.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())
