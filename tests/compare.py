"""Helpers for comparing a DataFrame with expected rows or the result of a DuckDB query."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordertrail.schemas import RAW_TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Floats are compared with a tolerance."""
    unexpected = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(unexpected, missing)
        if not all(map(_values_match, got, wanted))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: +{unexpected[:3]} -{missing[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
