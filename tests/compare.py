"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.queries.statements import build_statement


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def get_reference_rows(
    name: str, data_dir: str | Path, query: str = "SELECT * FROM stated"
) -> list[tuple]:
    """Return the rows of `query`, with the reference SQL `name` available as the CTE `stated`."""
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH stated AS ({build_statement(name)}) {query}")
        .fetchall()
    )


def assert_matches_reference_sql(
    actual_df: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that the columns and rows match the output of the reference SQL `name` in DuckDB."""
    expected = connect_duckdb(data_dir).execute(build_statement(name))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, with a small tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row}, expected {expected_row}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-12)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
