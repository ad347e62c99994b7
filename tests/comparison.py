"""Compare a query's result with a SQL statement run by DuckDB over the same tables."""

import json
import math
from pathlib import Path

import duckdb

from loadledger.schemas import INPUT_TABLES

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}
JSON_COLUMNS = {"record"}


def connect(data_dir):
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def _row_sort_key(row):
    exact_values = [repr(cell) for cell in row if not isinstance(cell, float | list)]
    return (
        exact_values,
        [cell for cell in row if isinstance(cell, float) and not math.isnan(cell)],
        repr(row),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(result, statement, data_dir):
    """Assert that column names, types and rows match the DuckDB result, ignoring JSON formatting."""
    with connect(data_dir) as connection:
        relation = connection.sql(statement)
        columns = list(zip(relation.columns, map(str, relation.types)))
        assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes] == columns
        result_sets = (
            zip(*(column.to_pylist() for column in result.toArrow().columns)),
            relation.fetchall(),
        )

    def normalize_row(row):
        return [
            json.loads(cell) if name in JSON_COLUMNS else cell
            for (name, _), cell in zip(columns, row)
        ]

    assert_same_rows(*(map(normalize_row, rows) for rows in result_sets))
