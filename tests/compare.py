"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(directory):
    """Return a DuckDB connection with one view per Parquet file in `directory`."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
