"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import inspect
import math
from pathlib import Path

import duckdb

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def get_reference_sql(query):
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def connect(data_dir):
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return conn


def sort_rows(rows):
    """Return rows as sorted tuples. Floats sort last and at reduced precision to tolerate rounding."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.8e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        same_sign = math.copysign(1, left) == math.copysign(1, right)
        return same_sign and math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(same_value, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result_df, sql, data_dir):
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        actual_columns = [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ]
        expected_columns = list(zip(expected.columns, map(str, expected.types)))
        assert actual_columns == expected_columns, (actual_columns, expected_columns)
        assert_same_rows(result_df.collect(), expected.fetchall())
