"""Order-insensitive result comparison. Doubles use a tolerance; other values must match exactly."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as UTC instants."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert is_equal, f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"left over: {actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql).arrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_rows(actual, rows(expected))


@cache
def declared_columns() -> dict[str, str]:
    """Return the column names and types for each query with a declared schema."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines if not line.startswith("#"))


def assert_declared_columns(actual: DataFrame, query: str) -> None:
    actual_schema = ", ".join(f"{name} {dtype}" for name, dtype in actual.dtypes)
    assert actual_schema == declared_columns().get(query, actual_schema)


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, unsorted_rows), key=sort_key)
