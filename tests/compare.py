"""Helpers for comparing job output with independently computed expected results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmart.schemas import SOURCE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the source tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(query))


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(0.0 if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = as_tuples(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = as_tuples(expected) if is_table else sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, wanted {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows_equal(actual, expected)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
