"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.plans.expected import SqlStatements
from fraudlens.sources.exports import EXPORT_SCHEMAS


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect(config={"threads": 2})
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in EXPORT_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def as_tuples(table: pa.Table) -> list[tuple]:
    """Convert a table to hashable rows, with timestamps as epoch microseconds to avoid time zone effects."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_type(arrow_type: pa.DataType) -> str:
    return "list" if pa.types.is_list(arrow_type) else str(arrow_type).split("[")[0]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, tolerating floating-point error from summation order."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(as_tuples(expected))
    extra_rows = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing_rows = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for left, right in zip(extra_rows, missing_rows):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"


def assert_matches_sql(
    actual: pa.Table, statements: SqlStatements, query_name: str, data_dir: Path | str
) -> None:
    """Assert that ``actual`` matches the named query's result, ignoring columns SQL cannot express."""
    with connect(data_dir) as connection:
        expected = connection.sql(statements.query(query_name)).to_arrow_table()
    assert_same_rows(actual.drop_columns(statements.omitted(query_name)), expected)


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring processing-time columns."""
    processing_time_columns = (
        "alert_timestamp",
        "ingestion_timestamp",
        "processing_timestamp",
        "silver_load_timestamp",
    )
    actual = actual.drop(*processing_time_columns)
    assert_same_rows(actual.toArrow(), expected.select(actual.columns).toArrow())
