"""Helpers for comparing Spark results with DuckDB queries over the same dataset directory."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from driftboard.plans.equivalent_sql import load_statement
from driftboard.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_named_query(data_dir: str, name: str) -> pa.Table:
    """Load one of the library's SQL statements by name and run it in DuckDB."""
    return run_sql(data_dir, load_statement(name))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalised to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(map(_normalise_value, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=_sort_key)


def collect_records(result: DataFrame | pa.Table) -> list[SimpleNamespace]:
    """Collect rows like :func:`collect_rows`, exposing column values as attributes."""
    column_names = result.schema.names
    return [
        SimpleNamespace(**dict(zip(column_names, row))) for row in collect_rows(result)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding errors."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> list[tuple]:
    def to_sortable(value):
        if isinstance(value, float):
            return float(f"{value:.7g}")
        return repr(value) if isinstance(value, (list, dict)) else value

    return [(value is None, to_sortable(value)) for value in row]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
