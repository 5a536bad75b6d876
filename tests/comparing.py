"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postyard.plans.expected import expand_includes
from postyard.sources.snapshot import TABLES


def run_sql(data_dir: str, sql: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query against the snapshot, expanding any shared SQL includes."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in [*TABLES, *extra_tables]:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(expand_includes(sql)).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def values(df: DataFrame, *exprs: str) -> list:
    """Collect values for one SQL expression, or tuples for several, sorted with nulls last."""
    row_counts = _to_row_multiset(
        df.selectExpr(*exprs).toDF(*map(str, range(len(exprs)))).toArrow()
    )
    rows = sorted(
        row_counts.elements(), key=lambda row: [(value is None, value) for value in row]
    )
    return rows if len(exprs) > 1 else [row[0] for row in rows]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    assert_tables_equal(actual_df.toArrow(), run_sql(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())
