"""Compare Spark results against DuckDB results or rows computed in plain Python."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.definitions import definition_sql, with_shared_views


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def select(tables_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and shared views, and return its rows."""
    return to_tuples(run_sql(tables_dir, with_shared_views(sql)))


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(spark, query, tables_dir: str) -> None:
    actual = query(spark, tables_dir).toArrow()
    expected = run_sql(tables_dir, definition_sql(query))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual, expected)


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot reorder rows."""
    non_floats = [value for value in row if not isinstance(value, float)]
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in non_floats
    ]
    return repr(normalized), [value for value in row if isinstance(value, float)]
