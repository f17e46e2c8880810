"""Assertion helpers that compare results as multisets of rows."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import partial
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pacemill.session import run_in_parallel
from pacemill.sources.inputs import SCHEMAS, Tables


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual_rows, expected_rows = (
        rows_of(rows) if isinstance(rows, DataFrame) else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_is_close, left, right))
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def assert_same_tables(actual: Tables, expected: Tables, names: Iterable[str]) -> None:
    """Assert that each named table has the same rows in both providers."""
    pairs = [(actual[name], expected[name]) for name in names]
    run_in_parallel(
        pairs[0][0].sparkSession, [partial(assert_rows, *pair) for pair in pairs]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the column names, types and rows DuckDB returns for ``sql``."""
    actual = df.toArrow()
    expected = run_duckdb(sql, data_dir)

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
