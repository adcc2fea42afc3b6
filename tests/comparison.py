"""Helpers for comparing job output with expected rows or a reference SQL query run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from millgauge.sources.schemas import SOURCE_COLUMNS

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, in a deterministic order."""
    return _sort_rows(df.collect())


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly ``expected_rows``, including duplicates, in any order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected_rows)
    for row, expected_row in zip(actual, expected):
        is_match = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert (
            is_match
        ), f"{row} instead of {expected_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the source tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as conn:
        for table in SOURCE_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        schema = conn.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        return dtypes, conn.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows(df, expected_rows)
