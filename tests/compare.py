"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtally import sql_specs
from roadtally.schemas import INPUTS


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 4) if isinstance(value, float) else value)
    )


def _equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_equal, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, converting nested lists and structs to tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(_to_hashable, table), key=_sort_key)


def _find_unmatched_rows(left: pa.Table, right: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register(
            "l", left.rename_columns([f"c{index}" for index in range(left.num_columns)])
        )
        conn.register(
            "r",
            right.rename_columns([f"c{index}" for index in range(right.num_columns)]),
        )
        return conn.sql("FROM l EXCEPT ALL FROM r").to_arrow_table()


def assert_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats with a tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        # Remove exact matches in bulk so that few rows reach the slow row-by-row comparison below.
        actual, expected = _find_unmatched_rows(actual, expected), _find_unmatched_rows(
            expected, actual
        )
    for actual_row, expected_row in zip_longest(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir`` and the library's SQL specs."""
    with duckdb.connect() as conn:
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql_specs.complete(sql)).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the result of ``sql``."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)
