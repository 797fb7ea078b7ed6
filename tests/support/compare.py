"""Helpers for comparing query results as multisets of rows."""

import datetime
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.sources.catalog import SCHEMAS


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Duplicates count, NaN equals NaN, and floats may differ by `tolerance`."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        rows_match = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert (
            rows_match
        ), f"found {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        v.timestamp() if isinstance(v, datetime.datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]
