"""Helpers for comparing a job's result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_to_hashable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _rows_are_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame and query have the same columns and rows, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_non_float_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_non_float_key)
    rows_match = len(extra) == len(missing) and all(
        map(_rows_are_close, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
    return actual.num_rows
