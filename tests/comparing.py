"""Helpers for comparing tables regardless of row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def values(df: DataFrame) -> list:
    """Collect rows as tuples, or as scalars for a single column, in the order Spark returns them."""
    return [tuple(row) if len(row) > 1 else row[0] for row in df.collect()]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
