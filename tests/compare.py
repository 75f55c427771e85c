"""Helpers for comparing query results with each other and with their DuckDB SQL specifications."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockstats.specifications import inline_dependencies, get_sql_specification

INPUT_TABLES = (
    "status_feed",
    "info_feed",
    "raw_status",
    "legacy_status",
    "raw_info",
    "refresh_requests",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Inline a statement's `.sql` dependencies and run it in DuckDB against `data_dir`."""
    return execute(data_dir, inline_dependencies(statement))


def run_sql_spec(query: Callable, data_dir: str) -> pa.Table:
    return execute(data_dir, get_sql_specification(query))


def execute(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement that depends only on the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(actual.schema.names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-8, err_msg=name)
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), name


def assert_matches_spec(query: Callable, spark: SparkSession, data_dir: str) -> None:
    assert_same_rows(query(spark, data_dir), run_sql_spec(query, data_dir))


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_columns = [
        field.name for field in fields_floats_last if not pa.types.is_nested(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])
