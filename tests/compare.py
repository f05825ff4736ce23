"""Helpers for comparing DataFrames with DuckDB query results."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.expected import expand_definitions
from tillhouse.feeds import FEEDS

TABLES = [*[f"raw_{name}" for name in FEEDS], "feed_files"]


def run_duckdb_query(query: str, source_dir: str) -> pa.Table:
    """Run a SQL query against the input tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{source_dir}/{name}.parquet')"
            )
        return connection.sql(expand_definitions(query)).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has its nulls in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
