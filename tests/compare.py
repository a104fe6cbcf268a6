"""Helpers for comparing Spark results with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.tables import SCHEMAS, table_path
from shelfcast.specs import with_shared_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in `data_dir`."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return conn


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement against the tables in `data_dir`."""
    with connect(data_dir) as conn:
        return conn.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a query that may use the shared CTEs and return its rows as dicts."""
    return run_sql(data_dir, with_shared_ctes(sql)).to_pylist()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats have a 1e-9 tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            value_pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            mismatch_idx = next(
                index
                for index, (left, right) in enumerate(value_pairs)
                if left != right
            )
            actual_row, expected_row = (
                table.slice(mismatch_idx, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name}: nulls differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
