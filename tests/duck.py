"""Compare Spark results with DuckDB query results over the same data folder."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecast_lake.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table in the folder."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows in any row order, with a 2e-9 float tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=2e-9, err_msg=name
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), name


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``actual`` equals the result of running ``query`` in DuckDB."""
    with connect(data_dir) as conn:
        assert_same_table(actual, conn.sql(query).to_arrow_table())
