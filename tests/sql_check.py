"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("result", table)
        return connection.sql("SELECT * FROM result ORDER BY ALL").to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that column names, types and rows (including duplicates) match, and return the row count."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(data_dir, query))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    return expected.num_rows
