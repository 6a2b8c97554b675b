"""Helpers for comparing DataFrames with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.jobs.specifications import load_specification


def run_query(data_dir: str, query: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB, with each Parquet feed in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the library's reference SQL with the given name and return its rows."""
    return run_query(data_dir, load_specification(name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use the relative `tolerance`."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=lambda name: name in float_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            got, want = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(
                got, want, rtol=tolerance, atol=tolerance / 1000, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            got, want = next(
                (got, want) for got, want in row_pairs if got[name] != want[name]
            )
            raise AssertionError(
                f"{name} differs, first in\n{got}\nwhich should be\n{want}"
            )


def collect_sorted_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by `order_by` (default: all columns)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by `order_by` (default: the column itself)."""
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]
