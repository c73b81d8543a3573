"""Run the reference SQL queries in DuckDB and compare Spark results against them."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.queries.plain_sql import plain_sql
from orderloom.sources.schemas import SCHEMAS


def run_plain_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            path_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{path_pattern}')"
            )
        return connection.sql(plain_sql(query_name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that columns and rows match, ignoring row order and the free-form columns in `ignored_columns`."""
    actual = actual_df.toArrow().drop_columns(list(ignored_columns))
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first found {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)
