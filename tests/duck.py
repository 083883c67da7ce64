"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tests.extracts import SCHEMAS

# Allow for rounding differences, since the two engines sum floating-point values in different orders.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7


def run_sql(root: str, sql: str) -> pa.Table:
    """Run a DuckDB query against an extract's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(root) / name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def fetch(root: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as Python tuples, in no guaranteed order."""
    return list(zip(*[column.to_pylist() for column in run_sql(root, sql).columns]))


def assert_matches_sql(result: DataFrame, root: str, sql: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(root, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    shapes = [
        ([(field.name, field.type) for field in table.schema], table.num_rows)
        for table in (actual, expected)
    ]
    assert (
        shapes[0] == shapes[1]
    ), f"Columns or row counts differ: {shapes[0]} != {shapes[1]}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatch_index = pc.index(
            _values_match(actual[name], expected[name]), False
        ).as_py()
        assert (
            mismatch_index == -1
        ), f"{name} differs: {actual.take([mismatch_index]).to_pylist()} != {expected.take([mismatch_index]).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so rounding differences do not determine row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> pa.ChunkedArray:
    matches = pc.equal(actual, expected)
    if pa.types.is_floating(actual.type):
        tolerance = pc.max_element_wise(
            pc.multiply(pc.abs(expected), RELATIVE_TOLERANCE), ABSOLUTE_TOLERANCE
        )
        matches = pc.or_(
            matches, pc.less_equal(pc.abs(pc.subtract(actual, expected)), tolerance)
        )
    return pc.coalesce(matches, pc.and_(actual.is_null(), expected.is_null()))
