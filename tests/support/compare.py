"""Order-independent result comparison, with a tolerance for floating-point columns only."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.schemas import INPUT_SCHEMAS

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        max_error = pc.multiply(pc.max_element_wise(pc.abs(expected), 1.0), TOLERANCE)
        matches = pc.less_equal(pc.abs(pc.subtract(actual, expected)), max_error)
    else:
        matches = pc.equal(actual, expected.cast(actual.type))
    return pc.coalesce(
        matches, pc.and_(actual.is_null(), expected.is_null())
    ).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_values(actual[name], expected[name])
        )
        assert len(mismatch_indices) == 0, (
            f"{name} differs in {len(mismatch_indices)} of {len(actual)} rows, first in\n"
            f"  actual   {actual.take(mismatch_indices[:1]).to_pylist()}\n"
            f"  expected {expected.take(mismatch_indices[:1]).to_pylist()}"
        )
