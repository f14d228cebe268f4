"""Compare Spark results against DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Allow one unit in the eighth decimal place, since the engines may round ties differently.
TOLERANCE = 1.1e-8


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result: pa.Table, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    with connect(data_dir) as connection:
        actual, expected = connection.from_arrow(result), connection.sql(query)
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        sort_columns = sorted(
            zip(actual.columns, actual.types),
            key=lambda column: str(column[1]) == "DOUBLE",
        )
        order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
        actual, expected = (
            relation.order(order_by).to_arrow_table() for relation in (actual, expected)
        )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"
    return actual.num_rows


def _null_safe_equal(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(actual.type):
        return np.array(
            [
                left == right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ],
            dtype=bool,
        )
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=TOLERANCE,
            equal_nan=True,
        )
        return is_close & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
