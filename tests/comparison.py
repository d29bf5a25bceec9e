"""Compare Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(connection.sql(query))


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-double columns, then by doubles cast to float32 so that rounding errors do not affect the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_keys = {
        name: column
        for name, column in zip(table.column_names, table.columns)
        if column.type != pa.float64()
    }
    float_keys = {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = exact_keys | float_keys
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal column names, types and rows. Doubles use absolute `tolerance` plus a relative tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if actual_col.type == pa.float64():
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as {actual_col[mismatches[0]]} instead of {expected_col[mismatches[0]]} "
            f"in {actual.slice(mismatches[0], 1).to_pylist()}"
        )
