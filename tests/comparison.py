"""Helpers for running DuckDB SQL on a data directory and comparing results regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketbars.sources.tables import SCHEMAS, table_path


def connect(data_dir: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return connect(data_dir).sql(sql).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    table = actual.toArrow()
    records = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_table(table, pa.Table.from_pylist(records, table.schema))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, including duplicates, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-double scalar columns, then by doubles cast to float32 to absorb rounding differences."""
    exact = [
        column
        for column in table.columns
        if not pa.types.is_nested(column.type) and column.type != "double"
    ]
    rounded = [
        column.cast("float32", safe=False)
        for column in table.columns
        if column.type == "double"
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected))
        mismatch_mask = ~_values_match(
            pc.list_flatten(actual), pc.list_flatten(expected)
        )
        return ~np.isin(
            np.arange(len(actual)),
            pc.list_parent_indices(actual).to_numpy()[mismatch_mask],
        )
    assert actual.type == expected.type
    if actual.type == "double":
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-6, equal_nan=True
        )
    else:
        is_equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    return is_equal & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
