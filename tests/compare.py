"""Order-insensitive comparison of Spark results with DuckDB reference queries and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterwatch.sql_definitions import resolve_dependencies, load_statements


class DuckDbOracle:
    """Run DuckDB queries over a directory of Parquet tables. Named statements are materialized on first use."""

    def __init__(self, data_dir: str | Path):
        self._database = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")

    def __call__(self, statement: str) -> pa.Table:
        for name in resolve_dependencies(statement):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS\n{load_statements()[name]}"
            )
        return self._database.sql(statement).to_arrow_table()

    def __getitem__(self, name: str) -> pa.Table:
        return self(f"SELECT * FROM {name}")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates. Floats are compared with a tolerance."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            equal = np.isclose(left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7)
        else:
            equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (field.name, utc_type if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        )
    )
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 4)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
