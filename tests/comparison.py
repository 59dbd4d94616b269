"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.parquet import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    try:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))
    finally:
        connection.close()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables are equal, including nulls and NaNs, with a tolerance for floats."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    assert _schema_fields(actual) == _schema_fields(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _in_order(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _schema_fields(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
