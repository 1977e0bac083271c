"""Helpers for comparing results, inspecting query plans and running reference queries in DuckDB."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def shuffled_columns(rows: DataFrame) -> set[str]:
    """Return the names of all columns that pass through a shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\s*\nInput \[\d+\]: (.*)", explain_plan(rows, "formatted")
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    expected = expected.select(actual.column_names)
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(
    column_name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{column_name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{column_name}: lengths differ"
        _assert_same_values(
            column_name, actual.flatten(), expected.flatten(), tolerance
        )
    elif pa.types.is_struct(actual.type):
        for field_pair in zip(actual.flatten(), expected.flatten()):
            _assert_same_values(column_name, *field_pair, tolerance)
    elif pa.types.is_floating(actual.type):
        non_null_values = (array.drop_null().to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(
            *non_null_values, rtol=tolerance, atol=tolerance, err_msg=column_name
        )
    else:
        mismatch = pc.not_equal(actual, expected.cast(actual.type))
        assert not pc.any(
            mismatch
        ).as_py(), f"{column_name}: {actual.filter(mismatch)[:3]} != {expected.filter(mismatch)[:3]}"
