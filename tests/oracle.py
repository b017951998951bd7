"""Run SQL in DuckDB over a directory of Parquet tables and compare results, ignoring row order."""

import math
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa

from sparkmon.catalog import jobs
from sparkmon.sources.tables import SCHEMAS

JOBS = jobs()

# A job's reference query is the uppercase constant of the same name in the sibling `_sql` module.
REFERENCE_QUERIES = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(beside := f"{job.__module__}_sql")
    and (sql := getattr(import_module(beside), name.upper(), None))
}


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: dict, float_columns: set[str]) -> tuple:
    def serialize(value):
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    exact_values = [
        serialize(value) for name, value in row.items() if name not in float_columns
    ]
    return exact_values, [
        -math.inf if row[name] is None else row[name] for name in sorted(float_columns)
    ]


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=lambda row: _sort_key(row, float_columns))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, value in actual_row.items():
            if name in float_columns and None not in (value, expected_row[name]):
                matches = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                matches = value == expected_row[name]
            assert matches, f"{name} differs: {actual_row} instead of {expected_row}"
