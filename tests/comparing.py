"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = [
        tuple(row.values())
        for row in to_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, floating-point rounding error and JSON formatting."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"


def _to_sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_value(name, value) for name, value in row.items()]
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: (
            repr([v for v in row if not isinstance(v, float | list | dict)]),
            repr(row),
        ),
    )


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        json.loads(value)
        if column_name.endswith("_json") and value is not None
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
