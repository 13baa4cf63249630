"""Helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hoopworth.plain_sql import build_plain_sql
from hoopworth.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_file(data_dir: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are written as null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    table = pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in INPUT_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as dicts, replacing NaN and infinite values with None."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {
            key: None if type(value) is float and not math.isfinite(value) else value
            for key, value in row.items()
        }
        for row in rows
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's plain SQL in DuckDB and return the result."""
    with duckdb.connect(config={"threads": 4, "temp_directory": ""}) as connection:
        for table in INPUT_SCHEMAS:
            connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
                table
            )
        return connection.sql(build_plain_sql(job_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows = sorted(
        map(
            _normalize_row,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        ),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(_normalize_row, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_row(row: dict) -> dict:
    return {
        name: value.astimezone(UTC) if isinstance(value, datetime) else value
        for name, value in sorted(row.items())
    }


def _row_sort_key(row: dict) -> list:
    def round_float(value: float) -> float:
        return 0.0 if abs(value) < 1e-12 else float(f"{value:.9g}")

    return [
        (value is None, round_float(value) if type(value) is float else value)
        for value in row.values()
    ]


def _is_close(left: object, right: object) -> bool:
    if type(left) is float and type(right) is float:
        return math.isclose(
            left, right, rel_tol=1e-9, abs_tol=0 if left and right else 1e-12
        )
    return left == right
