"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.tables import FEED_TABLES, STORED_TABLES, Table

INPUT_TABLES = {table.name: table for table in (*STORED_TABLES, *FEED_TABLES)}

MORNING = datetime(2024, 2, 29, 7)
TODAY = MORNING.date()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after `MORNING`."""
    return MORNING + timedelta(seconds=seconds)


def relative_date(offset_days: int) -> date:
    """Return the date `offset_days` after `TODAY`."""
    return TODAY + timedelta(days=offset_days)


def make_weather_body(description: object = "Sun", temp_c: object = "20") -> str:
    """Build a JSON response body in the weather API's format."""
    return json.dumps(
        {"current_condition": [{"temp_C": temp_c, "lang_pt": [{"value": description}]}]}
    )


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of `table`. Pass timestamps as naive UTC datetimes."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def frame(
    spark: SparkSession, table: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, using a table's schema or a DDL string."""
    table = Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def append_input_file(data_dir: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_inputs(data_dir: Path, rows: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables missing from `rows` are written empty."""
    assert set(rows) <= set(INPUT_TABLES)
    for name, table in INPUT_TABLES.items():
        append_input_file(data_dir, table, rows.get(name, []))
    return str(data_dir)


def read_input(data_dir: str, table: Table) -> list[tuple]:
    """Read an input table as sorted tuples."""
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table.name}.parquet"), *table.columns
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, nulls first. Timestamps are normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or result.columns).toArrow()
    values = (
        [_normalize_value(value) for value in result[name].to_pylist()]
        for name in columns or result.column_names
    )
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(result) == _get_column_types(
        expected
    ), f"got {_get_column_types(result)}, expected {_get_column_types(expected)}"
    actual_rows = collect_sorted_rows(result)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value: object) -> tuple:
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
