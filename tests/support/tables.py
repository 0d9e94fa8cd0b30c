"""Helpers for building input tables from Python rows and comparing results."""

import datetime
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from winledger import schemas
from winledger.specs import get_spec_sql

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CELLS_TYPE = pa.list_(pa.struct({"heading": pa.string(), "cell_text": pa.string()}))

SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in schemas.RAW_TABLES.items()},
    "dim_teams": to_arrow_schema(schemas.DIM_TEAMS),
    "payroll_workbooks": to_arrow_schema(schemas.PAYROLL_WORKBOOKS),
    "load_log": to_arrow_schema(schemas.LOAD_LOG),
    "payroll_sheet_rows": pa.schema(
        {
            "file_path": pa.string(),
            "sheet": pa.string(),
            "row_no": pa.int32(),
            "cells": _CELLS_TYPE,
            "modified_at": _TIMESTAMP_TYPE,
        }
    ),
    "leaderboard_exports": pa.schema(
        {
            "file_path": pa.string(),
            "kind": pa.string(),
            "modified_at": _TIMESTAMP_TYPE,
            "csv_text": pa.string(),
        }
    ),
}


def make_timestamp(minutes: float = 0) -> datetime.datetime:
    """Return the timestamp ``minutes`` after 2025-11-01 00:00 UTC."""
    return datetime.datetime(2025, 11, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def make_dataframe(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def append_table_file(directory: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = directory / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet",
    )


def read_table_rows(location: str, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def run_sql(statement: str, location: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(location).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_spec_query(name: str, location: str) -> list[dict]:
    """Run the named SQL spec against the tables at ``location`` and return its rows."""
    return run_sql(get_spec_sql(name), location).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def normalize_json_column(rows: list[dict], column: str) -> list[dict]:
    """Return the rows with the JSON in ``column`` re-serialized in a consistent format, preserving key order."""
    return [
        {
            **row,
            column: row[column]
            and json.dumps(json.loads(row[column], parse_int=float)),
        }
        for row in rows
    ]


def _sort_rows(rows: list[dict], float_columns: set[str]) -> list[dict]:
    def sort_key(row: dict) -> list:
        columns = sorted(row, key=lambda column: (column in float_columns, column))
        values = (
            (
                float(f"{row[c]:.9g}")
                if c in float_columns and row[c] is not None
                else row[c]
            )
            for c in columns
        )
        return [(value is None, value) for value in values]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        column
        for row in actual + expected
        for column, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_columns), _sort_rows(expected, float_columns)
    ):
        assert actual_row.keys() == expected_row.keys()
        for column, value in expected_row.items():
            if column in float_columns and None not in (value, actual_row[column]):
                matches = math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=1e-7
                )
            else:
                matches = actual_row[column] == value
            assert (
                matches
            ), f"{column} differs:\n     got {actual_row}\n  wanted {expected_row}"
