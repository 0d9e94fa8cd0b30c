"""Read spreadsheet workbooks into DataFrames of sheet rows."""

import itertools
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, length, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from winledger.functions.file_names import (
    WORKBOOK_SUFFIX,
    file_name,
    parse_file_name_columns,
)
from winledger.operators.sizing import repartition_small_scan
from winledger.sources.landing import list_landing_files
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.tables import Tables
from winledger.sources.xlsx import XLSX_READ_ERRORS, read_rows

WORKBOOK_PATTERN = f"*{WORKBOOK_SUFFIX}"

_CELL_TYPE = pa.struct(
    {"column_no": pa.int32(), "heading": pa.string(), "cell_text": pa.string()}
)
_DECODED_ROW_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "modified_at": pa.int64(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(_CELL_TYPE),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 5_000


def read_workbook_files(
    spark: SparkSession, location: str, pattern: str = WORKBOOK_PATTERN
) -> DataFrame:
    """Read the ``payroll_workbooks`` table at a location, falling back to the matching files in its folders."""
    tables = Tables(spark, location)
    if tables.has("payroll_workbooks"):
        return tables.read("payroll_workbooks")
    return list_landing_files(spark, location, pattern)


def with_team_season(files_df: DataFrame) -> DataFrame:
    """Add ``source_file`` and the ``status``, ``team`` and ``season`` columns derived from that file name."""
    return files_df.withColumn("source_file", file_name("file_path")).withColumns(
        parse_file_name_columns("source_file")
    )


def file_listing(files_df: DataFrame) -> DataFrame:
    """Return each landing file's size, modification time, team and season, and whether its name can be parsed."""
    size = (
        col("size_bytes")
        if "size_bytes" in files_df.columns
        else length("file_bytes").cast("long")
    )
    return with_team_season(files_df).select(
        "file_path",
        "source_file",
        size.alias("size_bytes"),
        "modified_at",
        "status",
        "team",
        "season",
    )


def _iter_rows_with_headers(
    content: bytes, sheets: Collection[str] | None
) -> Iterator[tuple]:
    headers_by_sheet: dict[str, dict[int, str]] = {}
    for sheet, row_no, cell_texts in read_rows(content, sheets):
        if row_no == 1:
            headers_by_sheet[sheet] = cell_texts
        else:
            headers = headers_by_sheet.get(sheet, {})
            columns = sorted(headers.keys() | cell_texts.keys())
            yield sheet, row_no, [
                (column, headers.get(column), cell_texts.get(column))
                for column in columns
            ]


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, _DECODED_ROW_TYPE))


def _decode_file(
    path: str, modified_at: int, content: bytes, sheets: Collection[str] | None
) -> list:
    """Decode one file into record batches. They are buffered because a later read error invalidates all of them."""
    rows = (
        (path, modified_at, *row, None)
        for row in _iter_rows_with_headers(content, sheets)
    )
    batches, error = [], None
    try:
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            batches.append(_to_record_batch(chunk))
    except XLSX_READ_ERRORS as exc:
        batches, error = [], f"{type(exc).__name__}: {exc}"
    return [*batches, _to_record_batch([(path, modified_at, None, None, None, error)])]


def decode_workbooks(
    files_df: DataFrame, sheets: Collection[str] | None = None
) -> DataFrame:
    """Parse each ``.xlsx`` file once on the executors, reading the named sheets or, by default, all of them.

    The result contains the sheet rows plus one status row per file. Use ``sheet_rows`` and
    ``get_file_results`` to separate them.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for path, modified_at, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for decoded_batch in _decode_file(
                path.as_py(), modified_at.as_py(), content.as_py(), sheets
            ):
                buffer.append(decoded_batch)
                row_count += decoded_batch.num_rows
                if row_count >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    workbooks_df = files_df.where(col("file_path").endswith(WORKBOOK_SUFFIX))
    contents_df = workbooks_df.select(
        "file_path", unix_micros("modified_at").alias("modified_at"), "file_bytes"
    )
    decoded_df = repartition_small_scan(contents_df, "file_path").mapInArrow(
        decode_batches, from_arrow_schema(pa.schema(_DECODED_ROW_TYPE))
    )
    return decoded_df.withColumn("modified_at", timestamp_micros("modified_at"))


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the sheet rows below the header row. ``cells`` has one entry per column, ordered left to right."""
    return decoded_df.where(col("sheet").isNotNull()).drop("error")


def read_sheet_rows(
    spark: SparkSession, location: str, *, spread: bool = False
) -> DataFrame:
    """Read the ``payroll_sheet_rows`` table at a location, falling back to decoding its workbooks.

    With ``spread``, a table with few files is repartitioned across all cores, which helps if most rows are extracted.
    """
    tables = Tables(spark, location)
    if not tables.has("payroll_sheet_rows"):
        return materialize_scratch_table(
            sheet_rows(decode_workbooks(read_workbook_files(spark, location))),
            "sheet-rows",
        )
    df = tables.read("payroll_sheet_rows")
    return repartition_small_scan(df, "file_path", "row_no") if spread else df


def get_file_results(decoded_df: DataFrame) -> DataFrame:
    """Return one row per workbook, with its read ``error``, if any."""
    return decoded_df.where(col("sheet").isNull()).select(
        "file_path", "modified_at", "error"
    )


def get_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the workbooks that could not be fully read, with their errors."""
    return get_file_results(decoded_df).where(col("error").isNotNull())


def explode_workbook_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its position and column header."""
    cells_df = sheet_rows(decoded_df).select(
        "file_path", "sheet", "row_no", inline("cells")
    )
    return cells_df.where(col("cell_text").isNotNull())
