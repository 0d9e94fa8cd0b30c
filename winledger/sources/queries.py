"""Queries for inspecting the landing files at a location."""

from pyspark.sql import DataFrame, SparkSession

from winledger.sources import leaderboards, workbooks


def file_listing(spark: SparkSession, location: str) -> DataFrame:
    """List payroll landing files with the team and season parsed from their names, including invalid names."""
    return workbooks.file_listing(
        workbooks.read_workbook_files(spark, location, pattern="*")
    )


def workbook_scan(
    spark: SparkSession, location: str, sheets: list[str] | None = None
) -> DataFrame:
    """Return each non-empty cell of every readable workbook with its column header, optionally limited to ``sheets``."""
    decoded_df = workbooks.decode_workbooks(
        workbooks.read_workbook_files(spark, location), sheets
    )
    return workbooks.explode_workbook_cells(decoded_df)


def normalize_column_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the normalized column name for each raw header in each leaderboard file."""
    return leaderboards.get_file_columns(
        leaderboards.read_leaderboard_files(spark, location)
    )
