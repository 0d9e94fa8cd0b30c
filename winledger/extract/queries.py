"""Extraction queries over the decoded sheet rows at a given location."""

from pyspark.sql import DataFrame, SparkSession

from winledger.extract import payroll
from winledger.sources import workbooks


def parse_money(spark: SparkSession, location: str) -> DataFrame:
    """Classify the values in money cells as amounts, status labels, blanks or unparseable text.

    Unparseable values such as '$1.5M' become null salaries, so use this to debug pay missing after extraction.
    """
    return payroll.profile_money_cells(workbooks.read_sheet_rows(spark, location))


def extract_players(spark: SparkSession, location: str) -> DataFrame:
    """Extract payroll rows from the four player sheets, with future years serialized as JSON."""
    return payroll.extract_players(
        workbooks.read_sheet_rows(spark, location, spread=True)
    )


def extract_other_payments(spark: SparkSession, location: str) -> DataFrame:
    """Extract payment rows from the two payment sheets, with future installments serialized as JSON."""
    return payroll.extract_other_payments(workbooks.read_sheet_rows(spark, location))


def extract_summary(spark: SparkSession, location: str) -> DataFrame:
    """Extract each workbook's luxury-tax estimate for its own season."""
    return payroll.extract_summary(workbooks.read_sheet_rows(spark, location))


def rejected_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """List the workbooks that extraction would reject, with the reason, so they can be downloaded again."""
    decoded_df = workbooks.decode_workbooks(
        workbooks.read_workbook_files(spark, location)
    )
    return payroll.rejected_files(workbooks.get_file_results(decoded_df))
