"""Streaming ingestion of payroll workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from winledger import schemas
from winledger.extract.payroll import (
    filter_accepted_files,
    extract_tables,
    rejected_files,
)
from winledger.plans.merges import DOWNLOADS_TABLE, apply_downloads
from winledger.plans.payroll_extract import REJECTED_FILES_TABLE
from winledger.sources import workbooks
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Transaction
from winledger.sources.tables import Tables
from winledger.streaming.deltas import append_delta
from winledger.streaming.feeds import Feed, create_folder_feed, create_table_feed
from winledger.streaming.runner import (
    OutputTable,
    create_bucketed_output,
    start_streaming_job,
)


def create_workbook_feed(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> Feed:
    """Create a workbook feed from the location's ``payroll_workbooks`` table, falling back to its folders."""
    if Tables(spark, location).has("payroll_workbooks"):
        return create_table_feed(
            spark,
            location,
            "payroll_workbooks",
            schemas.PAYROLL_WORKBOOKS,
            files_per_batch,
        )
    return create_folder_feed(
        spark, location, workbooks.WORKBOOK_PATTERN, files_per_batch
    )


def _ingest_batch(batch: DataFrame, update: Transaction) -> None:
    decoded_df = materialize_scratch_table(
        workbooks.decode_workbooks(batch), "sheet-rows"
    )
    file_results_df = workbooks.get_file_results(decoded_df)
    apply_downloads(
        update,
        filter_accepted_files(file_results_df),
        extract_tables(workbooks.sheet_rows(decoded_df)),
    )
    append_delta(
        update, REJECTED_FILES_TABLE, rejected_files(file_results_df), ["file_path"]
    )


def ingest_workbooks(
    workbook_feed: Feed, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the three raw payroll tables from the latest valid workbook for each team-season.

    Invalid files are recorded in ``rejected_files`` and never overwrite existing data.
    """
    spark = workbook_feed.stream.sparkSession
    outputs = {
        name: create_bucketed_output(spark, schema, "team")
        for name, schema in schemas.PAYROLL_SCHEMAS.items()
    }
    outputs[DOWNLOADS_TABLE] = OutputTable(schemas.PAYROLL_DOWNLOADS, "season")
    outputs[REJECTED_FILES_TABLE] = OutputTable(schemas.REJECTED_FILES)
    return start_streaming_job(
        workbook_feed,
        target,
        "workbook_ingest",
        outputs,
        _ingest_batch,
        trigger_interval,
    )
