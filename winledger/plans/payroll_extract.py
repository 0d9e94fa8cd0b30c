"""Extract the players, other-payments and summary snapshots from a folder of payroll workbooks."""

import logging

from pyspark.sql import SparkSession

from winledger import schemas
from winledger.extract.payroll import extract_tables, validate_files, rejected_files
from winledger.session import run_concurrently
from winledger.sources import workbooks
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.snapshots import write_snapshot
from winledger.sources.store import Store, StoreVersion

log = logging.getLogger(__name__)

# Maps each raw payroll table to its source snapshot.
SNAPSHOT_NAMES = {
    "payroll_players": "players",
    "payroll_other_payments": "other_payments",
    "payroll_summary": "summary",
}
REJECTED_FILES_TABLE = "rejected_files"


class RejectedWorkbook(ValueError):
    """Raised when a workbook is rejected in strict mode."""


def extract_payroll(
    spark: SparkSession, source: str, target: str, *, strict: bool = False
) -> StoreVersion:
    """Overwrite the snapshots at ``target`` with data extracted from all workbooks under ``source``.

    Each workbook is decoded once. Invalid workbooks are recorded in the ``rejected_files`` table; with
    ``strict``, they fail the job before anything is written. Empty snapshots are omitted, and the target
    is left unchanged if there are no workbooks.
    """
    store = Store(spark, target)
    decoded_df = materialize_scratch_table(
        workbooks.decode_workbooks(workbooks.read_workbook_files(spark, source)),
        "sheet-rows",
    )
    file_results_df = workbooks.get_file_results(decoded_df)
    counts_by_reason = dict(
        validate_files(file_results_df).groupBy("reason").count().collect()
    )
    accepted_count = counts_by_reason.pop(None, 0)
    log.info(
        "Workbooks in %s: %d accepted, rejected by reason: %s",
        source,
        accepted_count,
        counts_by_reason,
    )
    if not accepted_count and not counts_by_reason:
        return store.current()
    if strict and counts_by_reason:
        first_rejected = rejected_files(file_results_df).orderBy("file_path").first()
        rejected_count = sum(counts_by_reason.values())
        raise RejectedWorkbook(
            f"{rejected_count} rejected, the first being {first_rejected.file_path} ({first_rejected.reason})"
        )

    extracts = extract_tables(workbooks.sheet_rows(decoded_df))
    with store.update() as txn:

        def write_table(table: str) -> None:
            if table == REJECTED_FILES_TABLE:
                txn.replace(table, rejected_files(file_results_df))
            else:
                write_snapshot(
                    txn,
                    SNAPSHOT_NAMES[table],
                    extracts[table].select(schemas.PAYROLL_SCHEMAS[table].names),
                )

        run_concurrently(spark, write_table, [*extracts, REJECTED_FILES_TABLE])
    return txn
