"""Load Parquet snapshots into the raw tables, matching columns by name and recording each file in an audit log.

A table's new rows and their log entries are committed atomically. The log therefore also tracks which files
have been loaded, so each file is loaded only once and loads are idempotent.
"""

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, min_by, when
from pyspark.sql.types import StructType

from winledger import schemas
from winledger.functions.numbers import null_to_zero
from winledger.operators.frames import union_all, union_tagged
from winledger.plans.merges import DOWNLOADS_TABLE
from winledger.plans.payroll_extract import REJECTED_FILES_TABLE, SNAPSHOT_NAMES
from winledger.quality.load_audit import (
    FAILED,
    LOAD_LOG_TABLE,
    STATUS_LOADED,
    STATUS_SKIPPED,
)
from winledger.session import run_concurrently
from winledger.sources import snapshots
from winledger.sources.scratch import checkpoint
from winledger.sources.snapshots import FILE_URI, ROW_NO
from winledger.sources.store import Store, Transaction, StoreVersion
from winledger.sources.tables import Tables

log = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


class LoadFailed(RuntimeError):
    """Raised when a snapshot fails to load or a table's row count does not match its snapshot."""


class Snapshot(NamedTuple):
    """The Parquet files or directories for one raw table.

    A ``complete`` snapshot, such as one published by an extract job, replaces the previous snapshot.
    Otherwise its files are appended to the table.
    """

    paths: Sequence[str]
    complete: bool = False


class _LoadAttempt(NamedTuple):
    log_entries: DataFrame
    succeeded: bool


def _snapshot_metadata_key(table: str) -> str:
    return f"snapshot_of_{table}"


def _ensure_load_log(txn: Transaction) -> None:
    txn.ensure(LOAD_LOG_TABLE, schemas.LOAD_LOG, "table_name")


def create_raw_tables(
    txn: Transaction, table_schemas: Mapping[str, StructType]
) -> None:
    """Create or replace empty raw tables, clearing their load and merge history."""
    _ensure_load_log(txn)
    txn.clear_partitions(LOAD_LOG_TABLE, table_schemas)
    if "payroll_players" in table_schemas:
        txn.withdraw(DOWNLOADS_TABLE)
    for name, schema in table_schemas.items():
        txn.create(name, schema, "season" if "season" in schema.names else None)


def _zero_row_log_entries(
    files_df: DataFrame, status: str, message: str | None = None
) -> DataFrame:
    return files_df.select(
        "file_name",
        lit(status).alias("status"),
        lit(0).alias("rows_loaded"),
        lit(message).cast("string").alias("first_error_message"),
    )


def _failed_log_entries(files_df: DataFrame, error: Exception) -> DataFrame:
    cause = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return _zero_row_log_entries(files_df, FAILED, str(cause).split("\n")[0])


def _log_attempts(
    txn: Transaction, table: str, log_entries: Sequence[DataFrame]
) -> None:
    audit_columns = {"table_name": lit(table), "last_load_time": current_timestamp()}
    txn.append(LOAD_LOG_TABLE, union_all(log_entries).withColumns(audit_columns))


def _append_files(
    txn: Transaction, table: str, files_df: DataFrame, snapshot_df: DataFrame
) -> _LoadAttempt:
    """Append the rows of the given files. Nothing is appended if any value fails to cast to the table's schema."""
    aligned_df, cast_error = snapshots.align_by_name(snapshot_df, txn.schema(table))
    error = lit(None).cast("string") if cast_error is None else cast_error
    first_error = (
        error
        if cast_error is None
        else min_by(error, when(error.isNotNull(), col(ROW_NO)))
    )
    file_stats_df = snapshot_df.groupBy(FILE_URI).agg(
        count("*").alias("rows_parsed"),
        count(error).alias("error_count"),
        first_error.alias("first_error_message"),
    )
    is_valid = True
    if cast_error is not None:
        file_stats_df = checkpoint(file_stats_df)
        is_valid = file_stats_df.filter("error_count > 0").isEmpty()
    if is_valid:
        txn.append(table, aligned_df)
    log_entries_df = files_df.join(file_stats_df, FILE_URI, "left").select(
        "file_name",
        lit(STATUS_LOADED if is_valid else FAILED).alias("status"),
        null_to_zero("rows_parsed").alias("rows_parsed"),
        (null_to_zero("rows_parsed") if is_valid else lit(0)).alias("rows_loaded"),
        null_to_zero("error_count").alias("error_count"),
        "first_error_message",
    )
    return _LoadAttempt(log_entries_df, is_valid)


def load_by_name(txn: Transaction, table: str, paths: Sequence[str]) -> bool:
    """Append the snapshot files not yet loaded into a raw table, and write a log entry for every file.

    A single unreadable file or cast error fails the whole batch, in which case False is returned.
    """
    files_df = snapshots.list_snapshot_files(txn.spark, paths)
    loaded_df = txn.read(LOAD_LOG_TABLE, [table]).filter(col("status") == STATUS_LOADED)
    new_files_df = files_df.join(loaded_df, "file_name", "left_anti")
    # Collect the new file names so that the read does not open previously loaded files.
    new_file_names = [name for (name,) in new_files_df.select("file_name").collect()]
    log.info("%s: %d new files", table, len(new_file_names))

    log_entries = [
        _zero_row_log_entries(
            files_df.join(loaded_df, "file_name", "left_semi"), STATUS_SKIPPED
        )
    ]
    succeeded = True
    if new_file_names:
        try:
            attempt = _append_files(
                txn,
                table,
                new_files_df,
                snapshots.read_snapshot(txn.spark, paths, new_file_names),
            )
        except _SPARK_ERRORS as error:
            attempt = _LoadAttempt(
                _failed_log_entries(new_files_df, error), succeeded=False
            )
        log_entries = [*log_entries, attempt.log_entries]
        succeeded = attempt.succeeded
    _log_attempts(txn, table, log_entries)
    return succeeded


def get_payroll_snapshots(extract_version: StoreVersion) -> dict[str, Snapshot]:
    """Return the snapshots published by a payroll extract. A missing snapshot is treated as an empty table."""
    return {
        table: Snapshot(
            extract_version.paths(name) if extract_version.has(name) else [],
            complete=True,
        )
        for table, name in SNAPSHOT_NAMES.items()
    }


def _list_snapshots(landing: Tables) -> dict[str, Snapshot]:
    landing.location.require_folder()
    snapshots_by_table = (
        get_payroll_snapshots(landing.published)
        if landing.published.has(REJECTED_FILES_TABLE)
        else {}
    )
    for table in schemas.RAW_TABLES:
        for name in filter(landing.has, (SNAPSHOT_NAMES.get(table, table), table)):
            snapshots_by_table[table] = Snapshot(
                landing.paths(name), complete=landing.published.has(name)
            )
    return snapshots_by_table


def find_snapshots(spark: SparkSession, sources: Sequence[str]) -> dict[str, Snapshot]:
    """Find each raw table's snapshot by table name or extract name, using the first source that has one."""
    snapshots_by_table = ChainMap(
        *(_list_snapshots(Tables(spark, source)) for source in sources)
    )
    return {
        table: snapshots_by_table.get(table, Snapshot([]))
        for table in schemas.RAW_TABLES
    }


def reconcile_row_counts(raw_version: StoreVersion, tables: Sequence[str]) -> DataFrame:
    """Return each table's actual row count alongside the parsed and loaded row counts from the load log."""
    stored_df = union_tagged(
        {
            name: raw_version.read(name).select(lit(1).alias("stored"))
            for name in tables
        },
        "table_name",
    )
    logged_df = raw_version.read(LOAD_LOG_TABLE, tables).filter(
        col("status") == STATUS_LOADED
    )
    return (
        union_all([stored_df, logged_df])
        .groupBy("table_name")
        .agg(
            count("stored").alias("row_count"),
            null_to_zero(F.sum("rows_parsed")).alias("snapshot_rows"),
            null_to_zero(F.sum("rows_loaded")).alias("logged_rows"),
        )
    )


def _is_outdated(raw_version: StoreVersion, table: str, snapshot: Snapshot) -> bool:
    """Return True if the table is missing, or if the snapshot is complete and the table was not loaded from it."""
    return not raw_version.has(table) or (
        snapshot.complete
        and raw_version.notes.get(_snapshot_metadata_key(table)) != list(snapshot.paths)
    )


def _reload_table(store: Store, table: str, paths: Sequence[str]) -> bool:
    """Overwrite a table with its full snapshot. On failure, only the log entries for the error are committed."""
    try:
        with store.update() as txn:
            schema = (
                snapshots.infer_parquet_schema(store.spark, paths)
                if paths
                else schemas.RAW_TABLES[table]
            )
            create_raw_tables(txn, {table: schema})
            txn.notes[_snapshot_metadata_key(table)] = list(paths)
            if paths:
                snapshot_df = snapshots.read_snapshot(store.spark, paths, schema=schema)
                attempt = _append_files(
                    txn,
                    table,
                    snapshots.list_snapshot_files(store.spark, paths),
                    snapshot_df,
                )
                _log_attempts(txn, table, [attempt.log_entries])
    except _SPARK_ERRORS as error:
        with store.update() as txn:
            _log_attempts(
                txn,
                table,
                [
                    _failed_log_entries(
                        snapshots.list_snapshot_files(store.spark, paths), error
                    )
                ],
            )
        return False
    return True


def load_raw_tables(
    spark: SparkSession,
    snapshots_by_table: Mapping[str, Snapshot],
    target: str,
    *,
    replace: bool = False,
) -> StoreVersion:
    """Load snapshots into the raw tables at ``target``.

    A table is fully reloaded with its snapshot's schema if it is missing, if a new complete snapshot has arrived,
    or if ``replace`` is set. Readers see the old table until the reload commits, after which the row count is
    reconciled against the snapshot. A failed table does not block the others, but the job then raises ``LoadFailed``.
    """
    store = Store(spark, target)
    with store.update() as txn:
        _ensure_load_log(txn)
        tables_to_reload = [
            table
            for table, snapshot in snapshots_by_table.items()
            if replace or _is_outdated(txn, table, snapshot)
        ]

    def load_table(table: str) -> bool:
        paths = snapshots_by_table[table].paths
        if table in tables_to_reload:
            return _reload_table(store, table, paths)
        with store.update() as table_txn:
            return not paths or load_by_name(table_txn, table, paths)

    results = dict(
        zip(snapshots_by_table, run_concurrently(spark, load_table, snapshots_by_table))
    )
    if failed_tables := [
        table for table, succeeded in results.items() if not succeeded
    ]:
        raise LoadFailed(
            f"Nothing was changed in {', '.join(failed_tables)}; the table {LOAD_LOG_TABLE} says why"
        )

    raw_version = store.current()
    if tables_to_reload and (
        mismatches := reconcile_row_counts(raw_version, tables_to_reload)
        .filter("row_count != snapshot_rows")
        .collect()
    ):
        raise LoadFailed(f"Tables differ in size from their snapshots: {mismatches}")
    return raw_version
