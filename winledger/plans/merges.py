"""Merge revised workbooks and late-arriving statistics into the stored raw tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, struct, when

from winledger import schemas
from winledger.domain import FIRST_SEASON, LAST_SEASON, STATS_KINDS
from winledger.extract.payroll import TABLE_EXTRACTORS, extract_players
from winledger.operators.frames import filter_by_values, filter_not_null, union_tagged
from winledger.operators.joins import lookup_join
from winledger.session import run_concurrently
from winledger.sources import leaderboards
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store, Transaction
from winledger.sources.upserts import upsert_by_key
from winledger.sources.workbooks import with_team_season
from winledger.warehouse.staging import stg_payroll_players

# Tracks the source download of each stored team-season, so that an older download cannot overwrite it.
DOWNLOADS_TABLE = "payroll_downloads"

_TEAM_SEASON_KEYS = ["team", "season"]
_PLAYER_SEASON_KEYS = ["idfg", "season"]
_VERSION_COLUMNS = ["modified_at", "file_path"]


def get_downloads(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the decoded workbooks whose file names identify a team and season, with their latest ``modified_at``."""
    files_df = sheet_rows_df.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at")
    )
    return with_team_season(files_df).filter(col("status") == "ok")


def newest_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return each team-season's latest ``modified_at`` and ``file_path``, breaking ties by the greatest path."""
    latest_df = downloads_df.groupBy(*_TEAM_SEASON_KEYS).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("newest")
    )
    return latest_df.select(*_TEAM_SEASON_KEYS, "newest.*")


def diff_payroll_revisions(
    payroll_players_df: DataFrame, sheet_rows_df: DataFrame
) -> DataFrame:
    """Preview the player changes ``merge_workbooks`` would make: ``added``, ``removed`` or ``salary_changed``."""
    latest_df = materialize_scratch_table(
        newest_downloads(get_downloads(sheet_rows_df)), "newest-downloads"
    )
    dfs_by_side = {
        "old": lookup_join(
            payroll_players_df, latest_df, _TEAM_SEASON_KEYS, "left_semi"
        ),
        "new": extract_players(sheet_rows_df.join(latest_df, "file_path", "left_semi")),
    }
    combined_df = union_tagged(
        {side: stg_payroll_players(df) for side, df in dfs_by_side.items()}, "side"
    )
    is_old = col("side") == "old"
    old_salary, new_salary = (
        F.max(when(condition, col("salary"))) for condition in (is_old, ~is_old)
    )
    change_type = (
        when(every(~is_old), "added")
        .when(every(is_old), "removed")
        .when(~old_salary.eqNullSafe(new_salary), "salary_changed")
    )
    return (
        filter_not_null(combined_df, "player_id")
        .groupBy(*_TEAM_SEASON_KEYS, "player_id")
        .agg(
            change_type.alias("change"),
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
        )
        .filter(col("change").isNotNull())
    )


def apply_downloads(
    txn: Transaction, downloads_df: DataFrame, extracts: Mapping[str, DataFrame]
) -> None:
    """Replace all stored rows of each team-season with its latest download, if newer than the one already applied.

    ``downloads_df`` has ``team``, ``season``, ``modified_at`` and ``file_path``. ``extracts`` maps each
    target table to the rows extracted from the downloads.
    """
    latest_df = newest_downloads(downloads_df)
    txn.ensure(DOWNLOADS_TABLE, schemas.PAYROLL_DOWNLOADS, "season")
    applied_df = txn.read(DOWNLOADS_TABLE).select(
        *_TEAM_SEASON_KEYS, struct(*_VERSION_COLUMNS).alias("applied")
    )
    is_newer = col("applied").isNull() | (struct(*_VERSION_COLUMNS) > col("applied"))
    newer_df = (
        latest_df.join(applied_df, _TEAM_SEASON_KEYS, "left")
        .filter(is_newer)
        .drop("applied")
    )
    pending_df = materialize_scratch_table(newer_df, "newest-downloads")
    if pending_df.isEmpty():
        return
    updates = {
        table: df.join(pending_df, "file_path", "left_semi")
        for table, df in extracts.items()
    }
    updates[DOWNLOADS_TABLE] = pending_df
    keys_df = pending_df.select(*_TEAM_SEASON_KEYS)
    run_concurrently(
        txn.spark,
        lambda table: upsert_by_key(txn, table, keys_df, updates[table]),
        updates,
    )


def merge_workbooks(
    raw_store: Store, sheet_rows_df: DataFrame, seasons: Collection[int] | None = None
) -> None:
    """Merge decoded workbooks, optionally filtered by season, into the store's existing payroll tables.

    The merge is atomic and idempotent, and downloads can be applied in any order.
    """
    downloads_df = filter_by_values(get_downloads(sheet_rows_df), {"season": seasons})
    with raw_store.update() as txn:
        extracts = {
            table: extract(sheet_rows_df)
            for table, extract in TABLE_EXTRACTORS.items()
            if txn.has(table)
        }
        if not extracts:
            raise FileNotFoundError(
                f"There are no payroll tables in {raw_store.location}"
            )
        apply_downloads(txn, downloads_df, extracts)


def upsert_stats(
    raw_store: Store,
    exports_df: DataFrame,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Upsert the latest leaderboard line for each player-season in the range into the statistics tables.

    Returns the ``kind``, ``idfg`` and ``season`` of each change, with its ``origin``: ``updated`` or
    ``inserted``. Both tables are updated atomically, and reapplying the same files is idempotent.
    """
    leaderboards.validate_season_range(first_season, last_season)
    layouts_df = materialize_scratch_table(
        leaderboards.get_header_layouts(exports_df), "layouts"
    )
    with raw_store.update() as txn:

        def upsert_table(kind: str) -> DataFrame:
            measures = leaderboards.drop_lineage_fields(txn.schema(kind))
            lines_df = leaderboards.parse_stats_lines(
                exports_df, layouts_df, kind, measures, first_season, last_season
            )
            lines_df = materialize_scratch_table(lines_df, "lines")
            # Deduplicate using only keys and line references to avoid shuffling hundreds of measure columns.
            latest_keys_df = lines_df.groupBy(*_PLAYER_SEASON_KEYS).agg(
                F.max(struct("_modified_at", "_file_path", "_line_no")).alias("line")
            )
            existing_keys_df = (
                txn.read(kind)
                .select(*_PLAYER_SEASON_KEYS, lit("updated").alias("origin"))
                .distinct()
            )
            changes_df = materialize_scratch_table(
                latest_keys_df.join(
                    existing_keys_df.hint("merge"), _PLAYER_SEASON_KEYS, "left"
                )
                .select(*_PLAYER_SEASON_KEYS, "line.*", "origin")
                .fillna({"origin": "inserted"}),
                "newest-lines",
            )
            latest_lines_df = lines_df.join(
                changes_df, ["_file_path", "_line_no"], "left_semi"
            )
            upsert_by_key(
                txn, kind, changes_df.select(*_PLAYER_SEASON_KEYS), latest_lines_df
            )
            return changes_df.select(*_PLAYER_SEASON_KEYS, "origin")

        return union_tagged(
            dict(
                zip(
                    STATS_KINDS,
                    run_concurrently(raw_store.spark, upsert_table, STATS_KINDS),
                )
            ),
            "kind",
        )
